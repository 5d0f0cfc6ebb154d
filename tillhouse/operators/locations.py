"""Flag and filter wide rows without shuffling them.

Rows are selected using only a few columns and their ``LOCATION`` (source file and row index). The selection is then
joined back to the file scan as a bitmap with one bit per row.
"""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from tillhouse.functions.sql import alias_columns, quoted, with_columns
from tillhouse.sources.scratch import materialize

LOCATION = "_location"

_WORDS_PER_BLOCK = 64
# Broadcast up to 64 MB of bitmaps, enough for half a billion rows. Above that, use a shuffle join.
_MOST_BLOCKS_BROADCAST = 1 << 17

_BLOCK_COLUMNS = {
    "_file": f"{LOCATION}.file",
    "_block": f"{LOCATION}.number DIV {64 * _WORDS_PER_BLOCK}",
}
_WORD_INDEX = f"int({LOCATION}.number DIV 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK = f"shiftleft(1L, int({LOCATION}.number % 64))"


def with_row_location(rows: DataFrame, *, stage: bool = True) -> DataFrame:
    """Materialize ``rows`` and add the ``LOCATION`` column.

    Pass ``stage=False`` for a plain file scan to use locations in the source files when Spark can provide them.
    Rows that already have a ``LOCATION`` from such a scan are returned unchanged.
    """
    if LOCATION in rows.columns:
        return rows
    if not stage:
        # A union of scans does not expose file metadata.
        with suppress(AnalysisException):
            return _with_location(rows)
    return _with_location(materialize(rows))


def flag_by_location(
    rows: DataFrame, selected_df: DataFrame, flag_col: str, unless: str = "FALSE"
) -> DataFrame:
    """Replace the ``LOCATION`` column added by ``with_row_location`` with the boolean column ``flag_col``.

    The flag is true if the location appears in ``selected_df`` and none of its rows there satisfy ``unless``.
    """
    bits_expr = f"bit_or({_BIT_MASK}) & ~bit_or(IF({unless}, {_BIT_MASK}, 0L))"
    words_df = selected_df.groupBy(
        *alias_columns(**_BLOCK_COLUMNS, word=_WORD_INDEX)
    ).agg(*alias_columns(bits=bits_expr))
    blocks_df = words_df.groupBy(*_BLOCK_COLUMNS).agg(
        *alias_columns(words="map_from_entries(collect_list(struct(word, bits)))")
    )
    mask_expr = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), word -> try_element_at(words, word)) AS _mask"
    masks_df = materialize(blocks_df.selectExpr(*_BLOCK_COLUMNS, mask_expr))
    masks_df = masks_df.hint(
        "broadcast" if masks_df.count() <= _MOST_BLOCKS_BROADCAST else "shuffle_hash"
    )
    joined_df = with_columns(rows, **_BLOCK_COLUMNS).join(
        masks_df, list(_BLOCK_COLUMNS), "left"
    )
    flag_expr = (
        f"coalesce((_mask[{_WORD_INDEX}] & {_BIT_MASK}) <> 0, FALSE) AS {flag_col}"
    )
    return joined_df.selectExpr(*map(quoted, rows.drop(LOCATION).columns), flag_expr)


def exclude_by_location(
    rows: DataFrame, excluded_df: DataFrame, unless: str = "FALSE"
) -> DataFrame:
    """Drop the rows that ``flag_by_location`` flags. ``rows`` must have a ``LOCATION`` from ``with_row_location``."""
    return (
        flag_by_location(rows, excluded_df, "_unwanted", unless)
        .filter("NOT _unwanted")
        .drop("_unwanted")
    )


def _with_location(scan_df: DataFrame) -> DataFrame:
    metadata = scan_df.metadataColumn("_metadata")
    location = struct(
        xxhash64(metadata.file_path).alias("file"), metadata.row_index.alias("number")
    )
    return scan_df.withColumn(LOCATION, location)

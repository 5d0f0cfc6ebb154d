"""Detect missing and duplicate file deliveries. Neither causes a load to fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, lit

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.ingest.headers import as_day, process_date_of, site_of
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables

# Empty files get a null digest so they are never flagged as duplicates.
CONTENT_DIGEST = "IF(octet_length(content) > 0, sha2(content, 256), NULL)"


def find_missing_deliveries(tables: Tables, site_root: str = "") -> DataFrame:
    """Return the date ranges with no loaded file in the ledger, per site and source.

    The quality gate only detects a source that is missing from every site. This check expects a daily file from each
    site, from its own first date through the latest date of any site. ``resumed`` is false if the site has stopped
    delivering. Sites are the folders directly below ``site_root``, a path within the delivery folder.
    """
    loaded_files = tables.read("processed_files").filter("status = 'SUCCESS'")
    deliveries = with_columns(loaded_files, digits=process_date_of("file_name")).select(
        *alias_columns(site=site_of("gcs_uri", site_root)),
        "source_name",
        *alias_columns(day=as_day("digits"))
    )
    delivery_days = materialize(deliveries.distinct()).filter("day IS NOT NULL")
    (last_day,) = delivery_days.agg(F.max("day")).first()
    with_next_day = with_columns(
        delivery_days,
        next_day="lead(day) OVER (PARTITION BY site, source_name ORDER BY day)",
    )
    gaps = with_next_day.select(
        "site",
        "source_name",
        date_add("day", 1).alias("first_missing_day"),
        coalesce(date_sub("next_day", 1), lit(last_day)).alias("last_missing_day"),
        col("next_day").isNotNull().alias("resumed"),
    )
    gap_length = "datediff(last_missing_day, first_missing_day) + 1L"
    return with_columns(gaps, missing_days=gap_length).filter("missing_days > 0")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that are byte-for-byte duplicates of another, given each ``object_path`` and its ``digest``.

    The ledger tracks files by path, so a copy is loaded again and all its rows count as duplicates at the quality
    gate. Resent files land in subfolders, so the file with the shortest path is treated as the original.
    """
    digests = materialize(
        files.filter("digest IS NOT NULL").select("object_path", "digest")
    )
    originals = digests.groupBy("digest").agg(
        *alias_columns(
            copy_of="min(struct(length(object_path), object_path)).object_path",
            copies="count(*)",
        )
    )
    duplicates = lookup_join(
        digests, originals.filter("copies > 1"), ["digest"], "inner"
    ).filter("object_path <> copy_of")
    return duplicates.select("object_path", "copy_of", "copies")

"""Foreign key profiling for raw sales: heavy hitters and IDs missing from the master data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from tillhouse.functions.sql import literal, alias_columns
from tillhouse.functions.text import is_not_blank
from tillhouse.operators.bloom import BloomFilter, required_word_count
from tillhouse.operators.frames import constant_frame, union_all
from tillhouse.registry import CUSTOMERS, MASTERS, PRODUCTS, SALES, Source
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Tables, Warehouse


def heavy_keys(tables: Tables, min_support: float = 0.01) -> DataFrame:
    """Return the customer, product and store IDs whose share of raw sales rows is at least ``min_support``.

    The first pass finds candidates using a few hundred counters per column, with no false negatives. The second counts
    only those candidates. Both shuffle only the counters, whereas a full count would shuffle every distinct ID.
    """
    key_columns = [master.key for master in MASTERS]
    sales_df = tables.read(SALES.raw_table).select(*key_columns)
    total_rows, frequent_items = run_concurrently(
        tables.spark,
        sales_df.count,
        lambda: sales_df.freqItems(key_columns, min_support / 2).first(),
    )
    candidates_df = constant_frame(
        tables.spark,
        [
            (column, value)
            for column, values in zip(key_columns, frequent_items)
            for value in values
        ],
        "column_name string, key_value string",
    )
    return (
        sales_df.unpivot([], None, "column_name", "key_value")
        .join(candidates_df, candidates_df.columns, "left_semi")
        .groupBy("column_name", "key_value")
        .agg(*alias_columns(approx_rows="count(*)", total_rows=f"{total_rows}L"))
        .filter(f"approx_rows >= total_rows * {min_support}BD")
    )


def screen_raw_sales(warehouse: Warehouse) -> DataFrame:
    """Rebuild the customer and product Bloom filters, then use them to find unknown IDs in all raw sales."""

    def rebuild_and_screen(master: Source) -> DataFrame:
        build_master_id_filter(warehouse, master)
        return screen_for_unknown_ids(
            warehouse, master, warehouse.read(SALES.raw_table)
        )

    return union_all(
        map_concurrently(warehouse.spark, rebuild_and_screen, (CUSTOMERS, PRODUCTS))
    )


def build_master_id_filter(warehouse: Warehouse, master: Source) -> None:
    """Build and store a Bloom filter of all IDs in a master source's raw table."""
    master_df = warehouse.read(master.raw_table)
    (approx_id_count,) = master_df.agg(approx_count_distinct(master.key)).first()
    bloom_filter = BloomFilter.of(
        master_df, master.key, required_word_count(approx_id_count)
    )
    table = _get_bloom_filter_table(warehouse, master)
    table.publish(
        table.draft(bloom_filter.words, replacing=None).noting(size=bloom_filter.size)
    )


def screen_for_unknown_ids(
    warehouse: Warehouse, master: Source, sales_df: DataFrame
) -> DataFrame:
    """Return the IDs in ``sales_df`` definitely absent from the master's stored Bloom filter, with exact row counts."""
    table = _get_bloom_filter_table(warehouse, master)
    state = table.state()
    bloom_filter = BloomFilter(
        master.key, state.notes["size"], table.read(version=state.version)
    )
    # Aggregate first so that a hot key is probed only once.
    id_counts_df = (
        sales_df.filter(is_not_blank(master.key))
        .groupBy(master.key)
        .agg(*alias_columns(sales_rows="count(*)"))
    )
    unknown_ids_df = bloom_filter.surely_absent(id_counts_df)
    return unknown_ids_df.selectExpr(
        f"{literal(master.key)} AS column_name",
        f"{master.key} AS key_value",
        "sales_rows",
    )


def _get_bloom_filter_table(warehouse: Warehouse, master: Source) -> Table:
    return warehouse.table(
        TableSpec(f"{master.name}_id_filter", "word bigint, bits bigint")
    )

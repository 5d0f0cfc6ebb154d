"""Predefined ingest queries over a Parquet extract. All writes go to new scratch folders.

An extract stores delivered files as rows of the ``incoming_files`` table. Queries that need the file contents
first write the files to a folder and then read them from there.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import BACKLOG_DATES, NOW, RUN_ID, SITE_ROOT
from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.ingest import irregularities
from tillhouse.ingest.drift import summarize_column_lineage
from tillhouse.ingest.validation import get_column_findings, validate_folder
from tillhouse.operators.joins import join_null_safe, with_exists_flag
from tillhouse.registry import SALES
from tillhouse.sources.warehouse import Extract, Warehouse


def missing_deliveries(
    spark: SparkSession, data_dir: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return the date ranges with no loaded file, per site and source."""
    return irregularities.find_missing_deliveries(Extract(spark, data_dir), site_root)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered files that are exact duplicates of another. The ledger would not stop them from loading."""
    files = Extract(spark, data_dir).incoming_files()
    return irregularities.find_duplicate_files(
        with_columns(files, digest=irregularities.CONTENT_DIGEST)
    )

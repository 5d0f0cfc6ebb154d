"""End-to-end runs on a Parquet extract, in a new scratch warehouse with an initial star schema load at ``first_load``."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import FIRST_LOAD, NOW, PROCESS_DATE, RUN_ID
from tillhouse.errors import GateFailed, LoadFailed
from tillhouse.functions.parsing import AMOUNT_TYPE
from tillhouse.functions.sql import literal, alias_columns
from tillhouse.functions.times import timestamp_literal
from tillhouse.history.jobs import merge_raw, merge_valid
from tillhouse.operators.frames import union_all
from tillhouse.plans.nightly import RunFolders, run_nightly
from tillhouse.quality.checks import get_valid_rows
from tillhouse.registry import SALES, SOURCES
from tillhouse.reports.lasting import (
    PUBLIC_REPORTS,
    SECURE_REPORTS,
    publish_reports,
    read_report,
)
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import STAR_TABLES


def _summarise_report(name: str, report: DataFrame) -> DataFrame:
    amount_columns = [
        column
        for column in ("sale_amount", "total_sales_amount")
        if column in report.columns
    ]
    masked_pairs_expr = (
        "count(DISTINCT struct(masked_customer_name, masked_email))"
        if "masked_email" in report.columns
        else "NULL"
    )
    return report.agg(
        *alias_columns(
            report_name=literal(name),
            row_count="count(*)",
            total_sales_amount=f"sum(CAST({amount_columns[0] if amount_columns else 'NULL'} AS {AMOUNT_TYPE}))",
            masked_pairs=f"CAST({masked_pairs_expr} AS BIGINT)",
        )
    )

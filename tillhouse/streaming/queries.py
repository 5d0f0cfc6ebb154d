"""Replay the streaming jobs over a Parquet extract into a new scratch warehouse. Each query returns its final table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW, RUN_ID
from tillhouse.functions.sql import alias_columns
from tillhouse.registry import (
    LOAD_COLUMNS,
    MASTERS,
    ORDER_PAYLOAD_COLUMNS,
    SALES,
    SOURCES,
)
from tillhouse.sources.warehouse import Extract, Warehouse
from tillhouse.streaming import monitors
from tillhouse.streaming.files import start_file_ingest

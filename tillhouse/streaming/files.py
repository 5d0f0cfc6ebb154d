"""Streaming file ingestion driven by file notifications."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.loader import load_files
from tillhouse.sources.deliveries import DeliveryFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream


def start_file_ingest(
    warehouse: Warehouse,
    notifications_df: DataFrame,
    folder: DeliveryFolder,
    run_id: str,
    clock: Callable[[], datetime],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads each file in ``folder`` whose ``object_path`` appears in ``notifications_df``.

    Notifications, such as object store events, avoid listing the whole folder for each batch and also cover empty
    files. Each micro-batch runs a regular load, so duplicate notifications do not duplicate data. Load attempts are
    identified by batch ID rather than timestamp, so replaying a batch does not record its files again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.filter("object_path IS NOT NULL").distinct()
        load_files(
            warehouse,
            folder,
            run_id,
            clock(),
            attempt=f"batch {batch_id}",
            files=files_df,
        )

    return start_stream(
        notifications_df.select("object_path"),
        warehouse,
        "file_ingest",
        process_batch,
        interval,
    )

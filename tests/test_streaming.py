from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from tests.building import make_df, make_raw_masters, make_sale, make_threshold
from tests.comparing import collect_tuples
from tillhouse.defaults import NOW
from tillhouse.sources.catalog import TABLES
from tillhouse.sources.table import Table
from tillhouse.streaming import monitors


class SalesFileStream:
    """A streaming file source of raw sales that tests can append to."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._spark = spark
        self._path = str(folder)
        self._columns = TABLES["sales_raw"].columns
        self.stream = spark.readStream.schema(self._columns).parquet(self._path)

    def deliver(self, *rows):
        make_df(self._spark, list(rows), self._columns).write.mode("append").parquet(
            self._path
        )


@pytest.fixture
def feed(spark, tmp_path):
    return SalesFileStream(spark, tmp_path / "feed")


@pytest.fixture
def run_with_crash(monkeypatch):
    """Crash a streaming job after it writes a table but before Spark commits the micro-batch, then restart it."""

    def run(start_job, spec):
        original_publish = Table.publish

        def publish_and_crash(table, state):
            original_publish(table, state)
            if table.spec == spec:
                raise OSError("crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Table, "publish", publish_and_crash)
            start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def test_quality_monitor_updates_grades_and_counts_duplicates_across_batches(
    stocked, feed, run_with_crash
):
    warehouse = stocked(
        dq_rule_thresholds=[make_threshold("sales", "DUPLICATE_ORDER_ID", "0", "40")],
        **make_raw_masters()
    )

    def start_monitor():
        return monitors.start_quality_monitor(warehouse, feed.stream, lambda: NOW)

    feed.deliver(make_sale("O1"), make_sale(None))
    start_monitor().awaitTermination()
    assert collect_tuples(warehouse.read(monitors.SALES_GRADES)) == [
        ("r1", "DUPLICATE_ORDER_ID", 2, 0, "PASS")
    ]
    feed.deliver(make_sale("O1"), make_sale(None))
    run_with_crash(start_monitor, monitors.SALES_COUNTS)
    assert collect_tuples(warehouse.read(monitors.SALES_GRADES)) == [
        ("r1", "DUPLICATE_ORDER_ID", 4, 2, "FAIL")
    ]

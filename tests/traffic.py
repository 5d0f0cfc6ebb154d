"""Helpers for measuring a job's shuffle volume from a dedicated Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        task_metrics = [
            json.loads(line).get("Task Metrics")
            for line in Path(log_dir, "job").read_bytes().splitlines()
        ]
    assert any(task_metrics)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
        if metrics
    )


def incompressible_text_expr(seed: str, length: int) -> str:
    """Return a SQL expression for synthetic text, derived from ``seed``, that shuffle compression cannot shrink."""
    return f"concat({', '.join(f'sha2(concat({seed}, {chunk}), 256)' for chunk in range(length // 64))})"

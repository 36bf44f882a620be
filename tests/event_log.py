"""Collect workload metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from tiffin.storage.files import get_java_class


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield workload metrics that are populated when the `with` block exits."""
    spark_context = spark._jsc.sc()
    totals = WorkloadMetrics()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = get_java_class(
            spark, "org.apache.spark.scheduler.EventLoggingListener"
        )(
            "measured",
            get_java_class(spark, "scala.Option").empty(),
            get_java_class(spark, "java.net.URI")(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield totals
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, Path(log_dir, "measured").read_bytes().splitlines()
        ):
            totals.jobs += event["Event"] == "SparkListenerJobStart"
            if metrics := event.get("Task Metrics"):
                totals.rows_read += metrics["Input Metrics"]["Records Read"]
                totals.rows_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals.bytes_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals.rows_written += metrics["Output Metrics"]["Records Written"]

"""Parquet file stream sources and helpers for running and replaying streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tiffin.operators.partitions import estimated_bytes
from tiffin.session import STATE_SETTINGS, overridden
from tiffin.storage import files
from tiffin.storage.scratch import create_scratch_folder

FILES_PER_BATCH = 1000
_INPUT_BYTES_PER_PARTITION = 64 << 20


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, at most `files_per_batch` per batch."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class _Replay:
    """Randomly partitions a table's rows into deliveries and moves them into an inbox folder."""

    def __init__(self, rows: DataFrame, num_deliveries: int):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        folder = create_scratch_folder(self.spark, "replay")
        self.waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        deliveries = rows.withColumn("delivery", floor(rand(seed=0) * num_deliveries))
        deliveries.write.options(**files.ZSTD_WRITE_OPTIONS).partitionBy(
            "delivery"
        ).parquet(self.waiting)
        files.make_folder(self.spark, self.inbox)

    def deliver(self, count: int) -> DataFrame:
        """Move the next `count` deliveries and return a stream sized for one delivery per batch."""
        file_counts = [1]
        for name in files.list_names(self.spark, self.waiting)[:count]:
            file_counts.append(
                len(files.list_names(self.spark, f"{self.waiting}/{name}"))
            )
            files.move(self.spark, f"{self.waiting}/{name}", f"{self.inbox}/{name}")
        files_per_batch = min(max(file_counts), FILES_PER_BATCH)
        return read_inbox(self.spark, self.inbox, self.schema, files_per_batch)


def replay(
    build_writer: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    num_deliveries: int = 3,
) -> None:
    """Replay all rows of the given tables through a streaming job, unchanged but out of order.

    The job is stopped after the first delivery and resumes from its checkpoint for the rest.
    """
    replays = [_Replay(rows, num_deliveries) for rows in tables]
    # A query's shuffle partition count is fixed on its first start and each partition has its own
    # state store, so avoid creating more partitions than the input needs.
    spark = tables[0].sparkSession
    partitions_for_input = (
        sum(map(estimated_bytes, tables)) // _INPUT_BYTES_PER_PARTITION
    )
    max_partitions = max(partitions_for_input, spark.sparkContext.defaultParallelism)
    conf_key = "spark.sql.shuffle.partitions"
    with overridden(
        spark,
        {
            **STATE_SETTINGS,
            conf_key: min(max_partitions, int(spark.conf.get(conf_key))),
        },
    ):
        for count in (1, num_deliveries - 1):
            run_available_now(
                build_writer(*[source.deliver(count) for source in replays])
            )

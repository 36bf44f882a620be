"""DataFrame size estimation and partitioning helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.tiffin.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

_SMALL_BYTES_PER_CORE = 8 << 20
_MAX_SMALL_BYTES = 128 << 20
_TRIVIAL_BYTES = 256 << 10
_SINGLE_PARTITION_BYTES = 64 << 10


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: close for materialized data, too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_large(rows: DataFrame) -> bool:
    """Check whether the input is large enough to justify an extra scan to avoid a shuffle."""
    return not (rows.isStreaming or is_small(rows) or _should_repartition(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_small(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few megabytes of Parquet yield only one or two scan tasks but take seconds of JSON parsing.
    Large inputs already have enough tasks and are not repartitioned.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or not _should_repartition(rows):
        return rows
    return rows.repartition(cores, *columns)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny materialized input to one partition so that grouping needs no shuffle."""
    is_tiny = not df.isStreaming and estimated_bytes(df) <= _SINGLE_PARTITION_BYTES
    return df.coalesce(1) if is_tiny else df


def rebalance_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Cluster rows by the output partition column, allowing Spark to split large partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) <= _get_small_input_threshold(cores):
        return rows.repartition(cores, column)
    return rows.hint("rebalance", column)


def _should_repartition(rows: DataFrame) -> bool:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return _TRIVIAL_BYTES < estimated_bytes(rows) <= _get_small_input_threshold(cores)


def _get_small_input_threshold(cores: int) -> int:
    return min(cores * _SMALL_BYTES_PER_CORE, _MAX_SMALL_BYTES)

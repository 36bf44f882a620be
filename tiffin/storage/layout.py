"""Physical table layout: partitioning, sort order and Bloom filters for data skipping."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.functions import times
from tiffin.operators.partitions import rebalance_for_write
from tiffin.storage.files import ZSTD_WRITE_OPTIONS

ROWS_PER_GROUP_SETTING = "spark.tiffin.rowsPerGroup"
DEFAULT_ROWS_PER_GROUP = 8192

# Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so also store epoch microseconds.
MICROS = "_micros"

_FALSE_POSITIVE_RATE = 1e-5
_BLOOM_BYTES_PER_ROW = 8


@dataclass(frozen=True)
class Layout:
    """A file layout sorted by `sorted_by`, with row group Bloom filters on `indexed` columns.

    `time_column` lets reads skip rows before a timestamp. `day_column` partitions the table by day.
    Each partition is written by a single task unless `large_days` is set.
    """

    sorted_by: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    time_column: str | None = None
    day_column: str | None = None
    large_days: bool = False

    @property
    def subfolders(self) -> list[str]:
        """The columns to partition files by."""
        return [self.day_column] if self.day_column else []

    def arrange(self, df: DataFrame, max_partitions: int | None = None) -> DataFrame:
        """Partition and sort rows for writing, using at most `max_partitions` tasks if given.

        Sorting within each file keeps row group ranges narrow enough for data skipping, so only
        partitioned tables are shuffled to reduce the file count.
        """
        sort_columns = [F.expr(expr) for expr in (*self.subfolders, *self.sorted_by)]
        if max_partitions and self.subfolders:
            df = df.repartitionByRange(max_partitions, *sort_columns)
        elif max_partitions:
            df = df.coalesce(max_partitions)
        elif self.large_days:
            df = rebalance_for_write(df, self.day_column)
        elif self.day_column:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            df = df.repartition(parallelism, self.day_column)
        if self.time_column:
            df = df.withColumn(MICROS, times.epoch_micros(col(self.time_column)))
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def since(self, start_time: datetime) -> Column:
        """Build a `time_column >= start_time` filter. Files without `_micros` are read in full."""
        micros = col(MICROS)
        pushed_filter = micros.isNull() | (
            micros >= times.epoch_micros(times.literal(start_time))
        )
        return pushed_filter & (col(self.time_column) >= times.literal(start_time))

    def write_options(self, spark: SparkSession) -> dict[str, object]:
        """Return the Parquet write options.

        Indexed tables use small row groups, because lookups read whole row groups.
        """
        if not self.indexed:
            return dict(ZSTD_WRITE_OPTIONS)
        rows_per_group = int(
            spark.conf.get(ROWS_PER_GROUP_SETTING, str(DEFAULT_ROWS_PER_GROUP))
        )
        options = {
            **ZSTD_WRITE_OPTIONS,
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": max(
                rows_per_group * _BLOOM_BYTES_PER_ROW, 4096
            ),
        }
        for column in self.indexed:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.fpp#{column}"] = _FALSE_POSITIVE_RATE
        return options

"""Helpers for running Arrow and NumPy code in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.texts import SLICE_BYTES, SLICE_ROWS, Texts
from tiffin.session import overridden
from tiffin.shipping import ship_library
from tiffin.storage.scratch import create_scratch_folder, scratch_scope

BATCH_BYTES = 12 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_with_cleanup(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, cleaning up shuffle files."""
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, cleaning up its shuffle files and intermediate data."""
    path = create_scratch_folder(spark, "rows")
    with scratch_scope(), overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df = compute()
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length.

    The UDF is marked non-deterministic only to stop filters on its result from re-evaluating it.
    """
    prepare_workers(SparkSession.active())

    def process_batch(*columns):
        result = func(*columns)
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type).asNondeterministic()


def make_text_udf(
    func: Callable[[Texts], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
    rows: int = SLICE_ROWS,
) -> Callable[[Column | str], Column]:
    """Create a UDF applying `func` to bounded slices of whole texts, treating null as empty."""

    def process_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in Texts.of(column).slices(size, rows)]
        )

    return make_batch_udf(process_slices, return_type)


def flat_map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Flat-map Arrow batches with `func`, which yields each output batch as a list of columns."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def get_partition_count(
    spark: SparkSession, num_groups: int, groups_per_task: int
) -> int:
    """Return a partition count for small, compute-heavy groups Spark would otherwise coalesce."""
    return max(
        min(num_groups, 2 * spark.sparkContext.defaultParallelism),
        num_groups // groups_per_task,
        1,
    )

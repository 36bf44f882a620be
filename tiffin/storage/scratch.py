"""Intermediate results, written as Parquet into the shared folder named by `spark.checkpoint.dir`.

A written result survives the loss of any executor, is computed once however often it is used, and
tells Spark its true size, so joins against it are broadcast only when it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

from tiffin.storage.files import ZSTD_WRITE_OPTIONS, ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the enclosing scope or the application exits."""
    folder = ManagedFolder(spark, get_shared_root(spark), f"tiffin-{label}")
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so recurring jobs don't accumulate them."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back.

    `dense` applies the same zstd compression as tables use, which is worthwhile for full batches.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").options(**(ZSTD_WRITE_OPTIONS if dense else {})).parquet(
        folder
    )
    return spark.read.schema(df.schema).parquet(folder)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for cheap reuse, unless it is only a scan with projections and filters."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df if plan.nodeName() == "LogicalRelation" else materialize(df, dense=True)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None, dense: bool = False
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or those matching `condition`, in a single pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count(when(condition, 1))
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("rows")), dense
    )
    return materialized_df, observation.get["rows"]

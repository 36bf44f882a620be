"""Many-to-many joins with skew handling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tiffin.operators.keyed import join_lookup
from tiffin.operators.partitions import get_rows_per_task
from tiffin.storage.scratch import materialize

TILE_SIDE = 64

_MAX_TASKS = 1 << 17


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys and scaling the task count to the output.

    AQE splits a join based on its input size, which can be tiny even when the output is huge. Here
    the rows of a skewed key are hashed into blocks, and each tile (one left and one right block)
    becomes a separate join key. Both sides must be cheap to read twice.
    """
    key = list(key)
    key_counts = left.groupBy(*key).agg(count("*").alias("_left"))
    key_counts = key_counts.join(
        right.groupBy(*key).agg(count("*").alias("_right")), key
    )
    pair_count = col("_left").cast("double") * col("_right")
    skewed_keys = materialize(key_counts.filter(pair_count > TILE_SIDE**2))
    skewed_pair_count = skewed_keys.agg(F.sum(pair_count)).first()[0]
    if not skewed_pair_count:
        return left.join(right, key)

    spark = left.sparkSession
    num_partitions = min(
        math.ceil(skewed_pair_count / max(get_rows_per_task(spark), TILE_SIDE**2)),
        _MAX_TASKS,
    )
    num_partitions = max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_key = [*key, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), _count_blocks(salt_column))
        salted = join_lookup(df, skewed_keys, key, "left").withColumn(salt_column, salt)
        other_salts = explode(sequence(lit(0), _count_blocks(other_salt_column) - 1))
        return salted.withColumn(other_salt_column, other_salts).repartition(
            num_partitions, *salted_key
        )

    # Force a sort-merge join: broadcasting either side would undo its repartitioning.
    salted_left = salt_and_replicate(left, "_left", "_right").hint("merge")
    return salted_left.join(
        salt_and_replicate(right, "_right", "_left"), salted_key
    ).drop("_left", "_right")


def _count_blocks(size: str) -> Column:
    return coalesce(ceil(col(size) / TILE_SIDE), lit(1))

"""Surrogate id generation without a database sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tiffin.operators.keyed import anti_join
from tiffin.operators.partitions import union_all
from tiffin.operators.sequences import add_window_columns, count_before
from tiffin.storage.scratch import materialize


def hashed_id(key: Sequence[str], attempt: int) -> Column:
    """Return the candidate surrogate id for a key on the given attempt.

    Hashing needs no coordination and is deterministic across reruns. However, 64-bit hashes do
    collide among billions of keys, so a key may need several attempts. The attempt is hashed
    first to seed the key's hash, so that two colliding keys get different ids on retry.
    """
    return xxhash64(lit(attempt), *key)


def get_id_assignments(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `id` and `key` of new and existing rows, flagged by `is_new`."""
    inputs = {False: existing_df, True: rows}
    return union_all(
        df.select("id", lit(is_new).alias("is_new"), struct(*key).alias("key"))
        for is_new, df in inputs.items()
    )


def find_id_collisions(assignments: DataFrame) -> DataFrame:
    """Return ids assigned to more than one key, comparing keys by an independent second hash."""
    fingerprint = xxhash64("key")
    ids = assignments.groupBy("id").agg(
        (F.min(fingerprint) != F.max(fingerprint)).alias("is_shared")
    )
    return ids.filter("is_shared").select("id")


def rehash_collisions(
    rows: DataFrame, assignments: DataFrame, key: Sequence[str], attempt: int
) -> DataFrame:
    """Rehash colliding keys. The existing key keeps the id, or the smallest key if all are new."""
    collisions = assignments.join(materialize(find_id_collisions(assignments)), "id")
    owners = collisions.groupBy("id").agg(
        F.min(struct("is_new", "key"))["key"].alias("owner")
    )
    rehashed_id = when(struct(*key) != col("owner"), hashed_id(key, attempt))
    with_owners = rows.join(materialize(owners), "id", "left")
    return with_owners.withColumn("id", coalesce(rehashed_id, "id")).select(
        *rows.columns
    )


def assign_sequential_ids(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return rows with new keys, assigning gapless ids by `order` after the maximum existing id."""
    max_id = existing_df.agg(F.max("id")).first()[0] or 0
    numbered = add_window_columns(
        anti_join(rows, existing_df, key), [], order, id=count_before()
    )
    return numbered.withColumn("id", col("id") + max_id + 1)

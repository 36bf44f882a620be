"""Ranking, deduplication and joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tiffin.operators.key_filters import prefilter_by_keys


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `place`.

    Spark plans this as a window group limit: each task emits at most `n` rows per key, so
    a hot key is reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`."""
    return top_n_per_key(rows, key, order, 1).drop("place")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with unique keys.

    Adaptive query execution (AQE) splits a skewed key only if the join shares its partitioning with
    neither the upstream nor the downstream aggregation. A null-safe comparison guarantees this by
    partitioning on expressions other than the bare key. Null keys still never match.
    """
    lookup_columns = [
        col("other")[name].alias(name) for name in lookup_df.columns if name not in key
    ]
    return join_as_struct(rows, lookup_df.dropna(subset=list(key)), key, how).select(
        *rows.columns, *lookup_columns
    )


def keys_equal_null_safe(key: Sequence[str]) -> Column:
    """Build a null-safe equality condition between the key columns and the `other` struct."""
    return expr(" and ".join(f"`{column}` <=> other.`{column}`" for column in key))


def join_as_struct(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the key, adding the matching row of `others` as the struct `other` (null if none)."""
    return rows.join(
        others.select(struct("*").alias("other")), keys_equal_null_safe(key), how
    )


def matching(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in `others`, using a null-safe semi join."""
    candidates = prefilter_by_keys(rows, others, key)
    return candidates.join(
        _select_distinct_keys(others, key), keys_equal_null_safe(key), "left_semi"
    )


def anti_join(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in `others`, using a null-safe anti join."""
    return rows.join(
        _select_distinct_keys(others, key), keys_equal_null_safe(key), "left_anti"
    )


def _select_distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(*key).distinct().select(struct(*key).alias("other"))

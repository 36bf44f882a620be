"""Lag, lead and running aggregates for window partitions of any size.

A window sorts each key in one task, which fails when a single user, restaurant or the whole log
forms a huge partition. `add_window_columns` therefore range-partitions large groups into slices,
runs the window within each slice, and combines the results using one summary row per slice. Small
groups use a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tiffin.operators.keyed import matching, keys_equal_null_safe, anti_join
from tiffin.operators.partitions import estimated_bytes, get_rows_per_task
from tiffin.storage.scratch import materialize, materialize_and_count

# Skip the row count if the input can't exceed the per-task limit even at this row size.
_MIN_BYTES_PER_ROW = 8


class WindowExpression(NamedTuple):
    """A value computed for each row from its preceding or following rows.

    `over` is the window function. It runs on the rows of a slice and again on the per-slice
    summaries, which `summarize` aggregates from a value and its sort key. `combine` merges the
    results, taking the within-slice result first.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[..., Column]


def previous_row(*columns: str) -> WindowExpression:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    return WindowExpression(
        struct(*columns), lambda v, window: lag(v).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> WindowExpression:
    """Return a struct of `columns` from the next row, or null for a group's last row."""
    return WindowExpression(
        struct(*columns), lambda v, window: lead(v).over(window), min_by, coalesce
    )


def sum_before(value: Column) -> WindowExpression:
    """Return the sum of `value` over all preceding rows, or 0 if there are none."""
    return WindowExpression(
        value,
        lambda v, window: F.sum(v).over(_preceding_frame(window)),
        lambda v, _: F.sum(v),
        lambda *sums: sum(coalesce(partial_sum, lit(0)) for partial_sum in sums),
    )


def count_before() -> WindowExpression:
    """Return the number of preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> WindowExpression:
    """Return the maximum non-null `value` over all preceding rows."""
    return WindowExpression(
        value,
        lambda v, window: F.max(v).over(_preceding_frame(window)),
        lambda v, _: F.max(v),
        lambda *maxima: greatest(*maxima, lit(None)),
    )


def add_window_columns(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **exprs: WindowExpression
) -> DataFrame:
    """Add a column per window expression, partitioned by `key` and sorted ascending by `order`.

    `order` must be unique within each key. With an empty key, all rows form one group.
    """
    if not key:
        return _apply_sliced_windows(materialize(rows), key, order, exprs)
    rows_per_task = get_rows_per_task(rows.sparkSession)
    if estimated_bytes(rows) <= rows_per_task * _MIN_BYTES_PER_ROW:
        return _apply_single_window(rows, key, order, exprs)
    rows, row_count = materialize_and_count(rows)
    if row_count <= rows_per_task:
        return _apply_single_window(rows, key, order, exprs)
    return add_window_columns_from_scan(rows, key, order, **exprs)


def add_window_columns_from_scan(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **exprs: WindowExpression
) -> DataFrame:
    """Add window columns to keyed input that is cheap to rescan.

    Works like `add_window_columns`, but materializes only the rows of skewed keys.
    """
    key_counts = rows.groupBy(*key).agg(count("*").alias("_rows"))
    is_skewed = col("_rows") > get_rows_per_task(rows.sparkSession)
    skewed_keys, skewed_key_count = materialize_and_count(key_counts.filter(is_skewed))
    if not skewed_key_count:
        return _apply_single_window(rows, key, order, exprs)
    non_skewed = _apply_single_window(
        anti_join(rows, skewed_keys, key), key, order, exprs
    )
    return non_skewed.unionByName(
        _apply_sliced_windows(matching(rows, skewed_keys, key), key, order, exprs)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_single_window(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, WindowExpression],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumns(
        {
            name: expr.combine(expr.over(expr.value, window))
            for name, expr in exprs.items()
        }
    )


def _apply_sliced_windows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, WindowExpression],
) -> DataFrame:
    # Range bounds are sampled, so materialize the slice ids to keep them stable across both reads.
    range_partitioned = rows.repartitionByRange(*key, *order)
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))
    slice_key = [*key, "_slice"]

    sort_key = struct(*order)
    summaries = sliced.groupBy(*slice_key).agg(
        *[
            expr.summarize(expr.value, sort_key).alias(name)
            for name, expr in exprs.items()
        ]
    )
    # One row per key and shuffle partition, so this window stays small regardless of group size.
    summary_window = Window.partitionBy(*key).orderBy("_slice")
    carryover = summaries.withColumns(
        {name: expr.over(col(name), summary_window) for name, expr in exprs.items()}
    )
    carryover = materialize(carryover).select(struct("*").alias("other"))

    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    window_columns = [
        expr.combine(expr.over(expr.value, slice_window), col("other")[name]).alias(
            name
        )
        for name, expr in exprs.items()
    ]
    return sliced.join(carryover, keys_equal_null_safe(slice_key)).select(
        *rows.columns, *window_columns
    )

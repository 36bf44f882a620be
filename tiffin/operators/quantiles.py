"""Quantiles per key for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from tiffin.operators.keyed import join_lookup
from tiffin.operators.sequences import add_window_columns, sum_before
from tiffin.storage.scratch import materialize

# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_exact_percentiles(
    df: DataFrame, key: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles: the value at rank ceil(p * n / 100) of a key's n values.

    `percentiles` maps each output column name to its p. Spark's `percentile` holds a whole group
    in memory; this uses cumulative counts over sorted slices instead. `df` is read twice.
    """
    frequencies = df.groupBy(*key, column).agg(count("*").alias("_times"))
    ranked = add_window_columns(
        frequencies, key, [column], _below=sum_before(col("_times"))
    )
    key_counts = materialize(df.groupBy(*key).agg(count("*").alias("_size")))
    scaled_rank = (col("_below") + col("_times")) * 100
    return (
        join_lookup(ranked, key_counts, key)
        .groupBy(*key)
        .agg(
            *[
                F.min(
                    when(scaled_rank >= col("_size") * percentile, col(column))
                ).alias(name)
                for name, percentile in percentiles.items()
            ]
        )
    )


def compute_approx_percentiles(
    df: DataFrame, key: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute approximate percentiles, count and max per key without sorting.

    Results match `compute_exact_percentiles` within the sketch's rank error. The sketch uses
    doubles, which can't represent every decimal, so a second pass over `df` maps each estimate
    back to an actual value.
    """
    value = col(column)
    fractions = [percentile / 100 for percentile in percentiles.values()]
    sketch = percentile_approx(value.cast("double"), fractions, SKETCH_ACCURACY)
    with_estimates = join_lookup(
        df, df.groupBy(*key).agg(sketch.alias("_estimates")), key
    )
    return with_estimates.groupBy(*key).agg(
        count("*").alias("count"),
        *[
            F.min(when(value.cast("double") >= col("_estimates")[index], value)).alias(
                name
            )
            for index, name in enumerate(percentiles)
        ],
        F.max(value).alias("max"),
    )

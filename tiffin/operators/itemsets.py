"""Exact frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, overlapping baskets make it enumerate
exponentially many itemsets. Like Apriori, this extends only frequent itemsets, one item at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc

from tiffin.operators.keyed import top_n_per_key
from tiffin.operators.pairs import tiled_join
from tiffin.operators.partitions import union_all
from tiffin.storage.scratch import materialize, materialize_and_count

# A basket is considered large if it contains more than this many extensions of one itemset.
LARGE_BASKET_THRESHOLD = 64


def find_frequent_itemsets(
    items: DataFrame,
    min_count: int,
    max_size: int,
    basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items that occur in at least `min_count` baskets.

    `items` must contain distinct (`basket`, `item`) rows. Returns the sorted `items` and the
    `basket_count` of each itemset.
    """
    occurrences = items.select("basket", col("item").alias("item_1"))
    results = []
    for size in range(1, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        if size > 1:
            occurrences = _extend_itemsets(
                occurrences, item_cols, min_count, basket_threshold
            )
        counts = occurrences.groupBy(*item_cols).agg(count("*").alias("basket_count"))
        frequent = counts.filter(col("basket_count") >= min_count)
        if size < max_size:
            frequent = materialize(frequent)
            occurrences = materialize(
                occurrences.join(frequent, item_cols, "left_semi")
            )
        if size > 1:
            results.append(
                frequent.select(array(*item_cols).alias("items"), "basket_count")
            )
    return union_all(results)


def _extend_itemsets(
    occurrences: DataFrame, item_cols: list[str], min_count: int, basket_threshold: int
) -> DataFrame:
    """Extend each frequent itemset by one item and return the candidates' basket occurrences.

    A frequent extension occurs in at least `min_count` of the itemset's baskets, so the largest
    `min_count - 1` can skip candidate generation and only be checked for candidates from the rest.
    A very large basket therefore counts fully towards support without a quadratic self-join.
    """
    *prefix_cols, last_col, new_col = item_cols
    itemset_cols = [*prefix_cols, last_col]
    join_keys = ["basket", *prefix_cols]
    extensions = occurrences.withColumnRenamed(last_col, new_col)

    def generate_candidates(seeds: DataFrame) -> DataFrame:
        return tiled_join(seeds, extensions, join_keys).filter(
            col(last_col) < col(new_col)
        )

    group_sizes = occurrences.groupBy(*join_keys).agg(count("*").alias("width"))
    large_groups, large_group_count = materialize_and_count(
        group_sizes.filter(col("width") > basket_threshold)
    )
    if not large_group_count or min_count == 1:
        return generate_candidates(occurrences)

    largest_first = [desc("width"), "basket"]
    deferred = top_n_per_key(
        occurrences.join(large_groups, join_keys),
        itemset_cols,
        largest_first,
        min_count - 1,
    )
    deferred = materialize(deferred.select(*occurrences.columns))
    candidates = materialize(
        generate_candidates(
            occurrences.join(deferred, occurrences.columns, "left_anti")
        )
    )
    deferred_candidates = (
        candidates.select(*item_cols).distinct().join(deferred, itemset_cols)
    )
    return candidates.unionByName(
        deferred_candidates.join(extensions, [*join_keys, new_col], "left_semi")
    )

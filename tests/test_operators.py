"""Tests comparing the operators' default and skew-handling paths with brute-force Python."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.comparing import assert_same_rows
from tiffin.monitoring.backlog import plan_catch_up_batches
from tiffin.operators import sequences
from tiffin.operators.batches import get_next_batch
from tiffin.operators.components import connected_components
from tiffin.operators.intervals import as_of_join
from tiffin.operators.itemsets import find_frequent_itemsets
from tiffin.operators.key_filters import prefilter_by_keys, split_by_keys
from tiffin.operators.keyed import matching, anti_join
from tiffin.operators.quantiles import compute_exact_percentiles

NEW_YEAR = datetime(2024, 1, 1)


def time_at_micros(micros):
    return NEW_YEAR + timedelta(microseconds=micros)


@pytest.mark.parametrize("key", [["key"], []])
def test_window_columns_match_brute_force(spark, either_size, key):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 3 + ["a", "b", "z"]
    rows = [
        (rng.choice(keys), n, rng.choice([None, rng.randint(-9, n)])) for n in range(60)
    ]
    result_df = sequences.add_window_columns(
        spark.createDataFrame(rng.sample(rows, len(rows)), "key string, n int, v int"),
        key,
        ["n"],
        before=sequences.previous_row("v"),
        after=sequences.next_row("v"),
        position=sequences.count_before(),
        total=sequences.sum_before(col("v")),
        peak=sequences.max_before(col("v")),
    )

    def compute_expected_row(row):
        partition = [other for other in rows if not key or other[0] == row[0]]
        index = partition.index(row)
        preceding = [v for *_, v in partition[:index] if v is not None]
        lag = partition[index - 1][2:] if index else None
        lead = partition[index + 1][2:] if index + 1 < len(partition) else None
        return (*row, lag, lead, index, sum(preceding), max(preceding, default=None))

    assert_same_rows(result_df, map(compute_expected_row, rows))


@pytest.mark.parametrize("include_start", [False, True])
def test_as_of_join_with_overlapping_empty_and_reversed_intervals(
    spark, either_size, include_start
):
    rng = random.Random(2)
    keys = ["hot"] * 12 + ["warm"] * 3 + ["a", None]
    versions = [
        (
            rng.choice(keys),
            value,
            time_at_micros(rng.randrange(50)),
            time_at_micros(rng.randrange(70)),
        )
        for value in rng.sample(range(1000), 70)
    ]
    versions.append(("single", 5, time_at_micros(3), time_at_micros(9)))
    probes = [
        (key, time_at_micros(n))
        for key in {*keys, "single", "unknown"}
        for n in range(-1, 72)
    ]
    probes += [
        ("hot", None),
        ("single", None),
        ("hot", time_at_micros(20)),
        ("hot", time_at_micros(20)),
    ]
    schema = "key string, v int, active_from timestamp_ntz, active_to timestamp_ntz"
    result_df = as_of_join(
        spark.createDataFrame(probes, "key string, at timestamp_ntz"),
        spark.createDataFrame(versions, schema),
        "key",
        "at",
        col("v"),
        include_start,
    )

    def compute_expected_row(key, ts):
        matches = [
            value
            for version_key, value, start, end in versions
            if key
            and ts
            and version_key == key
            and start <= ts < end
            and (include_start or start < ts)
        ]
        return key, ts, min(matches, default=None), len(matches)

    assert_same_rows(result_df, [compute_expected_row(*probe) for probe in probes])


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, as_if_large):
    df = spark.range(50_000).select(nullif("id", lit(7)).alias("id"))
    batch_df = spark.range(100).select(nullif("id", lit(7)).cast("int").alias("id"))
    candidates_df, unmatched_df = split_by_keys(df, batch_df, ["id"])
    assert 100 <= prefilter_by_keys(df, batch_df, ["id"]).count() < 150
    assert matching(df, batch_df, ["id"]).count() == 100
    assert (
        candidates_df.count() + anti_join(unmatched_df, batch_df, ["id"]).count()
        == 50_000
    )


def test_capped_batch_counts_distinct_changes_and_includes_ties(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("d", 2),
        ("e", 3),
        ("f", None),
    ]
    feed_df = spark.createDataFrame(rows, "key string, position int")
    batch = get_next_batch(feed_df, "position", 0, cap=2, key=["key"])
    assert (batch.next_mark, feed_df.filter(batch.condition).count()) == (2, 6)
    assert get_next_batch(feed_df, "position", 3) is None
    with pytest.raises(ValueError):
        get_next_batch(feed_df, "position", 0, cap=0)


def test_catch_up_batches_are_planned_across_many_blocks(spark, either_size):
    rng, cap = random.Random(3), 3
    change_counts = {
        name: rng.choices([1, 1, 1, 1, 2, 3, 4, 30], k=25)
        for name in ("users", "orders")
    }
    changes = [
        (name, NEW_YEAR, time_at_micros(micros), str(object_id))
        for name, counts in change_counts.items()
        for micros, count in enumerate(counts, start=1)
        for object_id in [0, *range(count)]
    ]
    expected = []
    for name, counts in change_counts.items():
        run_no, watermark, batch_size = 1, NEW_YEAR, 0
        for micros, count in enumerate(counts, start=1):
            batch_size += count
            if batch_size >= cap or micros == len(counts):
                expected.append(
                    (name, run_no, watermark, time_at_micros(micros), batch_size)
                )
                run_no = run_no + 1
                watermark = time_at_micros(micros)
                batch_size = 0
    schema = "collection string, mark timestamp_ntz, update_ts timestamp_ntz, object_id string"
    assert_same_rows(
        plan_catch_up_batches(spark.createDataFrame(changes, schema), cap), expected
    )


def test_connected_components_of_chain_cycle_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        (201, 202),
        (202, 200),
        (200, 201),
        (201, 200),
        (500, 500),
    ]
    edges += [(320, leaf) for leaf in range(300, 340)]
    expected = [
        (node, node // 100 * 100)
        for node in [*range(1, 100), 201, 202, *range(301, 340)]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("wide", [2, 100])
def test_itemset_counts_are_exact_for_large_baskets(spark, wide):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(20), size) for size in [20, 18, 15, 12, *[1, 2, 3, 4] * 8]
    ]
    support_counts = Counter(
        itemset
        for items in baskets
        for n in (2, 3)
        for itemset in combinations(sorted(items), n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item int"), 3, 3, wide
    )
    assert_same_rows(
        [(tuple(items), count) for items, count in result_df.collect()],
        [(items, count) for items, count in support_counts.items() if count >= 3],
    )


def test_exact_percentiles(spark, either_size):
    rng = random.Random(6)
    groups = {size: sorted(rng.choices(range(30), k=size)) for size in (1, 2, 20, 101)}
    rows = [(size, value) for size, values in groups.items() for value in values]
    percentiles = {"median": 50, "p95": 95}
    result_df = compute_exact_percentiles(
        spark.createDataFrame(rows, "key int, v int"), ["key"], "v", percentiles
    )
    expected = [
        (
            size,
            *[
                values[math.ceil(size * percent / 100) - 1]
                for percent in percentiles.values()
            ],
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result_df, expected)

"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.event_log import measured
from tiffin import catalog
from tiffin.functions.times import TIME_FLOOR
from tiffin.operators import itemsets
from tiffin.operators.batches import get_next_batch
from tiffin.operators.keyed import join_lookup
from tiffin.operators.pairs import tiled_join
from tiffin.operators.partitions import estimated_bytes
from tiffin.plans.star import Star
from tiffin.quality.links import find_overlapping_versions
from tiffin.sources.folder import Sources


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "parsed_inputs"),
    [("payment_lines", 1), ("sales_asof_exact", 1), ("settlement_monthly_rollup", 2)],
)
def test_each_input_is_parsed_once_inside_the_jvm(spark, odd_dir, name, parsed_inputs):
    result_df = catalog.named_queries()[name](spark, odd_dir)
    optimized_plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized_plan.count("parseJson") == parsed_inputs
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", get_executed_plan(result_df)
    )


def test_latest_orders_applies_partial_window_limit_before_single_shuffle(
    spark, odd_dir
):
    plan = get_executed_plan(Star.from_folder(spark, odd_dir).latest_orders)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_events_are_filtered_at_scan_and_unused_payload_column_is_pruned(
    spark, odd_dir
):
    events_df = Sources(spark, odd_dir).events().filter("event_type = 'rank_offer'")
    plan = get_executed_plan(events_df.select("id"))
    assert "event_value" not in plan
    assert re.search(r"Filter.*rank_offer.*\n.*FileScan", plan)


def test_parsing_does_not_reduce_size_estimates(spark, sample_dir):
    sources = Sources(spark, sample_dir)
    star = Star(sources)
    assert estimated_bytes(star.lines) >= estimated_bytes(sources.outbox())
    assert estimated_bytes(star.latest_orders) >= estimated_bytes(
        sources.feed("orders")
    )


def test_watermark_and_event_type_filters_are_pushed_down(spark, odd_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(Star(Sources(spark, odd_dir).up_to(outbox=77)).lines)
    filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "LessThanOrEqual(id,77)" in filters
        and "EqualTo(event_type,bonus_transaction)" in filters
    )


def test_capped_batch_does_not_shuffle_backlog(spark, sample_dir):
    feed_df = Sources(spark, sample_dir).feed("orders")
    with measured(spark) as metrics:
        assert get_next_batch(
            feed_df, "update_ts", TIME_FLOOR, cap=10, key=["object_id"]
        )
    assert metrics.rows_shuffled <= 20 < metrics.rows_read / 100


@pytest.mark.parametrize("repeats", [1, 30, 3000])
def test_capped_batch_search_expands_past_duplicates(spark, settings, repeats):
    df = spark.range(10 * repeats).selectExpr("id % 10 + 1 position")
    with settings({"spark.tiffin.rowsPerTask": 1000}):
        assert [
            get_next_batch(df, "position", 0, cap).next_mark for cap in (4, 11)
        ] == [4, 10]


def max_task_row_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_overlap_join_on_hot_product_key_is_distributed_across_tasks(spark):
    products_df = spark.range(2000).selectExpr(
        "'p' product_id",
        "string(id) restaurant_id",
        "1 product_price",
        *(
            f"timestamp_ntz'2024-01-01' {name}"
            for name in ("restaurant_from", "active_from")
        ),
        "timestamp_ntz'2099-12-31' active_to",
    )
    overlaps_df = find_overlapping_versions(products_df)
    assert (
        overlaps_df.count() == 2000 * 1999 // 2
        and max_task_row_share(overlaps_df) < 0.25
    )


def test_triple_generation_for_large_baskets_is_distributed_across_tasks(
    spark, monkeypatch
):
    max_shares = []

    def spy_tiled_join(*args):
        max_shares.append(max_task_row_share(pairs_df := tiled_join(*args)))
        if len(max_shares) == 2:
            raise InterruptedError
        return pairs_df

    monkeypatch.setattr(itemsets, "tiled_join", spy_tiled_join)
    items_df = spark.range(2000).selectExpr("id % 5 basket", "id div 5 item")
    with pytest.raises(InterruptedError):
        itemsets.find_frequent_itemsets(items_df, min_count=5, max_size=3)
    assert max_shares[1] < 0.25


def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, settings
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, -1) key", "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(skew_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], "left")
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)

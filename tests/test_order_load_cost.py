"""Tests that large order loads avoid unnecessary work. Valid and malformed inputs are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparing import assert_same_rows
from tests.event_log import measured
from tests.odd_sources import order, restaurant
from tiffin.core import orders
from tiffin.core.load import CoreLoad
from tiffin.functions import json_values
from tiffin.operators.intervals import as_of_join
from tiffin.plans import documents
from tiffin.storage.scratch import materialize

OPENING = datetime(2024, 1, 1)
NOON = datetime(2024, 1, 5, 12)


def test_typical_orders_skip_numeric_literal_scan(sources_of, as_if_large, monkeypatch):
    def raise_if_scanned(source, *_):
        return when(source.isNotNull(), raise_error(lit("searched"))).cast("string")

    monkeypatch.setattr(json_values, "sealed_text", raise_if_scanned)
    feed_df = sources_of(
        order_docs=[("a", order("r", NOON), NOON), ("b", "{}", NOON)]
    ).feed("orders")
    result_df = documents.extract_typed_fields(feed_df, documents.order_members).drop(
        "update_ts", "object_value"
    )
    assert_same_rows(
        result_df, [("a", True, NOON, "r", "u", "CLOSED"), ("b", True, *[None] * 4)]
    )


def test_edge_case_orders_parse_identically_in_small_and_large_feeds(
    sources_of, settings
):
    values = [
        *[
            "10.0",
            "1.50",
            "12e3",
            "-0",
            "0.00000001",
            "1e400",
            "-1e400",
            "1" * 40,
            "7" * 1100,
        ],
        *[
            "true",
            "null",
            '"1.50"',
            '""',
            '"\\ud83c"',
            '{"name": 1.0}',
            '[{"$oid": 2.0}]',
        ],
        *["[" * 1001 + "]" * 1001, "01", "NaN", '"2024-01-05T12:00:00Z"'],
    ]
    templates = [
        '{"final_status": %s}',
        '{"user": {"id": {"$oid": %s}}}',
        '{"date": {"$date": %s}}',
    ]
    docs = [template % value for template in templates for value in values]
    docs += [
        None,
        "",
        "7",
        "[{}]",
        " {} ",
        "{} x",
        "{},{}",
        "{}] x",
        '{"a": 1, "a": 2}',
        '{"a":',
    ]
    feed_df = sources_of(order_docs=[("o", doc, NOON) for doc in docs]).feed("orders")
    small_result_df = documents.extract_typed_fields(feed_df, documents.order_members)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        large_result_df = documents.extract_typed_fields(
            feed_df, documents.order_members
        )
    assert large_result_df.dtypes == small_result_df.dtypes
    assert_same_rows(large_result_df, small_result_df)


def test_menu_parsing_can_be_deferred_to_product_load(
    warehouse, sources_of, monkeypatch
):
    requested_fields = []
    original_sift = documents.sift
    monkeypatch.setattr(
        documents,
        "sift",
        lambda *args: requested_fields.append(args[1]) or original_sift(*args),
    )
    restaurant_docs = [("r", restaurant("R", soup=5), OPENING), ("s", "{", OPENING)]
    core = warehouse.core
    load = CoreLoad(
        core, sources_of(restaurant_docs=restaurant_docs), read_menus_ahead=False
    )
    load.restaurants()
    assert requested_fields == [documents.restaurant_members]
    load.products()
    assert_same_rows(core.restaurants.read().select("restaurant_name"), [("R",)])
    assert_same_rows(
        core.products.read().select("product_id", "product_price"), [("soup", 5)]
    )
    assert core.rejected_documents["restaurants"].read().count() == 1


def test_as_of_join_does_not_rescan_input_for_key_with_many_versions(spark, settings):
    rng = random.Random(3)
    time_at_hour = lambda hours: OPENING + timedelta(hours=hours)
    intervals = [
        ("hot", value, rng.randrange(40), rng.randrange(50)) for value in range(60)
    ]
    intervals += [("cold", 1, 3, 9)]
    versions_df = spark.createDataFrame(
        [
            (key, value, time_at_hour(start), time_at_hour(end))
            for key, value, start, end in intervals
        ],
        "key string, v int, active_from timestamp_ntz, active_to timestamp_ntz",
    )
    expected = [("hot", None, None, 0)]
    for key in ("hot", "cold", "unknown", None):
        for hour in range(-1, 52):
            matches = [
                value
                for version_key, value, start, end in intervals
                if version_key == key and start < hour < end
            ]
            expected.append(
                (key, time_at_hour(hour), min(matches, default=None), len(matches))
            )
    probes_df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, at timestamp_ntz"
    )
    probes_df = materialize(probes_df.crossJoin(spark.range(100)).drop("id"))
    with settings({"spark.tiffin.intervalsPerRow": 10}), measured(spark) as metrics:
        assert_same_rows(
            as_of_join(probes_df, versions_df, "key", "at", col("v")), expected * 100
        )
    assert metrics.rows_read < 1.2 * probes_df.count()


def test_pending_orders_size_estimate_excludes_rest_of_batch(
    spark, warehouse, sources_of, monkeypatch
):
    row_counts = []
    original_matching = orders.matching

    def spy_matching(stored_df, pending_df, key):
        row_counts.append(spark.read.parquet(*pending_df.inputFiles()).count())
        return original_matching(stored_df, pending_df, key)

    monkeypatch.setattr(orders, "matching", spy_matching)
    monkeypatch.setattr(orders, "is_small", lambda df: False)
    order_docs = [(key, order(key, NOON), NOON) for key in ("r", "unknown")]
    sources = sources_of(
        order_docs=order_docs, restaurant_docs=[("r", restaurant("R"), OPENING)]
    )
    load = CoreLoad(warehouse.core, sources)
    load.restaurants()
    load.orders()
    assert row_counts == [1]
    assert_same_rows(warehouse.core.orders.read().select("order_key"), [("r",)])
    assert_same_rows(
        warehouse.core.pending_orders.read().select("order_key"), [("unknown",)]
    )

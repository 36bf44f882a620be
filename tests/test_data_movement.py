"""Shuffle and write volumes of loads whose tables are too large to broadcast.

All documents, payments and malformed payloads here are synthetic test data.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, nullif

from tests.comparing import assert_same_rows
from tests.event_log import measured
from tests.odd_sources import order, make_payment_event, restaurant
from tiffin.core import views
from tiffin.core.load import CoreLoad, parse_or_quarantine_documents
from tiffin.core.sales import repair_foreign_keys
from tiffin.functions import times
from tiffin.operators import partitions
from tiffin.plans import documents
from tiffin.plans.star import Star
from tiffin.sources.folder import Sources, deduplicate_events
from tiffin.storage import files
from tiffin.storage.layout import Layout
from tiffin.storage.scratch import materialize
from tiffin.storage.table import Table
from tiffin.streaming.files import replay
from tiffin.streaming.loads import stage_documents
from tiffin.streaming.orders import LifecycleStream, PaymentMatchStream
from tiffin.streaming.settlement import SettlementStream


@pytest.fixture(autouse=True)
def beyond_broadcast(settings, monkeypatch):
    monkeypatch.setattr(partitions, "_SMALL_BYTES_PER_CORE", 0)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        yield


def random_hex_sql(seed="id"):
    """Return SQL for 1024 pseudorandom hex digits that resist shuffle compression."""
    return f"array_join(transform(sequence(1, 8), n -> sha2(concat(n, '/', {seed}), 512)), '')"


@pytest.fixture
def texts(spark):
    return lambda *id_range, seed="id": spark.range(*id_range).selectExpr(
        "id", f"{random_hex_sql(seed)} text"
    )


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "a folder, oddly=named" / "texts")
    return Table(spark, path, "id bigint, text string", ("id",), Layout(("id",)))


def test_compaction_avoids_payload_shuffle_and_writes_zstd(spark, table, texts):
    for start in (0, 1000, 2000):
        table.insert_missing(texts(start, start + 1000))
    with measured(spark) as metrics:
        table.compact()
    assert metrics.bytes_shuffled < 50_000
    assert all(file.endswith(".zstd.parquet") for file in table.read().inputFiles())
    assert_same_rows(table.stored_rows().filter(col("id") >= 0), texts(3000))


@pytest.mark.parametrize("repeated", [0, 10, 2000])
def test_replay_shuffles_hashes_instead_of_new_rows(spark, table, texts, repeated):
    table.insert_missing(texts(2000))
    with measured(spark) as metrics:
        assert table.insert_missing(texts(2000 - repeated, 4000)) == 2000
    assert metrics.bytes_shuffled < 200_000 + 1200 * repeated
    assert_same_rows(table.read(), texts(4000))


def test_large_merge_shuffles_only_matched_rows_and_reads_without_shuffle(
    spark, table, texts
):
    table.merge(texts(2000))
    with measured(spark) as merge_metrics:
        assert table.merge(texts(1990, 4000, seed="-id")) == 2010
    with measured(spark) as read_metrics:
        assert_same_rows(table.read(), texts(1990).union(texts(1990, 4000, seed="-id")))
    assert merge_metrics.bytes_shuffled < 300_000 and read_metrics.bytes_shuffled == 0


def test_mixed_size_merges_preserve_history_after_table_move(
    spark, tmp_path, table, texts
):
    def make_batch(start, end, step):
        return texts(start, end, seed=f"id + {step}").withColumn(
            "id", nullif("id", lit(0))
        )

    expected, history = {}, []
    for step, id_range in enumerate(
        [(0, 300), (0, 1), (0, 150), (5, 6), (3, 400), (0, 1)]
    ):
        stale_df = table.read().filter("id between 140 and 160") if step == 2 else None
        table.merge(make_batch(*id_range, step), replacing=stale_df)
        if step == 2:
            expected = {
                key: text
                for key, text in expected.items()
                if key not in range(140, 161)
            }
        expected |= dict(make_batch(*id_range, step).collect())
        history.append(list(expected.items()))
    files.move(spark, table.path, str(tmp_path / "moved"))
    moved_table = Table(
        spark, str(tmp_path / "moved"), table.ddl, table.key, table.layout
    )
    for version, rows in enumerate(history, 1):
        assert_same_rows(moved_table.read(version), rows)
    moved_table.compact()
    assert_same_rows(moved_table.stored_rows(), history[-1])


def pad_json(document, seed="id"):
    """Return a column holding the JSON object padded with a `note` field from `random_hex_sql`."""
    return concat(
        lit(document[:-1] + ', "note": "'), F.expr(random_hex_sql(seed)), lit('"}')
    )


def make_order_feed(spark, count, day, status="CLOSED"):
    return spark.range(count).select(
        col("id").cast("string").alias("object_id"),
        pad_json(order("r", datetime(2024, 1, 5), status)).alias("object_value"),
        times.literal(datetime(2024, 1, day)).alias("update_ts"),
    )


def test_settlement_filters_stale_orders_and_duplicate_payments_early(
    spark, warehouse, sources_of
):
    sources = sources_of(
        restaurant_docs=[("r", restaurant("R"), datetime(2024, 1, 1))],
        bonus_outbox=[make_payment_event(1, datetime(2024, 1, 5), "7", soup=10)],
    )
    CoreLoad(warehouse.core, sources).restaurants()
    job = SettlementStream(warehouse)
    job._apply(
        partitions.union_all([make_order_feed(spark, 1000, 7), sources.outbox()])
    )
    with measured(spark) as metrics:
        job._apply(
            partitions.union_all(
                [make_order_feed(spark, 1000, 6, "OPEN"), sources.outbox()]
            )
        )
    assert metrics.bytes_shuffled < 3_800_000
    assert_same_rows(
        warehouse.marts.settlement.read().select("orders_total_sum"), [(10,)]
    )


def test_only_duplicate_events_are_shuffled(spark, texts):
    events = texts(1, 2001).selectExpr(
        "id",
        "timestamp_ntz'2024-01-05' event_ts",
        "'note' event_type",
        "text event_value",
    )
    outbox = materialize(events.union(events.filter("id <= 10")))
    with measured(spark) as metrics:
        assert_same_rows(deduplicate_events(outbox), events)
    assert metrics.bytes_shuffled < 100_000


@pytest.fixture
def star(spark, warehouse):
    """Build a star schema with 2,000 rows per dimension and 20,000 facts, the last ten orphaned."""

    def fill(table, count, **overrides):
        default_exprs = {"bigint": "id", "string": "sha2(string(id), 512)"}
        column_types = {
            field.name: field.dataType.simpleString() for field in table.schema
        }
        column_exprs = {
            name: default_exprs.get(dtype, "null")
            for name, dtype in column_types.items()
        } | overrides
        table.replace(
            spark.range(count).selectExpr(
                *(f"{expr} `{column}`" for column, expr in column_exprs.items())
            )
        )

    for dimension in warehouse.core.dimensions():
        fill(dimension, 2000)
    foreign_key_expr = "if(id < 19990, id div 10, id)"
    fill(
        warehouse.core.sales,
        20_000,
        order_sk=foreign_key_expr,
        product_sk=foreign_key_expr,
    )
    return warehouse


@pytest.fixture
def tied_feed(spark):
    """Build a feed of 2,000 closed orders with some duplicate change keys.

    Ten share their key with an open version, and five of those also with two malformed rows.
    """
    malformed_df = make_order_feed(spark, 5, 6).withColumn("object_value", lit("~"))
    feeds = [
        make_order_feed(spark, 2000, 6),
        make_order_feed(spark, 10, 6, "OPEN"),
        malformed_df,
        malformed_df,
    ]
    return materialize(partitions.union_all(feeds))


def test_load_shuffles_payloads_only_for_duplicate_keys(spark, tied_feed):
    with measured(spark) as metrics:
        parsed_df = documents.sift(tied_feed, documents.order_members)
        counts = parsed_df.groupBy("order_status", "object_value").count()
        assert_same_rows(
            counts, [("CLOSED", None, 1990), ("OPEN", None, 10), (None, "~", 5)]
        )
    assert metrics.bytes_shuffled < 100_000


def test_facts_join_five_dimensions_in_two_shuffles(spark, star):
    with measured(spark) as metrics:
        facts = views.denormalize_sales(star.core).collect()
    assert len(facts) == 20_000 and sum(fact.user_login is None for fact in facts) == 10
    assert metrics.rows_shuffled < 3 * 20_000


def test_product_keys_are_not_shuffled_with_facts(spark, star, as_if_large):
    products = star.core.products
    products.replace(products.read().withColumn("product_id", F.expr(random_hex_sql())))
    star.core.sales.replace(
        star.core.sales.read().withColumn("order_sk", col("event_id") % 2000)
    )
    with measured(spark) as metrics:
        assert len(views.sales(star.core).collect()) == 20_000
    assert metrics.bytes_shuffled < 5_000_000


def test_sales_view_joins_products_last(warehouse):
    plan = views.sales(warehouse.core)._jdf.queryExecution().analyzed().toString()
    last_join, first_join = [
        line for line in plan.splitlines() if "Join LeftOuter" in line
    ]
    assert "order_sk" in first_join and "product_sk" in last_join


def test_materialized_feed_uses_zstd(warehouse, tied_feed):
    versions = parse_or_quarantine_documents(warehouse.core, "orders", tied_feed)
    assert versions.count() == 2000
    assert all(file.endswith(".zstd.parquet") for file in versions.inputFiles())


def test_payment_matching_avoids_payload_shuffle_for_unique_keys(
    spark, warehouse, sources_of
):
    outbox = sources_of(
        bonus_outbox=[make_payment_event(1, datetime(2024, 1, 7), "7", soup=1)]
    ).outbox()
    job = PaymentMatchStream(warehouse)
    with measured(spark) as metrics:
        for day in (7, 6):
            job._apply(
                partitions.union_all([make_order_feed(spark, 1000, day), outbox])
            )
    assert metrics.bytes_shuffled < 1_000_000
    assert_same_rows(
        job.closings.read().groupBy("payments").count(), [(0, 1999), (1, 1)]
    )


def test_lifecycle_stream_avoids_payload_shuffle_for_unique_keys(spark, warehouse):
    job = LifecycleStream(warehouse)
    with measured(spark) as metrics:
        job._apply(make_order_feed(spark, 1000, 7))
        job._apply(make_order_feed(spark, 600, 6, "OPEN"))
    assert metrics.bytes_shuffled < 500_000
    counts = job.states().groupBy("version_count", "order_status", "state").count()
    assert_same_rows(
        counts, [(2, "CLOSED", "slow", 600), (1, "CLOSED", "on_time", 400)]
    )


def test_superseded_orders_are_parsed_only_if_latest_row_is_malformed(spark, tmp_path):
    def append_and_count_by_status(*feeds):
        feed = partitions.union_all(feeds)
        feed.write.mode("append").parquet(f"{tmp_path}/order_docs.parquet")
        return (
            Star.from_folder(spark, str(tmp_path))
            .latest_orders.groupBy("order_status")
            .count()
        )

    counts = append_and_count_by_status(
        make_order_feed(spark, 500, 6, "OPEN"), make_order_feed(spark, 500, 7)
    )
    with measured(spark) as metrics:
        assert_same_rows(counts, [("CLOSED", 500)])
    assert metrics.rows_read == 500

    malformed_df = make_order_feed(spark, 600, 9).withColumn("object_value", lit("{"))
    counts = append_and_count_by_status(
        make_order_feed(spark, 5, 8, "CANCELLED"),
        malformed_df.filter("object_id != '9'"),
    )
    assert_same_rows(counts, [("CLOSED", 495), ("CANCELLED", 5)])


def test_late_arriving_menu_does_not_rekey_sales_before_effective_date(
    spark, warehouse, sources_of
):
    menus = [
        ("r", restaurant("R", soup=day), datetime(2024, 1, day, 12)) for day in (1, 20)
    ]
    timestamps = [
        datetime(2024, 1, 20),
        datetime(2024, 1, 21),
        *[datetime(2024, 1, 5)] * 500,
    ]
    payments = [
        make_payment_event(event_id, event_ts, "o", soup=1)
        for event_id, event_ts in enumerate(timestamps, 1)
    ]
    core = warehouse.core
    initial_load = CoreLoad(
        core, sources_of(restaurant_docs=menus[:1], bonus_outbox=payments)
    )
    incremental_load = CoreLoad(core, sources_of(restaurant_docs=menus))
    for load in (initial_load.restaurants, initial_load.products, initial_load.sales):
        load()
    incremental_load.restaurants()
    incremental_load.products()
    with measured(spark) as metrics:
        repair_foreign_keys(core)
    assert metrics.rows_written < 50
    changed_df = core.sales.changes_since(1).select("event_id", isnull("product_sk"))
    assert_same_rows(changed_df, [(1, True), (2, False)])


def test_streamed_documents_are_shuffled_once(spark, warehouse):
    feed = materialize(
        make_order_feed(spark, 2000, 7).union(make_order_feed(spark, 20, 6, "OPEN"))
    )
    with measured(spark) as metrics:
        replay(lambda stream: stage_documents(warehouse, stream, "orders"), feed)
    assert metrics.bytes_shuffled < 3_000_000
    assert_same_rows(
        warehouse.staging.documents["orders"].read(), make_order_feed(spark, 2000, 7)
    )
    assert_same_rows(warehouse.staging.feed("orders"), feed)


def test_incremental_order_load_avoids_payload_shuffle_and_preserves_ids(
    spark, warehouse, sources_of, tmp_path
):
    core = warehouse.core
    restaurant_row = ("r", restaurant("R"), datetime(2024, 1, 1))
    CoreLoad(core, sources_of(restaurant_docs=[restaurant_row])).restaurants()
    with measured(spark) as metrics:
        for feed in (
            make_order_feed(spark, 1000, 6, "OPEN"),
            make_order_feed(spark, 1500, 7),
        ):
            feed.write.mode("append").parquet(f"{tmp_path}/order_docs.parquet")
            CoreLoad(core, Sources(spark, str(tmp_path))).orders()
    assert metrics.bytes_shuffled < 1_000_000
    assert_same_rows(
        core.orders.read().groupBy("order_status").count(), [("CLOSED", 1500)]
    )
    assert (
        core.orders.read(1).join(core.orders.read(), ["id", "order_key"]).count()
        == 1000
    )

"""Tests for incremental loads: late-arriving rows, reruns, and failures between any two writes."""

import shutil
from datetime import date, datetime
from itertools import count

import pytest

from tests.comparing import assert_same_rows
from tests.odd_sources import order, make_payment_event, restaurant
from tiffin import catalog
from tiffin.core import views
from tiffin.core.load import load_core
from tiffin.runs.compaction import compact_warehouse
from tiffin.storage import files
from tiffin.streaming.files import replay
from tiffin.streaming.orders import LifecycleStream

DEFINITIONS = catalog.sql_definitions()


def january_time(day, hour=12):
    return datetime(2024, 1, day, hour)


def collect_surrogate_ids(warehouse):
    return {
        (table.name, *natural_key): surrogate_id
        for table in warehouse.core.dimensions()
        for surrogate_id, *natural_key in table.read()
        .select("id", *table.key)
        .collect()
    }


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def commits(monkeypatch):
    """Record every table write and watermark update; each commits by creating one small file."""
    paths, original_write_text = [], files.write_text

    def spy_write_text(spark, path, content):
        original_write_text(spark, path, content)
        paths.append(path)

    monkeypatch.setattr(files, "write_text", spy_write_text)
    return paths


def test_core_load_recovers_from_failure_after_each_commit(
    warehouse, sources_of, monkeypatch
):
    sources = sources_of(
        restaurant_docs=[
            ("r", restaurant("Old", soup=10), january_time(1)),
            ("r", restaurant("New", soup=12), january_time(4)),
            ("late", restaurant("Late", tea=2), january_time(3)),
        ],
        user_docs=[("u", '{"login": "sam"}', january_time(8))],
        order_docs=[
            ("moves", order("r", january_time(5)), january_time(5)),
            ("released", order("late", january_time(5)), january_time(5)),
            ("withdrawn", order("r", january_time(4)), january_time(5)),
            ("arrives", order("r", january_time(2)), january_time(9)),
        ],
        bonus_outbox=[
            *[
                make_payment_event(n, january_time(5), key, soup=12)
                for n, key in [(1, "moves"), (2, "withdrawn")]
            ],
            *[
                make_payment_event(n, january_time(5), key, tea=2)
                for n, key in [(3, "released"), (4, "arrives")]
            ],
            make_payment_event(5, january_time(2), "arrives", soup=10),
        ],
    )
    core = warehouse.core
    initial_cutoffs = {
        "restaurants": january_time(2),
        "users": january_time(2),
        "orders": january_time(6),
        "outbox": 4,
    }
    load_core(core, sources.up_to(**initial_cutoffs))

    original_write_text = files.write_text

    def fail_after_first_commit(*args):
        if next(write_counter):
            raise SimulatedFailure
        original_write_text(*args)

    monkeypatch.setattr(files, "write_text", fail_after_first_commit)
    for failure_count in count():
        write_counter = count()
        try:
            load_core(core, sources)
            break
        except SimulatedFailure:
            assert failure_count < 40

    assert failure_count > 15
    columns = [
        "event_id",
        "order_key",
        "restaurant_name",
        "user_login",
        "product_price",
    ]
    assert_same_rows(
        views.denormalize_sales(core).select(*columns),
        [
            (1, "moves", "New", "sam", 12),
            (2, None, None, None, 12),
            (3, "released", "Late", "sam", 2),
            (4, "arrives", "Old", "sam", 2),
            (5, "arrives", "Old", "sam", 10),
        ],
    )
    pending_df = core.pending_orders.read().select("order_key", "reason")
    assert_same_rows(pending_df, [("withdrawn", "on_boundary")])


def test_invalid_rows_are_quarantined_with_raw_payload(warehouse, sources_of):
    # The truncated JSON payloads are synthetic.
    sources = sources_of(
        user_docs=[("u", '{"name"', january_time(1))] * 2
        + [("u", None, january_time(1))],
        restaurant_docs=[
            ("r", '{"menu": [7, {"name": "Soup", "price": 3}]}', january_time(1))
        ],
        bonus_outbox=[
            (1, january_time(1), "bonus_transaction", '{"order_id'),
            (2, None, None, "x"),
        ],
    )
    core = warehouse.core
    load_core(core, sources)
    rejected_users_df = core.rejected_documents["users"].read().select("object_value")
    assert_same_rows(rejected_users_df, [('{"name"',), (None,)])
    rejected_items_df = core.rejected_menu_items.read().select(
        "item_no", "product_name", "product_price"
    )
    assert_same_rows(rejected_items_df, [(1, None, None), (2, "Soup", 3)])
    assert_same_rows(
        core.rejected_payloads.read(), [(1, january_time(1), '{"order_id')]
    )


def test_compaction_covers_stream_state_and_watermark_logs(
    warehouse, sources_of, commits
):
    order_docs = [
        ("o", order("r", january_time(1)), january_time(day)) for day in range(1, 20)
    ]
    job = LifecycleStream(warehouse)
    replay(job.writer, sources_of(order_docs=order_docs).feed("orders"))
    for watermark in (1, 2):
        warehouse.staging.marks.log("outbox", watermark)
    states_before = job.states().collect()
    removable_paths = compact_warehouse(warehouse)
    assert any(path.startswith(job.orders.path) for path in removable_paths)
    assert [path for path in removable_paths if "marks" in path] == [
        f"{warehouse.staging.marks.path}/outbox/000000001.json"
    ]
    assert_same_rows(job.states(), states_before)
    commits.clear()
    assert compact_warehouse(warehouse) == removable_paths and commits == []

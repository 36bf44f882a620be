"""Tests for streaming jobs with out-of-order data and mid-batch failures."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows
from tests.odd_sources import order, make_payment_event, restaurant
from tiffin.core.load import CoreLoad
from tiffin.functions.times import OPEN_END
from tiffin.sources.schemas import TABLE_SCHEMAS
from tiffin.storage import files
from tiffin.streaming import state
from tiffin.streaming.files import run_available_now, read_inbox
from tiffin.streaming.jobs import STREAM_JOBS
from tiffin.streaming.orders import PaymentMatchStream
from tiffin.streaming.settlement import get_quarter_hour_table


def january_time(day, hour=12):
    return datetime(2024, 1, day, hour)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to the inbox, then resume a job from its checkpoint and process all input."""

    def run(job_name, **tables):
        job = STREAM_JOBS[job_name]
        streams = []
        for table in job.inputs:
            inbox = tmp_path / table
            schema = TABLE_SCHEMAS[table]
            inbox.mkdir(exist_ok=True)
            if table in tables:
                df = spark.createDataFrame(tables[table], schema)
                df.write.mode("append").parquet(str(inbox))
            streams.append(read_inbox(spark, str(inbox), schema))
        run_available_now(job.build(warehouse, *streams))

    return run


@pytest.fixture
def fail_after_first_write(monkeypatch):
    def inject_failure():
        write_text = files.write_text
        write_counter = count()

        def write_then_fail(*args):
            write_text(*args)
            if not next(write_counter):
                raise InterruptedError("stopped mid-batch")

        monkeypatch.setattr(files, "write_text", write_then_fail)
        return pytest.raises(StreamingQueryException, match="stopped mid-batch")

    return inject_failure


def test_settlement_retracts_amounts_despite_mid_batch_failure(
    warehouse, sources_of, deliver, fail_after_first_write
):
    sources = sources_of(restaurant_docs=[("r", restaurant("R"), january_time(1))])
    CoreLoad(warehouse.core, sources).restaurants()

    def read_totals():
        return warehouse.marts.settlement.read().select(
            "settlement_date", "orders_total_sum"
        )

    payment = make_payment_event(1, january_time(5), "o", soup=10)
    deliver("settlement", bonus_outbox=[payment])
    deliver(
        "settlement", order_docs=[("o", order("r", january_time(5)), january_time(5))]
    )
    assert_same_rows(read_totals(), [(date(2024, 1, 5), 10)])

    redated_order = ("o", order("r", january_time(6)), january_time(7))
    with fail_after_first_write():
        deliver("settlement", order_docs=[redated_order], bonus_outbox=[payment])
    deliver("settlement")
    assert_same_rows(read_totals(), [(date(2024, 1, 6), 10)])

    deliver(
        "settlement",
        order_docs=[("o", order("r", january_time(6), "CANCELLED"), january_time(8))],
    )
    assert read_totals().count() == 0


def test_late_version_splits_interval_and_late_tie_break_replaces_menu(
    warehouse, deliver
):
    initial_docs = [
        ("r", restaurant("A", soup=1), january_time(1)),
        ("r", restaurant("C"), january_time(9)),
    ]
    late_docs = [
        ("r", restaurant("B"), january_time(5)),
        ("r", restaurant("Z", tea=2), january_time(1)),
    ]
    deliver("load-restaurants", restaurant_docs=initial_docs)
    deliver("load-restaurants", restaurant_docs=late_docs)
    assert_same_rows(
        warehouse.core.restaurants.read().select("restaurant_name", "active_to"),
        [("Z", january_time(5)), ("B", january_time(9)), ("C", OPEN_END)],
    )
    products = warehouse.core.products.read().select("product_id", "active_to")
    assert_same_rows(products, [("tea", january_time(5, hour=0))])


def test_order_closing_is_retracted_when_late_update_wins_tie_break(warehouse, deliver):
    events = [
        make_payment_event(hour, january_time(5, hour), "o", soup=1)
        for hour in (9, 10, 14, 15)
    ]
    closed_order = ("o", order("r", january_time(5)), january_time(5))
    deliver("payment-match", order_docs=[closed_order], bonus_outbox=events)
    closings = PaymentMatchStream(warehouse).closings
    assert_same_rows(closings.read(), [("o", january_time(5), 2, 10)])
    deliver(
        "payment-match",
        order_docs=[("o", order("r", january_time(5), "OPEN"), january_time(5))],
    )
    assert closings.read().count() == 0


def test_job_compacts_its_tables_between_batches(warehouse, deliver, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_COMPACTION", 2)
    for day in (1, 3, 2):
        deliver("stage-users", user_docs=[("u", f"day {day}", january_time(day))])
    staged_users = warehouse.staging.documents["users"]
    assert len(staged_users.obsolete_paths()) == 2
    assert_same_rows(staged_users.read(), [("u", "day 3", january_time(3))])
    assert warehouse.staging.feed("users").count() == 3


def test_replayed_batch_does_not_double_count_events(
    warehouse, deliver, fail_after_first_write
):
    first = make_payment_event(2, january_time(5), "o", soup=10, tea=2)
    second = make_payment_event(1, january_time(5), "p", tea=2)
    with fail_after_first_write():
        deliver("monitor-sales", bonus_outbox=[first])
    deliver("monitor-sales", bonus_outbox=[first, second])
    metrics = (
        get_quarter_hour_table(warehouse)
        .read()
        .select("event_count", "line_count", "total_sum")
    )
    assert_same_rows(metrics, [(2, 3, 14)])

    with fail_after_first_write():
        deliver("stage-events")
    deliver("stage-events")
    assert_same_rows(warehouse.staging.events(), [first, second])

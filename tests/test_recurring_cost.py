"""Tests that incremental reads scale with the volume of changes, regardless of history size."""

import hashlib
import json
from datetime import datetime, timedelta

import pytest
from tests.event_log import measured
from tests.odd_sources import order, make_payment_event, restaurant
from tiffin.core.load import CoreLoad
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.files import run_available_now, read_inbox
from tiffin.streaming.orders import LifecycleStream, PaymentMatchStream
from tiffin.streaming.settlement import SettlementStream

TODAY = datetime(2024, 6, 1)
ORDERS_PER_DAY = 100


@pytest.fixture(autouse=True)
def small_row_groups(settings):
    with settings({"spark.tiffin.rowsPerGroup": 100}):
        yield


def make_hashed_id(*parts) -> str:
    return hashlib.md5(repr(parts).encode()).hexdigest()[:24]


def history(days: int) -> dict[str, list[tuple]]:
    """Generate synthetic orders, each with a new user and a payment, plus daily menu changes."""
    tables = {
        "restaurant_docs": [],
        "user_docs": [],
        "order_docs": [],
        "bonus_outbox": [],
    }
    for days_ago in range(days, 0, -1):
        day = TODAY - timedelta(days=days_ago)
        for restaurant_no in range(20):
            restaurant_doc = restaurant("R", **{f"p{restaurant_no}": days_ago})
            tables["restaurant_docs"].append((f"r{restaurant_no}", restaurant_doc, day))
        for order_no in range(ORDERS_PER_DAY):
            key = make_hashed_id(days_ago, order_no)
            restaurant_no = order_no % 20
            ts = day + timedelta(minutes=order_no + 1)
            event_id = len(tables["bonus_outbox"]) + 1
            tables["user_docs"].append((key, json.dumps({"login": key}), ts))
            tables["order_docs"].append(
                (key, order(f"r{restaurant_no}", ts, user=key), ts)
            )
            tables["bonus_outbox"].append(
                make_payment_event(event_id, ts, key, **{f"p{restaurant_no}": days_ago})
            )
    return tables


NEW_ORDER = {
    "order_docs": [("80", order("r1", TODAY, user=make_hashed_id(3, 3)), TODAY)],
    "bonus_outbox": [make_payment_event(10**6, TODAY, "80", p1=1)],
}
NEW_MENU = {
    "restaurant_docs": [("r2", restaurant("R", p2=5), TODAY + timedelta(hours=1))]
}


@pytest.mark.parametrize(
    "job, inputs",
    [(SettlementStream, 2), (LifecycleStream, 1), (PaymentMatchStream, 2)],
)
def test_small_batch_avoids_full_scan_of_stream_state(
    spark, sources_of, tmp_path, job, inputs
):
    warehouse = Warehouse.temporary(spark)
    sources = sources_of(**history(100))
    CoreLoad(warehouse.core, sources).restaurants()
    rows_read = []
    for batch_no, batch_sources in enumerate([sources, sources_of(**NEW_ORDER)]):
        streams = []
        for name in list(NEW_ORDER)[:inputs]:
            batch_sources.table(name).write.parquet(f"{tmp_path}/{name}/{batch_no}")
            streams.append(
                read_inbox(
                    spark, f"{tmp_path}/{name}", batch_sources.table(name).schema
                )
            )
        with measured(spark) as metrics:
            run_available_now(job(warehouse).writer(*streams))
        rows_read.append(metrics.rows_read)
    assert rows_read[0] > 100 * ORDERS_PER_DAY and rows_read[1] < 5 * ORDERS_PER_DAY

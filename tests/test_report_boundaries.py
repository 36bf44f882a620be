"""Tests for report edge cases, using small inline datasets and hand-computed expected rows.

All names, payments and malformed payloads are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.odd_sources import order, make_payment_event, restaurant
from tiffin import catalog
from tiffin.functions.times import MICROSECOND, OPEN_END, TIME_FLOOR

HOUR = timedelta(hours=1)
HOUR_MICROS = 3_600_000_000


def jan(day, hour=12, minute=0):
    return datetime(2024, 1, day, hour, minute)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def line(product_id="p", quantity=1, price=1, cost=1, paid=0, granted=0):
    fields = [
        "product_id",
        "quantity",
        "price",
        "product_cost",
        "bonus_payment",
        "bonus_grant",
    ]
    return dict(zip(fields, [product_id, quantity, price, cost, paid, granted]))


def make_transaction_event(event_id, event_ts, order_id, *lines):
    payload = json.dumps({"order_id": order_id, "product_payments": lines})
    return event_id, event_ts, "bonus_transaction", payload


RESTAURANT_DOCS = [("r", restaurant("R", p=10), jan(1, 0))]


def make_daily_sales_sources(costs_by_day: dict[int, float]) -> dict:
    return {
        "restaurant_docs": RESTAURANT_DOCS,
        "order_docs": [(f"o{n}", order("r", jan(n)), jan(n)) for n in costs_by_day],
        "bonus_outbox": [
            make_payment_event(n, jan(n), f"o{n}", p=cost)
            for n, cost in costs_by_day.items()
        ],
    }


@pytest.fixture
def expect(spark, sources_of):
    def assert_query_result(query_name, expected, **tables):
        assert_same_rows(
            catalog.named_queries()[query_name](spark, sources_of(**tables).location),
            expected,
        )

    return assert_query_result


def test_document_quarantine(expect):
    feed = [("a", None, TIME_FLOOR), *[("b", None, jan(1))] * 2, ("c", "[]", jan(1))]
    feed += [("d", '{"a":1}', jan(1)), ("d", '{"b":1}', jan(1)), ("d", "{~", jan(1))]
    expected = [
        ("users", "a", TIME_FLOOR, None, "no_change_time", 1),
        ("users", "b", jan(1), None, "no_value", 2),
        ("users", "c", jan(1), "[]", "unreadable", 1),
        ("users", "d", jan(1), '{"a":1}', "lost_tie", 1),
        ("users", "d", jan(1), "{~", "unreadable", 1),
    ]
    feed += [("e", "{}", TIME_FLOOR + MICROSECOND)]
    expect("document_quarantine", expected, user_docs=feed)


def test_payment_quarantine(expect):
    lines = [line(None, cost=None), line(price="x"), line(paid=-1)]
    lines += [line(cost=1.01), line(cost=1.011)]
    outbox = [
        make_transaction_event(1, None, None),
        (2, jan(1), "bonus_transaction", "{"),
    ]
    outbox += [
        make_transaction_event(3, jan(1), None),
        make_transaction_event(4, jan(1), None, *lines),
    ]
    outbox += [make_transaction_event(5, jan(1), "o", *lines)] * 2 + [
        make_transaction_event(0, None, None)
    ]
    event_errors = [
        (1, 0, "no_time"),
        (2, 0, "unreadable"),
        (3, 0, "no_lines"),
        (4, 0, "no_order_id"),
    ]
    line_errors = {
        1: "no_product_id",
        2: "bad_amount",
        3: "negative_amount",
        5: "cost_mismatch",
    }
    expect(
        "payment_quarantine",
        event_errors + [(5, *error) for error in line_errors.items()],
        bonus_outbox=outbox,
    )


def test_json_member_profile(expect):
    feed = [
        *[("a", '{"m": 1}', jan(1))] * 2,
        ("b", '{"m": "1"}', None),
        ("c", "{}", jan(2)),
    ]
    expected = [("users", "m", "number", 2, 0.5, jan(1), jan(1))]
    expected += [("users", "m", "string", 1, 0.25, None, None)]
    expect("json_member_profile", expected, user_docs=[*feed, ("d", "7", jan(3))])


def test_source_staging_diff(expect):
    feed = [
        (key, restaurant("R"), jan(1)) for key in ("gone", "undated", "longer", "same")
    ]
    collection = [("new", "N", None, jan(2)), ("undated", "R", [], None)]
    collection += [("longer", "R", [None], jan(1)), ("same", "R", None, jan(1))]
    expected = [
        ("new", "not_loaded", jan(2), None, "N", None),
        ("gone", "deleted_at_source", None, jan(1), None, "R"),
        ("undated", "time_differs", None, jan(1), "R", "R"),
        ("longer", "silent_change", jan(1), jan(1), "R", "R"),
    ]
    expect(
        "source_staging_diff",
        expected,
        restaurant_docs=feed,
        restaurant_collection=collection,
    )


def test_duplicate_transactions(expect):
    soup = line("soup", cost=3)
    tea = line("tea", cost=None)
    outbox = [make_transaction_event(1, jan(9), "o", soup, tea)] * 2 + [
        make_transaction_event(2, jan(2), "o", tea, soup)
    ]
    outbox += [
        make_transaction_event(3, jan(3), "o", soup, tea, tea),
        make_transaction_event(4, jan(3), "x", soup, tea),
    ]
    outbox += [
        make_transaction_event(event_id, jan(3), None, soup) for event_id in (5, 6)
    ]
    expect("duplicate_transactions", [(2, "o", jan(2), 1, 2, 3)], bonus_outbox=outbox)


def test_price_mismatches(expect):
    lines = [
        line(price=10),
        line(price=None),
        line(price=10.005),
        line(quantity=None, price=9),
    ]
    outbox = [
        make_transaction_event(1, jan(1, 0), "o", *lines, line(quantity=-2, price=9))
    ]
    expected = [("r", "p", 4, 1, 2, Decimal("2.01"))]
    expect(
        "price_mismatches",
        expected,
        restaurant_docs=RESTAURANT_DOCS,
        bonus_outbox=outbox,
    )


ORDERS_WITH_ALL_OUTCOMES = [
    ("settled", order("r", jan(2)), jan(2)),
    ("not_closed", order("r", jan(2), "closed"), jan(2)),
    ("order_held", order("r", jan(1, 0)), jan(2)),
    ("unpaid", order("r", jan(3)), jan(3)),
]


def test_settlement_reconciliation(expect):
    buckets = ["settled", "not_closed", "order_held", "order_unknown"]
    lines = [line(cost=5, paid=None), line(cost=None, paid=2)]
    outbox = [
        make_transaction_event(n, jan(4), key, *lines)
        for n, key in enumerate(buckets, 1)
    ]
    tables = {
        "restaurant_docs": RESTAURANT_DOCS,
        "order_docs": ORDERS_WITH_ALL_OUTCOMES,
        "bonus_outbox": outbox,
    }
    expect(
        "settlement_reconciliation",
        [(day(4), key, 2, 1, 5, 2) for key in buckets],
        **tables,
    )


def test_unpaid_closed_orders(expect):
    outbox = [
        make_payment_event(1, jan(2), "settled", p=0),
        make_transaction_event(2, jan(3), "unpaid"),
    ]
    tables = {
        "restaurant_docs": RESTAURANT_DOCS,
        "order_docs": ORDERS_WITH_ALL_OUTCOMES,
        "bonus_outbox": outbox,
    }
    expect("unpaid_closed_orders", [("unpaid", "r", jan(1, 0), jan(3))], **tables)


def test_fact_reference_audit(expect):
    outbox = [
        make_payment_event(1, jan(1, 0), "settled", p=1, q=1),
        make_payment_event(2, jan(1), "order_held", p=1),
    ]
    expect(
        "fact_reference_audit",
        [(day(1), 3, 1, 1, 1, 1, 0), (day(3), 1, 1, 0, 0, 0, 1)],
        restaurant_docs=[*RESTAURANT_DOCS, ("s", restaurant("S", p=1), jan(2))],
        order_docs=ORDERS_WITH_ALL_OUTCOMES,
        bonus_outbox=[*outbox, make_payment_event(3, jan(3), None, p=1)],
    )


def test_product_validity_overlaps(expect):
    feed = [("b", restaurant("B", p=1), jan(1)), ("b", restaurant("B"), jan(5))]
    feed += [("a", restaurant("A", p=None), jan(3)), ("a", restaurant("A"), jan(5, 23))]
    feed += [("touching", restaurant("T", p=1), jan(5, 0))]
    overlap = ("p", "a", jan(3), "b", jan(1), jan(3), jan(5, 0), True)
    expect("product_validity_overlaps", [overlap], restaurant_docs=feed)


def test_user_history(expect):
    names = ["Sam", "Sam", "sam", "Sam"]
    feed = [
        ("u", json.dumps({"name": name}), jan(n)) for n, name in enumerate(names, 1)
    ]
    periods = [(jan(1), jan(3), "Sam", None, 2), (jan(3), jan(4), "sam", None, 1)]
    periods += [(jan(4), OPEN_END, "Sam", None, 1)]
    expect("user_history", [("u", *period) for period in periods], user_docs=feed)


def menus(*items):
    """Build daily menu versions. Each item is product `p`'s (name, price), or None to omit it."""
    make_menu = lambda name, price: [
        {"_id": {"$oid": "p"}, "name": name, "price": price}
    ]
    documents = [json.dumps({"menu": item and make_menu(*item)}) for item in items]
    return [("r", document, jan(n)) for n, document in enumerate(documents, 1)]


def test_menu_changes(expect):
    feed = menus(("A", 1), ("A", "1.00"), ("B", 1), ("C", None), None)
    expected = [
        ("r", jan(1), "p", "added", None, "A", None, 1),
        ("r", jan(3), "p", "renamed", "A", "B", 1, 1),
        ("r", jan(4), "p", "repriced", "B", "C", 1, None),
        ("r", jan(5), "p", "removed", "C", None, None, None),
    ]
    expect("menu_changes", expected, restaurant_docs=feed)


def test_product_price_periods(expect):
    feed = menus(("A", 1), ("B", 1), None, ("A", 1), ("A", None), ("A", None))
    periods = [
        (jan(1), jan(3), 1, 2),
        (jan(4), jan(5), 1, 1),
        (jan(5), OPEN_END, None, 2),
    ]
    expect(
        "product_price_periods",
        [("r", "p", *period) for period in periods],
        restaurant_docs=feed,
    )


def test_daily_menu_snapshot(expect):
    opened_at = datetime(2024, 2, 26) + MICROSECOND
    emptied_at = datetime(2024, 2, 29)
    feed = [("r", restaurant("Full", a=1, b=3, c=None), opened_at)]
    feed += [("r", restaurant("Empty"), emptied_at)]
    expected = [("r", date(2024, 2, n), opened_at, "Full", 3, 1, 3) for n in (27, 28)]
    expected += [("r", emptied_at.date(), emptied_at, "Empty", 0, None, None)]
    expect("daily_menu_snapshot", expected, restaurant_docs=feed)


def states(key, **statuses):
    """Build an order's feed rows from statuses keyed by hour, e.g. `h3="OPEN"`."""
    return [
        (key, order("r", jan(1), status), jan(1, int(h[1:])))
        for h, status in statuses.items()
    ]


def test_order_status_transitions(expect):
    feed = states(
        "a", h0="OPEN", h1=None, h2="OPEN", h3="CLOSED", h4="OPEN", h5="CLOSED"
    )
    feed += states("b", h0="OPEN", h2="CLOSED") + states("c", h0="OPEN", h9="CLOSED")
    expected = [("OPEN", "CLOSED", 4, 3, *(hours * HOUR_MICROS for hours in (2, 9, 9)))]
    expected += [("CLOSED", "OPEN", 1, 1, *[HOUR_MICROS] * 3)]
    expect("order_status_transitions", expected, order_docs=feed)


def test_stream_order_lifecycle(expect):
    feed = states("on_time", h0="OPEN", h2="CANCELLED", h5=None)
    feed += states("slow", h0="OPEN", h3="CLOSED")
    feed += states("stuck", h2="closed") * 2 + states("running", h3="OPEN")
    orders = [
        ("on_time", jan(1, 0), jan(1, 2), 3, None),
        ("slow", jan(1, 0), jan(1, 3), 2, "CLOSED"),
        ("stuck", jan(1, 2), None, 1, "closed"),
        ("running", jan(1, 3), None, 1, "OPEN"),
    ]
    expect(
        "stream_order_lifecycle", [(*row, row[0]) for row in orders], order_docs=feed
    )


def test_settlement_monthly_rollup(expect):
    february_start = datetime(2024, 2, 1)
    monthly_totals = (1, 2, Decimal("0.04"), Decimal("0.02"), Decimal("0.02"))
    grand_totals = tuple(2 * measure for measure in monthly_totals)
    expected = [
        ("restaurant", "r", "ALL", *grand_totals),
        ("total", "ALL", "ALL", *grand_totals),
    ]
    for month in ("2024-01", "2024-02"):
        expected += [
            ("restaurant_month", "r", month, *monthly_totals),
            ("month", "ALL", month, *monthly_totals),
        ]
    order_times = {"a": february_start - MICROSECOND, "b": february_start}
    expect(
        "settlement_monthly_rollup",
        expected,
        restaurant_docs=RESTAURANT_DOCS,
        order_docs=[(key, order("r", ts), ts) for key, ts in order_times.items()],
        bonus_outbox=[
            make_payment_event(n, february_start, key, p=0.02, q=0.02)
            for n, key in enumerate(order_times, 1)
        ],
    )


def test_restaurant_rolling_sales(expect):
    daily_sums = [(1, 4, 4, 0, 3), *((n, 0, 4, 0, 3) for n in range(2, 8))]
    daily_sums += [*((n, 0, 0, 4, 3) for n in range(8, 15)), (15, 8, 8, 0, 9)]
    expected = [("r", day(n), *sums) for n, *sums in daily_sums]
    expect(
        "restaurant_rolling_sales", expected, **make_daily_sales_sources({1: 4, 15: 8})
    )


def test_settlement_outliers(expect):
    costs_by_day = dict(enumerate([4, 9, 9, 10, 10, 10, 11, 11, 15, 16], 1))
    outliers = [("r", day(1), 4, 10, 1), ("r", day(10), 16, 10, 1)]
    expect("settlement_outliers", outliers, **make_daily_sales_sources(costs_by_day))
    expect(
        "settlement_outliers",
        [],
        **make_daily_sales_sources({n: costs_by_day[n] for n in range(2, 11)}),
    )


USERS = [(key, json.dumps({"login": key}), jan(1)) for key in "abc"]


def test_bonus_balance_ledger(expect):
    outbox = [
        make_transaction_event(3, jan(1), "o", line(paid=None, granted=5)),
        make_payment_event(5, jan(1), "x", p=1),
    ]
    outbox += [make_transaction_event(1, jan(2), "o", line(paid=5))]
    outbox += [make_transaction_event(2, jan(2), "o", line(paid=1), line(granted=3))]
    expected = [(3, "u", jan(1), 5, 0, 5, False), (1, "u", jan(2), 0, 5, 0, False)]
    expected += [(2, "u", jan(2), 3, 1, 2, True)]
    expect(
        "bonus_balance_ledger",
        expected,
        order_docs=states("o", h0="OPEN"),
        bonus_outbox=outbox,
    )


def test_user_cohort_retention(expect):
    monday = jan(1, 0)
    user_orders = [("a", monday - HOUR), ("b", monday - HOUR)]
    user_orders += [("a", monday), ("a", jan(7)), ("c", monday)]
    feed = [
        (f"o{n}", order("r", ts, user=user), ts)
        for n, (user, ts) in enumerate(user_orders)
    ]
    previous_week = date(2023, 12, 25)
    expected = [
        (previous_week, 0, 2, 2, 2, 1.0),
        (previous_week, 1, 2, 1, 2, 0.5),
        (day(1), 0, 1, 1, 1, 1.0),
    ]
    expect("user_cohort_retention", expected, order_docs=feed)


def test_feed_delivery_stats(expect):
    feed = [(f"u{n}", "", jan(1, 0, 14)) for n in range(1000)]
    feed += [(f"u{n}", "", jan(1, 0, 15)) for n in range(1001)]
    feed += [
        ("u0", "a", jan(2)),
        ("u0", "b", jan(2)),
        ("v", "a", jan(2)),
        ("v", None, jan(2)),
    ]
    expected = [("users", day(1), 2001, 2001, 1001, 1001, 0, 1001, 1)]
    expected += [("users", day(2), 4, 2, 2, 1, 1, 2, 0)]
    expect("feed_delivery_stats", expected, user_docs=[*feed, ("w", "", TIME_FLOOR)])


def test_outbox_silences(expect):
    gap_start = jan(1, 23, 50)
    gap_end = jan(2, 0, 5) + MICROSECOND
    event_times = [
        jan(2, 0),
        jan(1, 23, 35),
        gap_start,
        gap_start,
        gap_end,
        gap_end,
        None,
    ]
    outbox = [
        (event_id, event_ts, None, None)
        for event_id, event_ts in enumerate(event_times)
    ]
    expect(
        "outbox_silences",
        [(gap_start, gap_end, 900_000_001, 3, 4)],
        bonus_outbox=outbox,
    )


def test_late_outbox_events(expect):
    event_hours = {1: 5, 2: 5, 4: 6, 5: 3, 6: 4}
    outbox = [
        make_transaction_event(n, jan(1, hour), None) for n, hour in event_hours.items()
    ]
    expected = [
        (2, jan(1, 5), jan(1, 5), 0),
        (5, jan(1, 3), jan(1, 6), 3 * HOUR_MICROS),
    ]
    expected += [(6, jan(1, 4), jan(1, 6), 2 * HOUR_MICROS)]
    expect(
        "late_outbox_events",
        expected,
        bonus_outbox=[*outbox, (3, jan(9), "rank_offer", "{}")],
    )

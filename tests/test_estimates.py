"""Tests for results with no reference SQL: sketch error bounds, holdout metrics and account groups."""

import math
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.odd_sources import order
from tiffin.catalog import expand_sql
from tiffin.customers.queries import linked_user_accounts
from tiffin.functions.times import TIME_FLOOR
from tiffin.models import demand, queries
from tiffin.monitoring.queries import approx_backfill_ranges
from tiffin.sales.demand import estimate_order_value_quantiles
from tiffin.sales.queries import (
    approx_order_value_quantiles,
    approx_restaurant_customers,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def select(source_dir, dependencies, statement):
    return run_sql(source_dir, expand_sql(f"-- uses: {dependencies}\n{statement}"))[1]


def assert_near_quantile(sorted_values, estimate, quantile, rank_error):
    assert estimate in sorted_values
    assert bisect_left(sorted_values, estimate) <= (quantile + rank_error) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (quantile - rank_error) * len(
        sorted_values
    )


def test_approx_customer_counts_are_within_tolerance(spark, source_dir):
    exact = select(
        source_dir,
        "order_versions",
        """SELECT restaurant_id, coalesce(month, 'ALL'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM order_versions)
        WHERE is_latest AND order_status = 'CLOSED' AND restaurant_id || user_id || month NOTNULL
        GROUP BY restaurant_id, ROLLUP (month)""",
    )
    estimates = approx_restaurant_customers(spark, source_dir).collect()
    approx_counts = {row[:3]: row.customers for row in estimates}
    assert approx_counts.keys() == {row[:3] for row in exact}
    assert all(
        abs(approx_counts[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_order_value_quantiles(spark, source_dir):
    statement = """SELECT restaurant_id, list(value ORDER BY value)
        FROM (
            SELECT restaurant_id, order_key, sum(product_cost) AS value
            FROM settled_lines GROUP BY ALL
        )
        WHERE value IS NOT NULL GROUP BY ALL"""
    exact = dict(select(source_dir, "settled_lines", statement))
    estimates = approx_order_value_quantiles(spark, source_dir).collect()
    assert sorted(row.restaurant_id for row in estimates) == sorted(exact)
    for row in estimates:
        values = exact[row.restaurant_id]
        assert (row.order_count, row.max_value) == (len(values), values[-1])
        for percentile in (50, 90, 99):
            assert_near_quantile(values, row[f"p{percentile}"], percentile / 100, 0.01)


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    value = Decimal("98765432109876.54321")
    ddl = "restaurant_id string, orders_total_sum decimal(29,5)"
    actual = estimate_order_value_quantiles(
        spark.createDataFrame([("r", value), ("r", None)], ddl)
    )
    assert_same_rows(actual, [("r", 1, value, value, value, value)])


def test_backfill_ranges(spark, source_dir):
    statement = (
        "SELECT update_ts FROM order_docs WHERE update_ts > '1980-01-01' ORDER BY 1"
    )
    timestamps = [ts for (ts,) in run_sql(source_dir, statement)[1]]
    ranges = sorted(approx_backfill_ranges(spark, source_dir).collect())
    assert [row.range_no for row in ranges] == list(range(1, 33))
    assert [row.lower_ts for row in ranges] == [TIME_FLOOR] + [
        row.upper_ts for row in ranges[:-1]
    ]
    assert ranges[-1].upper_ts == timestamps[-1]
    for row in ranges:
        assert_near_quantile(timestamps, row.upper_ts, row.range_no / 32, 0.005)
        assert row.row_count == sum(
            row.lower_ts < ts <= row.upper_ts for ts in timestamps
        )


def test_backfill_ranges_handle_single_timestamp_and_empty_input(spark, sources_of):
    ts = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    actual = approx_backfill_ranges(
        spark, sources_of(order_docs=[("o", None, ts)] * 3).location
    )
    assert_same_rows(
        actual, [(1, TIME_FLOOR, ts, 3), *[(k, ts, ts, 0) for k in range(2, 33)]]
    )
    assert approx_backfill_ranges(spark, sources_of().location).count() == 0


def test_linked_accounts_match_reference_connected_components(spark, source_dir):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    components, users_by_login = {}, defaultdict(set)
    history = select(
        source_dir, "user_history", "SELECT user_id, user_login FROM user_history"
    )
    for user, login in history:
        components[user] = {user}
        users_by_login[(login or "").strip(" ").translate(ascii_lower)].add(user)
    users_by_login.pop("", None)
    for users in users_by_login.values():
        merged = set().union(*[components[user] for user in users])
        components |= dict.fromkeys(merged, merged)
    assert max(map(len, components.values())) > 2
    expected = [
        (user, min(component), len(component)) for user, component in components.items()
    ]
    assert_same_rows(linked_user_accounts(spark, source_dir), expected)


def test_cancellation_model_meets_holdout_auc_threshold(spark, sample_dir):
    scored = queries.order_cancellation_model(spark, sample_dir).collect()
    statement = "SELECT order_key FROM order_versions WHERE is_latest AND order_ts >= '2024-02-01'"
    assert_same_rows(
        [row[:1] for row in scored], select(sample_dir, "order_versions", statement)
    )
    negatives = sorted(row.cancel_probability for row in scored if row.label == 0)
    positives = [row.cancel_probability for row in scored if row.label == 1]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    assert u_statistic / len(negatives) / len(positives) >= 0.58


def test_cancellation_model_handles_cold_start_without_label_leakage(spark, sources_of):
    ts = datetime(2024, 2, 5)
    feed = [
        (status, order(None, ts, status), ts)
        for status in ("CLOSED", "CANCELLED", "OPEN")
    ]
    scored = queries.order_cancellation_model(
        spark, sources_of(order_docs=feed).location
    )
    assert_same_rows(
        scored, [("CLOSED", 0, 0.5), ("CANCELLED", 1, 0.5), ("OPEN", None, 0.5)]
    )


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, sample_dir):
    statement = """SELECT restaurant_id, order_ts::DATE FROM order_versions
        WHERE is_latest AND order_status = 'CLOSED' AND restaurant_id || order_ts NOTNULL"""
    actual = Counter(select(sample_dir, "order_versions", statement))
    first_day = date(2024, 2, 16)
    rows = queries.restaurant_demand_forecast(spark, sample_dir).collect()
    restaurant_ids = {restaurant_id for restaurant_id, day in actual if day < first_day}
    days = [first_day + timedelta(days=offset) for offset in range(14)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(r, d, actual[r, d]) for r in restaurant_ids for d in days],
    )

    def sum_squared_errors(predict):
        return sum((predict(row) - row.actual_orders) ** 2 for row in rows)

    def predict_seasonal_naive(row):
        weeks_back = (row.forecast_date - first_day).days // 7 + 1
        return actual[
            row.restaurant_id, row.forecast_date - timedelta(weeks=weeks_back)
        ]

    assert sum_squared_errors(lambda row: row.predicted_orders) < min(
        sum_squared_errors(lambda row: 0), sum_squared_errors(predict_seasonal_naive)
    )


def test_constant_demand_forecast_ignores_future_data(spark):
    first_day = date(2024, 2, 16)
    rows = [
        ("r", first_day - timedelta(days=lag), 4 if lag > 0 else 900)
        for lag in range(-3, 22)
    ]
    daily_orders = spark.createDataFrame(
        rows, "restaurant_id string, day date, orders long"
    )
    assert_same_rows(
        demand.forecast(daily_orders, first_day, days=1), [("r", first_day, 4.0)]
    )


def split_purchase_history(source_dir):
    statement = """SELECT user_id, product_id, event_ts < '2024-02-01'
        FROM payment_lines JOIN order_versions ON order_key = order_id
        WHERE is_latest AND order_status = 'CLOSED' AND user_id || product_id NOTNULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in select(
        source_dir, "payment_lines, order_versions", statement
    ):
        (train if is_train else holdout)[user].add(product)
    return train, holdout


def collect_recommendations(spark, source_dir):
    recs_by_user = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, source_dir).collect()):
        recs_by_user[row.user_id].append(row)
    return recs_by_user


def test_recommends_up_to_ten_unpurchased_products_ranked_by_score(spark, source_dir):
    train, _ = split_purchase_history(source_dir)
    products = set().union(*train.values())
    recs_by_user = collect_recommendations(spark, source_dir)
    assert recs_by_user.keys() <= train.keys()
    for user, purchased in train.items():
        rows, expected_count = recs_by_user[user], min(10, len(products - purchased))
        assert [row.place for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (products - purchased))
            == expected_count
        )
        scores = [row.score for row in rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train, holdout = split_purchase_history(sample_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_user = collect_recommendations(spark, sample_dir)

    def count_hits(recommend):
        return sum(bool(holdout[user] & set(recommend(user))) for user in train)

    baseline = count_hits(
        lambda user: [product for product in popular if product not in train[user]][:10]
    )
    assert (
        count_hits(lambda user: [row.product_id for row in recs_by_user[user]])
        > baseline
    )

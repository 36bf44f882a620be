"""Compare every query that has an exact result with its SQL definition, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, run_sql
from tiffin import catalog

QUERIES = catalog.named_queries()
DEFINITIONS = catalog.sql_definitions()


def check(spark, name, source_dir):
    assert_matches_sql(QUERIES[name](spark, source_dir), source_dir, DEFINITIONS[name])


@pytest.fixture(scope="module")
def odd_row_checks(request, spark, odd_dir):
    """Run the selected `test_odd_rows` checks concurrently, each in its own Spark session."""
    tests = [item for item in request.session.items if item.function is test_odd_rows]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark.newSession(), name, odd_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_odd_rows(odd_dir, odd_row_checks, name):
    assert run_sql(odd_dir, DEFINITIONS[name])[
        1
    ], "the odd rows give this query nothing to find"
    odd_row_checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "staging_to_star",
        "capped_catch_up_plan",
        "frequent_baskets",
    ],
)
def test_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "fact_reference_audit",
        "sales_asof_exact",
        "bonus_balance_ledger",
        "product_price_periods",
        "user_history",
        "order_status_transitions",
        "order_serial_ids",
        "late_outbox_events",
    ],
)
def test_hot_key_paths(spark, odd_dir, as_if_large, name):
    check(spark, name, odd_dir)

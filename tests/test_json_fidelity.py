"""Tests that valid JSON edge cases are neither dropped nor altered. All inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.comparing import assert_same_rows
from tiffin.plans.queries import order_versions, payment_lines
from tiffin.quality.queries import document_quarantine, json_member_profile

NOON = datetime(2024, 1, 5, 12)


def make_closed_order_json(extra_json: str) -> str:
    return f'{{"user": {{"extra": {extra_json}, "id": {{"$oid": "u"}}}}, "final_status": "CLOSED"}}'


def write_order_sources(sources_of, docs: dict[str, str]) -> str:
    return sources_of(
        order_docs=[(key, doc, NOON) for key, doc in docs.items()]
    ).location


def test_json_validation_is_independent_of_size_and_nesting_depth(spark, sources_of):
    nest_json = lambda depth, inner: '[{"a]":' * depth + inner + "}]" * depth
    valid_docs = {
        "long string": make_closed_order_json(f'"{"x" * 21_000_000}"'),
        "deep": make_closed_order_json("[" * 1001 + "]" * 1001),
        "very deep": make_closed_order_json(nest_json(50_000, r'"\"[{"')),
        "long number": make_closed_order_json("7" * 1100),
    }
    malformed_docs = {
        "deep fault": make_closed_order_json(nest_json(2000, "[1,]")),
        "deep quotes": make_closed_order_json(nest_json(2000, "'a'")),
        "long tail": valid_docs["deep"] + " x",
        "long pair": f"{valid_docs['deep']},{valid_docs['deep']}",
        "long cut": valid_docs["deep"][:-1],
        "forged": '{"final_status":"CLOSED"},{"seal_7f3a9c1e":[]}] junk',
        "closing": '{"final_status":"CLOSED"},{"seal":true}]} junk',
    }
    source_dir = write_order_sources(sources_of, valid_docs | malformed_docs)
    versions_df = order_versions(spark, source_dir).select(
        "order_key", "user_id", "order_status"
    )
    assert_same_rows(versions_df, [(key, "u", "CLOSED") for key in valid_docs])
    rejected_df = document_quarantine(spark, source_dir).select("object_id", "reason")
    assert_same_rows(rejected_df, [(key, "unreadable") for key in malformed_docs])


def test_numeric_ids_and_statuses_are_preserved_verbatim(spark, sources_of):
    numbers = ["10.0", "1.50", "12e3", "-0", "1" * 40]
    docs = {
        n: f'{{"user": {{"id": {{"$oid": {n}}}}}, "final_status": {n} }}'
        for n in numbers
    }
    versions_df = order_versions(spark, write_order_sources(sources_of, docs))
    result_df = versions_df.select("order_key", "user_id", "order_status")
    assert_same_rows(result_df, [(number,) * 3 for number in numbers])


def test_numeric_literals_are_preserved_when_field_names_are_escaped(spark, sources_of):
    doc = r'{"user": {"id": {"\u0024oid": 10.0}}, "final\u005Fstatus": 1.50}'
    versions_df = order_versions(spark, write_order_sources(sources_of, {"o": doc}))
    assert_same_rows(versions_df.select("user_id", "order_status"), [("10.0", "1.50")])


def test_payment_lines_preserve_id_literals_and_amount_precision(spark, sources_of):
    prices = {
        "1.234567890123412345e13": Decimal("12345678901234.12345"),
        f"12345678901234.123454{'9' * 40}": Decimal("12345678901234.12345"),
        "-5E-6": Decimal("-0.00001"),
        "1e-999999999": Decimal(0),
        "1e14": None,
        '"1e3"': None,
    }
    lines_json = ", ".join(
        f'{{"product_id": 7.10, "price": {price}}}' for price in prices
    )
    payload = f'{{"order_id": 10.0, "product_payments": [{lines_json}]}}'
    source_dir = sources_of(
        bonus_outbox=[(1, NOON, "bonus_transaction", payload)]
    ).location
    result_df = payment_lines(spark, source_dir).select(
        "line_no", "order_id", "product_id", "price"
    )
    assert_same_rows(
        result_df, [(n, "10.0", "7.10", p) for n, p in enumerate(prices.values(), 1)]
    )


def test_value_exceeding_double_range_is_profiled_as_number(spark, sources_of):
    source_dir = write_order_sources(
        sources_of, {"o": '{"huge": 1e400, "word": "Infinity"}'}
    )
    profile_df = json_member_profile(spark, source_dir).select("member", "kind")
    assert_same_rows(profile_df, [("huge", "number"), ("word", "string")])

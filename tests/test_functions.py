"""Tests for JSON parsing, naive timestamps and decimal money. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tiffin.functions import money, times
from tiffin.functions.json_values import DOCUMENT, Json, with_parsed_document


def read_member(spark, extractor, cases):
    """Map each JSON literal in `cases` to the value that `extractor` returns for it."""
    rows = [(case, f'{{"m": {case}}}') for case in cases]
    parsed_df = with_parsed_document(
        spark.createDataFrame(rows, "c string, t string"), "t"
    )
    return dict(parsed_df.select("c", extractor(DOCUMENT["m"])).collect())


def test_only_a_single_valid_json_object_is_readable(spark):
    valid_docs = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a": "]"}']
    invalid_docs = [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"{}"',
            "[{}]",
            '{"a": 1',
            '{"a": 1,}',
            "{'a': 1}",
        ],
        *[
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "raw\nbreak"}',
            "{} x",
            "{}{}",
            "{},{}",
            "{}] x",
        ],
    ]
    df = spark.createDataFrame(
        [(text,) for text in valid_docs + invalid_docs], "t string"
    )
    parsed_df = with_parsed_document(df, "t").filter("readable").select("t")
    assert {row.t for row in parsed_df.collect()} == set(valid_docs)


def test_amount_accepts_numbers_and_plain_decimal_strings(spark):
    expected = {
        "12": "12",
        '"-12.50"': "-12.5",
        "1e3": "1000",
        "0.000005": "0.00001",
        "-0.000005": "-0.00001",
        "0.0000001": "0",
        "12345678901234.123455": "12345678901234.12346",
        f'"0.{"3" * 50}"': "0.33333",
    }
    invalid = [
        '"1e3"',
        '" 5"',
        '"5\\n"',
        '""',
        '"n/a"',
        "true",
        "null",
        "[1]",
        "1e14",
        "1e400",
    ]
    actual = read_member(
        spark, Json.amount, [*expected, *invalid, "99999999999999.999995"]
    )
    assert {case: value for case, value in actual.items() if value is not None} == {
        case: Decimal(value) for case, value in expected.items()
    }


def test_text_fields_are_decoded_and_otherwise_unchanged(spark):
    expected = {
        '" A\\n"': " A\n",
        '"\\ud83c\\udf5cж"': "🍜ж",
        "null": None,
        "1" * 30: "1" * 30,
    }
    assert read_member(spark, Json.text, expected) == expected


def test_numeric_literals_in_free_text_fields_are_preserved(spark):
    expected = {
        f'{{"m" : {number} }}': number for number in ["1.50", "100.0", "-1e3", "9" * 50]
    }
    expected |= {
        '{"m": 01}': None,
        '{"m": 1.}': None,
        '{"m": "{\\"m\\": 1.0}"}': '{"m": 1.0}',
    }
    df = with_parsed_document(
        spark.createDataFrame([(t,) for t in expected], "t string"), "t", ["m"]
    )
    assert dict(df.select("t", DOCUMENT["m"].text()).collect()) == expected


def test_timestamp_parsing_drops_time_zone_and_rejects_invalid_values(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T10:00:00.123456+03:00": datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-01-01T10:00:00.5": datetime(2024, 1, 1, 10, 0, 0, 500000),
    }
    invalid = [
        "2024-02-30T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01 10:00:00",
        "2024-01-01",
    ]
    expected |= dict.fromkeys(
        [*invalid, "2024-01-01T10:00:00.1234567", "0000-01-01T00:00:00"]
    )
    cases = {f'{{"$date": "{text}"}}': value for text, value in expected.items()}
    assert read_member(spark, Json.moment, cases) == cases


def test_time_of_day_rounding_carries_into_hours_but_not_date(spark):
    expected = {
        datetime(2024, 1, 1, 10, 15, 59, 499_999): "10:15:59",
        datetime(2024, 1, 1, 10, 59, 59, 500_000): "11:00:00",
        datetime(2024, 1, 1, 23, 59, 59, 700_000): "24:00:00",
    }
    time_cols = [
        times.format_time_of_day(times.literal(timestamp)) for timestamp in expected
    ]
    assert list(spark.range(1).select(*time_cols).first()) == list(expected.values())


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    timestamp = times.literal(datetime(2024, 3, 10, 2, 40, 0, 1200))
    result_df = spark.range(1).select(
        times.format_timestamp(timestamp),
        times.floor_to(timestamp, times.QUARTER_HOUR),
        times.micros_between(times.day_start(timestamp), timestamp),
        times.week_start(timestamp),
    )
    assert tuple(result_df.first()) == (
        "2024-03-10 02:40:00.001200",
        datetime(2024, 3, 10, 2, 30),
        9_600_001_200,
        date(2024, 3, 4),
    )


def amount(text):
    return lit(text).cast(money.AMOUNT_TYPE)


def test_processing_fee_rounds_half_away_from_zero(spark):
    fees = [money.processing_fee(amount(cost)) for cost in ("0.02", "-0.02", "0.01999")]
    assert list(spark.range(1).select(*fees).first()) == [
        Decimal("0.01"),
        Decimal("-0.01"),
        0,
    ]


def test_amount_multiplication_preserves_ten_decimal_places(spark):
    max_amount = amount("99999999999999.99999")
    tolerance = Decimal("0.01")
    result_df = spark.range(1).select(
        money.extended_price(amount("0.00001"), amount("499.99999")),
        money.extended_price(amount("-0.00001"), amount("500")),
        money.is_cost_within_tolerance(
            amount("0"), amount("0.00001"), amount("1000"), tolerance
        ),
        money.is_cost_within_tolerance(
            amount("0"), amount("0.00001"), amount("1000.00001"), tolerance
        ),
        money.is_cost_within_tolerance(max_amount, max_amount, max_amount, tolerance),
    )
    assert tuple(result_df.first()) == (0, Decimal("-0.01"), True, False, False)

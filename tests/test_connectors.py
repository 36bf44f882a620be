"""Tests for exports, typed collections and databases (Derby, embedded in the Spark JVM)."""

import json
import math
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tiffin.functions.times import TIME_FLOOR
from tiffin.sources.folder import Sources
from tiffin.staging.exports import ingest_export, get_staged_with_line_counts
from tiffin.staging.queries import documents_to_extended_json

NOON = datetime(2024, 1, 5, 12)


def test_extended_json_round_trips(spark, odd_dir):
    def build_expected_item(item):
        is_finite = item.price is not None and math.isfinite(item.price)
        price = item.price if is_finite else None
        return {"_id": item.id and {"$oid": item.id}, "name": item.name, "price": price}

    def build_expected(row):
        iso_ts = row.update_ts.isoformat(timespec="milliseconds").removesuffix(".000")
        document = {
            "_id": {"$oid": row.id},
            "name": row.name,
            "menu": row.menu
            and [item and build_expected_item(item) for item in row.menu],
            "update_ts": {"$date": f"{iso_ts}Z"},
        }
        return document, row.update_ts.isoformat(" ", "microseconds")

    collection = Sources(spark, odd_dir).table("restaurant_collection").collect()
    actual = documents_to_extended_json(spark, odd_dir).collect()
    assert {
        row.object_id: (json.loads(row.object_value), row.update_text) for row in actual
    } == {row.id: build_expected(row) for row in collection if row.update_ts}


def test_export_lines_are_accepted_or_quarantined(warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    valid = '{"_id": {"$oid": "a"}, "update_ts": {"$date": "2024-01-05T12:00:00Z"}}'
    invalid = {
        valid[:-1]: "unreadable",
        "{}": "no_id",
        valid.replace("2024", "1970"): "no_change_time",
    }
    (tmp_path / "1.jsonl").write_text("\n".join([valid, *invalid]))
    (tmp_path / "2.jsonl").write_text(
        "\n".join([valid.replace("05T", "04T"), valid, *invalid])
    )
    staging = warehouse.staging
    for _ in range(2):
        accepted = ingest_export(staging, "users", str(tmp_path))
    assert_same_rows(
        get_staged_with_line_counts(staging, "users", accepted), [("a", valid, NOON, 3)]
    )
    rejected = staging.rejected_lines["users"].read().drop("export")
    assert_same_rows(rejected, [(line, reason, 2) for line, reason in invalid.items()])
    assert max(table.version() for table in staging.tables()) == 1

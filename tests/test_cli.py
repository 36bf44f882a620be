"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

from datetime import date, datetime
from decimal import Decimal

from tests.comparing import assert_same_rows
from tests.odd_sources import order, make_payment_event, restaurant
from tiffin.cli import main

OPENED = datetime(2024, 1, 1)
NOON = datetime(2024, 1, 5, 12)


def test_layers_run_as_separate_commands(warehouse, sources_of, capsys):
    sources = sources_of(
        restaurant_docs=[("r", restaurant("R", soup=10), OPENED)],
        order_docs=[("o", order("r", NOON), NOON)],
        bonus_outbox=[make_payment_event(1, NOON, "o", soup=10.02, tea=0.02)],
    )
    source_args = ["--sources", sources.location]
    warehouse_args = ["--warehouse", warehouse.path]
    for command in (
        ["stage-orders", "--cap", "1000", *source_args],
        ["stage-bonus", *source_args],
        ["load-core"],
        ["settle", "--changed-only"],
        ["backfill", "--first-day", "2024-01-01", "--last-day", "2024-01-31"],
        ["refresh", "--changed-only", *source_args],
        ["compact"],
        ["verify"],
    ):
        assert main([*command, *warehouse_args]) == 0
    assert "fct_product_sales" in capsys.readouterr().out
    measures = (2, Decimal("10.04"), 0, 0, Decimal("2.52"), Decimal("7.52"))
    expected = ("r", OPENED, date(2024, 1, 5), "R", *measures)
    assert_same_rows(warehouse.marts.settlement.read(), [expected])


def test_stream_command_stages_events_from_inbox(warehouse, sources_of, tmp_path):
    event = make_payment_event(1, NOON, "o", soup=1)
    sources_of(bonus_outbox=[event] * 2).outbox().write.parquet(
        str(tmp_path / "bonus_outbox")
    )
    main(
        [
            "stream",
            "stage-events",
            "--inbox",
            str(tmp_path),
            "--warehouse",
            warehouse.path,
        ]
    )
    assert_same_rows(warehouse.staging.events(), [event])


def test_lists_queries_and_writes_query_results(spark, odd_dir, tmp_path, capsys):
    main(["queries"])
    assert (
        "current_marks: Where each of the ten loads resumes." in capsys.readouterr().out
    )
    main(
        [
            "query",
            "current_marks",
            "--sources",
            odd_dir,
            "--output",
            str(tmp_path / "marks"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "marks")).count() == 10

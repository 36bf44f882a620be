"""Queries that run the mart jobs against a temporary warehouse and return the stored mart."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tiffin.functions import times
from tiffin.operators.keyed import first_per_key
from tiffin.plans.settlement import REPORT_KEY, settlement_date
from tiffin.plans.star import Star
from tiffin.session import run_concurrently
from tiffin.sources.folder import Sources
from tiffin.storage.marks import Watermark
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse


def _build_reports(
    sources: Sources,
    watermarks: Mapping[str, Watermark],
    date_range: tuple[date, date] | None = None,
) -> list[DataFrame]:
    """Build the full report as of `watermarks` and the current report for `date_range`.

    The sources are parsed only once.
    """
    star = Star(sources)
    versions, lines = run_concurrently(
        sources.spark,
        lambda: materialize(star.order_versions),
        lambda: materialize(star.lines),
    )
    get_latest_orders = partial(
        first_per_key, key=["order_key"], order=[desc("update_ts")]
    )
    previous_star = Star(
        sources.up_to(**watermarks),
        latest_orders=get_latest_orders(
            versions.filter(col("update_ts") <= times.literal(watermarks["orders"]))
        ),
        lines=lines.filter(col("event_id") <= watermarks["outbox"]),
    )
    orders_in_range = get_latest_orders(versions).filter(
        settlement_date().between(*date_range) if date_range else lit(True)
    )
    current_star = Star(sources, latest_orders=orders_in_range, lines=lines)
    return run_concurrently(
        sources.spark,
        lambda: materialize(previous_star.settlement),
        lambda: materialize(current_star.settlement),
    )

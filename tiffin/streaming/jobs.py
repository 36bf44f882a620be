"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from tiffin.sources.schemas import FEED_TABLES
from tiffin.streaming import loads
from tiffin.streaming.orders import LifecycleStream, PaymentMatchStream
from tiffin.streaming.settlement import SettlementStream, monitor_sales


class StreamJob(NamedTuple):
    """A job definition. `build` takes a warehouse and one stream per source table in `inputs`."""

    build: Callable[..., DataStreamWriter]
    inputs: list[str]


def _make_writer_factory(job_class: type) -> Callable[..., DataStreamWriter]:
    return lambda warehouse, *streams: job_class(warehouse).writer(*streams)


STREAM_JOBS = {
    **{
        f"stage-{name}": StreamJob(
            partial(loads.stage_documents, collection=name), [table]
        )
        for name, table in FEED_TABLES.items()
    },
    "stage-events": StreamJob(loads.stage_events, ["bonus_outbox"]),
    "load-restaurants": StreamJob(loads.load_restaurants, ["restaurant_docs"]),
    "load-sales": StreamJob(loads.load_sales, ["bonus_outbox"]),
    "settlement": StreamJob(
        _make_writer_factory(SettlementStream), ["order_docs", "bonus_outbox"]
    ),
    "monitor-sales": StreamJob(monitor_sales, ["bonus_outbox"]),
    "payment-match": StreamJob(
        _make_writer_factory(PaymentMatchStream), ["order_docs", "bonus_outbox"]
    ),
    "order-lifecycle": StreamJob(_make_writer_factory(LifecycleStream), ["order_docs"]),
}

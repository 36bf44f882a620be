"""Table compaction to limit storage growth in a warehouse written to every 15 minutes."""

from functools import partial

from tiffin.core.serial_keys import serial_key_table
from tiffin.quality.quarantine import Quarantine
from tiffin.session import run_concurrently
from tiffin.staging.compaction import get_event_archive
from tiffin.storage.changes import get_min_consumed_version
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.loads import get_restaurant_text_table
from tiffin.streaming.orders import LifecycleStream, PaymentMatchStream
from tiffin.streaming.settlement import SettlementStream, get_quarter_hour_table


def list_all_tables(warehouse: Warehouse) -> list[Table]:
    """List the tables of the three warehouse layers, the quarantine and all streaming jobs."""
    owner_classes = [Quarantine, SettlementStream, LifecycleStream, PaymentMatchStream]
    return [
        *warehouse.tables(),
        *(
            table
            for owner_cls in owner_classes
            for table in owner_cls(warehouse).tables()
        ),
        get_event_archive(warehouse.staging),
        serial_key_table(warehouse.core),
        get_restaurant_text_table(warehouse),
        get_quarter_hour_table(warehouse),
    ]


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact changed data in every table and return the paths no longer needed by any job.

    The paths include superseded watermark log entries. Table rows and versions are unchanged,
    so compaction can safely be interrupted at any point.
    """
    tables = list_all_tables(warehouse)
    consumer_logs = [warehouse.core.seen_versions, warehouse.marts.marks]

    def compact_table(table: Table) -> list[str]:
        table.compact()
        return table.obsolete_paths(get_min_consumed_version(consumer_logs, table))

    paths_per_table = run_concurrently(
        warehouse.spark, *(partial(compact_table, table) for table in tables)
    )
    logs = [warehouse.staging.marks, warehouse.core.marks, *consumer_logs]
    return [
        path
        for paths in (*paths_per_table, *(log.obsolete_paths() for log in logs))
        for path in paths
    ]

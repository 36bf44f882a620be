"""Command-line interface. Run with `python -m tiffin COMMAND` or through `spark-submit`."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.core.load import load_from_staging
from tiffin.marts import publish, settlement
from tiffin.runs import integrity
from tiffin.runs.compaction import compact_warehouse
from tiffin.runs.refresh import control_totals, refresh_warehouse
from tiffin.session import build_session
from tiffin.sources.database import Database
from tiffin.sources.document_store import Collection
from tiffin.sources.folder import Sources
from tiffin.sources.schemas import COLLECTIONS, TABLE_SCHEMAS
from tiffin.staging import bonus_system, exports, live, order_system
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import files
from tiffin.streaming.jobs import STREAM_JOBS

_OPTIONS = {
    "--sources": {"required": True, "help": "folder of the source tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--changed-only": {
        "action": "store_true",
        "help": "recompute only changed mart groups",
    },
    "--cap": {
        "type": int,
        "help": "take only about this many oldest changes per collection",
    },
    "--collection": {"required": True, "choices": COLLECTIONS},
    "--export": {"required": True, "help": "folder of JSON-lines files"},
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--database": {
        "required": True,
        "type": Path,
        "help": "JSON file with url and properties",
    },
    "--collections": {
        "type": Path,
        "help": "JSON file with the connector format, options and schema of each collection",
    },
    "--table": {"default": "dm_settlement_report", "help": "table in the database"},
    "--create": {"action": "store_true", "help": "create the table first"},
    "--inbox": {
        "required": True,
        "help": "folder with one subfolder of files per source table",
    },
    "--every": {"help": "keep running at this interval, such as '15 minutes'"},
    "--output": {
        "help": "new folder for the result as Parquet; else its first rows are shown"
    },
    "job": {"choices": list(STREAM_JOBS)},
    "name": {"choices": list(catalog.named_queries()), "metavar": "NAME"},
}


def _with_options(*options: str) -> Callable:
    def decorator(command: Callable) -> Callable:
        command.options = options
        return command

    return decorator


class Commands:
    """One method per command; each returns an exit status or None for success."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def sources(self) -> Sources:
        return Sources(self.spark, self.args.sources)

    @property
    def database(self) -> Database:
        return Database(self.spark, **json.loads(self.args.database.read_text()))

    @_with_options("--sources", "--warehouse", "--changed-only")
    def refresh(self) -> None:
        """Refresh all layers, from the sources to the settlement mart."""
        refresh_warehouse(self.warehouse, self.sources, self.args.changed_only)

    @_with_options("--sources", "--warehouse", "--cap")
    def stage_orders(self) -> None:
        """Stage changed restaurant, user and order documents."""
        order_system.stage_order_system(
            self.warehouse.staging, self.sources, self.args.cap
        )

    @_with_options("--sources", "--warehouse")
    def stage_bonus(self) -> None:
        """Mirror ranks and accounts, and stage new outbox events."""
        bonus_system.stage_bonus_system(self.warehouse.staging, self.sources)

    @_with_options("--export", "--collection", "--warehouse")
    def stage_export(self) -> None:
        """Stage a collection from JSON-lines files."""
        exports.ingest_export(
            self.warehouse.staging, self.args.collection, self.args.export
        )

    @_with_options("--database", "--collections", "--warehouse")
    def stage_live(self) -> None:
        """Stage all six sources from a live database, or collections from a document store."""
        configs = (
            json.loads(self.args.collections.read_text())
            if self.args.collections
            else {}
        )
        readers = {
            name: Collection(self.spark, **config).pull
            for name, config in configs.items()
        }
        live.mirror_live(self.warehouse.staging, self.database)
        live.extract_live(
            self.warehouse.staging, live.database_pulls(self.database) | readers
        )

    @_with_options("--warehouse")
    def load_core(self) -> None:
        """Load the dimensions and the sales fact table from staging."""
        load_from_staging(self.warehouse)

    @_with_options("--warehouse", "--changed-only")
    def settle(self) -> None:
        """Recompute the settlement report and merge it into the mart."""
        settlement.refresh_settlement(self.warehouse, self.args.changed_only)

    @_with_options("--warehouse", "--first-day", "--last-day")
    def backfill(self) -> None:
        """Rebuild a date range in the mart, removing groups that no longer exist."""
        mart = self.warehouse.marts.settlement
        date_range = self.args.first_day, self.args.last_day
        settlement.rebuild_days(
            mart, settlement.stored_report(self.warehouse.core, date_range), *date_range
        )

    @_with_options("--warehouse", "--database", "--table", "--create")
    def publish(self) -> None:
        """Apply the mart's changes to a table in the reporting database."""
        target = (self.warehouse.marts, self.database, self.args.table)
        if self.args.create:
            publish.create_report_table(*target)
        publish.publish_settlement(*target)

    @_with_options("job", "--inbox", "--warehouse", "--every")
    def stream(self) -> None:
        """Run a streaming job once over the available files, or on a trigger interval."""
        job = STREAM_JOBS[self.args.job]
        streams = [
            files.read_inbox(
                self.spark, f"{self.args.inbox}/{table}", TABLE_SCHEMAS[table]
            )
            for table in job.inputs
        ]
        writer = job.build(self.warehouse, *streams)
        if self.args.every:
            writer.trigger(processingTime=self.args.every).start().awaitTermination()
        else:
            files.run_available_now(writer)

    @_with_options("--warehouse")
    def verify(self) -> int:
        """Show control totals and validate keys, references and intervals; fail on violations."""
        _show(control_totals(self.warehouse.tables()))
        _show(integrity.table_health(self.warehouse))
        failed_checks = (
            integrity.violations(self.warehouse).filter("violations > 0").collect()
        )
        for row in failed_checks:
            print(f"{row.table_name}: {row.violations} violations of '{row.rule}'")
        return 1 if failed_checks else 0

    @_with_options("--warehouse")
    def compact(self) -> None:
        """Compact each table and list the obsolete files."""
        for path in compact_warehouse(self.warehouse):
            print(path)

    @_with_options("name", "--sources", "--output")
    def query(self) -> None:
        """Run a named query over the source tables."""
        result = catalog.named_queries()[self.args.name](self.spark, self.args.sources)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            _show(result)

    @_with_options()
    def queries(self) -> None:
        """List the named queries."""
        for name, query in catalog.named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")


def _show(df: DataFrame) -> None:
    df.show(50, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="tiffin", description="Run the warehouse's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(Commands).items():
        if hasattr(command, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=command.__doc__
            )
            subparser.set_defaults(command=command)
            for option in command.options:
                subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    return args.command(Commands(args)) or 0

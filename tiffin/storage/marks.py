"""Watermarks that track the progress of incremental loads.

A load reads the rows after its watermark, writes them, and only then logs the new watermark. If it
fails in between, the next run replays the batch. This is safe because every write in this library
is idempotent.
"""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.schemas import WATERMARK_LOG_SCHEMA
from tiffin.storage import files

Watermark = datetime | int


def format_watermark(watermark: Watermark) -> str:
    """Serialize a watermark as `YYYY-MM-DD HH:MM:SS.ffffff` or an integer string."""
    return (
        watermark.isoformat(" ", "microseconds")
        if isinstance(watermark, datetime)
        else str(watermark)
    )


@dataclass(frozen=True)
class WatermarkLog:
    """An append-only log with one JSON file per entry. A key's latest entry is its watermark."""

    spark: SparkSession
    path: str

    def current(self, key: str, default: Watermark) -> Watermark:
        """Return the watermark for `key`, parsed to the type of `default`, or `default` if unset."""
        names = files.list_names(self.spark, f"{self.path}/{key}")
        if not names:
            return default
        entry = json.loads(
            files.read_text(self.spark, f"{self.path}/{key}/{names[-1]}")
        )
        parse = datetime.fromisoformat if isinstance(default, datetime) else int
        return parse(entry["workflow_settings"])

    def log(self, key: str, watermark: Watermark) -> None:
        """Append a watermark. Logging a lower value makes the load reprocess the rows after it."""
        names = files.list_names(self.spark, f"{self.path}/{key}")
        entry_id = int(names[-1].removesuffix(".json")) + 1 if names else 1
        entry = {
            "id": entry_id,
            "workflow_key": key,
            "workflow_settings": format_watermark(watermark),
        }
        files.write_text(
            self.spark, f"{self.path}/{key}/{entry_id:09d}.json", json.dumps(entry)
        )

    def keys(self) -> list[str]:
        """Return the keys that have a watermark."""
        return files.list_names(self.spark, self.path)

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded entries, which no load needs in order to resume."""
        folders = [f"{self.path}/{key}" for key in self.keys()]
        return [
            f"{f}/{name}"
            for f in folders
            for name in files.list_names(self.spark, f)[:-1]
        ]

    def entries(self) -> DataFrame:
        """Return all log entries. Ids increase within each key."""
        folders = [f"{self.path}/{key}" for key in self.keys()]
        return self.spark.read.schema(WATERMARK_LOG_SCHEMA).json(folders)

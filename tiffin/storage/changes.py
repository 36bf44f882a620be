"""Track table changes so that downstream consumers can update incrementally."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tiffin.storage.marks import WatermarkLog
from tiffin.storage.table import Table


def get_last_consumed_version(marks: WatermarkLog, reader: str, table: Table) -> int:
    """Return the last version of `table` consumed by `reader`, or 0 if there is none."""
    return marks.current(_watermark_key(reader, table), 0)


@contextmanager
def unseen_changes(
    marks: WatermarkLog, reader: str, table: Table, with_deleted_flag: bool = False
) -> Iterator[DataFrame | None]:
    """Yield the changes to `table` that `reader` has not consumed, or None if it is up to date.

    The watermark advances only if the block exits without an error.
    """
    consumed = get_last_consumed_version(marks, reader, table)
    current = table.version()
    yield (
        table.changes_since(consumed, with_deleted_flag) if current > consumed else None
    )
    if current > consumed:
        marks.log(_watermark_key(reader, table), current)


def reset_consumed_version(marks: WatermarkLog, reader: str, table: Table) -> None:
    """Reset the watermark so that `reader` reprocesses all of `table`."""
    marks.log(_watermark_key(reader, table), 0)


def get_min_consumed_version(logs: Iterable[WatermarkLog], table: Table) -> int:
    """Return the lowest consumed version across all readers of `table`."""
    suffix = _watermark_key("", table)
    versions = [
        log.current(key, 0)
        for log in logs
        for key in log.keys()
        if key.endswith(suffix)
    ]
    return min(versions, default=table.version())


def _watermark_key(reader: str, table: Table) -> str:
    return f"{reader}.{table.name}"

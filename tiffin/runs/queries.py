"""End-to-end refreshes of a temporary warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.core.load import SALES_ID_WATERMARK
from tiffin.operators.partitions import union_all
from tiffin.runs.compaction import compact_warehouse
from tiffin.sources.folder import Sources
from tiffin.storage.marks import Watermark, WatermarkLog
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a run."""


class _FailingSalesWatermarkLog(WatermarkLog):
    """Watermark log that fails after sales facts are written, before their watermark is saved."""

    def log(self, key: str, watermark: Watermark) -> None:
        if key == SALES_ID_WATERMARK:
            raise _SimulatedFailure
        super().log(key, watermark)

"""State that the streaming jobs persist between micro-batches.

Without a watermark, state can never be evicted. It is kept in keyed tables, where it uses storage
instead of executor state, and where a frequently updated order is many rows instead of one large
state value. Each batch reads only the row groups that contain its keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from tiffin.operators.keyed import first_per_key, matching
from tiffin.plans.documents import RECENCY_COLUMNS
from tiffin.storage.scratch import scratch_scope
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Layer, Warehouse

# Compacts once a day for a job that is triggered every 15 minutes.
BATCHES_PER_COMPACTION = 96


class JobState(Layer):
    """A streaming job's state folder, holding its checkpoint and the tables only it writes to."""

    def __init__(self, warehouse: Warehouse, job: str):
        super().__init__(warehouse.spark, f"{warehouse.path}/streams/{job}")

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        *output_tables: Table,
    ) -> DataStreamWriter:
        """Return a writer that calls `process_batch` on each batch, then cleans up scratch files.

        As their only writer, the job also periodically compacts its own tables and `output_tables`.
        """

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch)
                if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                    for table in [*self.tables(), *output_tables]:
                        table.compact()

        writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint")


def resolve_latest_documents(
    table: Table, incoming_docs: DataFrame, within: Column
) -> DataFrame:
    """Return the latest incoming or stored document per incoming key; all must satisfy `within`."""
    incoming_docs = incoming_docs.select(*table.schema.names)
    stored_docs = matching(table.read().filter(within), incoming_docs, table.key)
    return first_per_key(
        incoming_docs.union(stored_docs),
        table.key,
        [desc(name) for name in RECENCY_COLUMNS],
    )

"""Pack tokenized documents into as few training sequences as possible.

A document is split only if it is longer than a sequence. Chunks that don't fill a sequence are
distributed round-robin by length into bounded pools, so every pool has the same mix of lengths.
Several islands, each a Spark group, evolve packings of each pool (see `genetic`). Between epochs,
each island's best packing migrates to the next island. The search uses only lengths, not tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.llm import bpe
from tiffin.llm.genetic import Island
from tiffin.llm.tasks import (
    flat_map_batches,
    materialize_with_cleanup,
    get_partition_count,
)
from tiffin.llm.vocabulary import Vocabulary
from tiffin.operators.keyed import first_per_key
from tiffin.operators.partitions import get_rows_per_task

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_ISLANDS_PER_TASK = 256
_INDIVIDUAL_SCHEMA = (
    "pool long, island int, bins int, evenness long, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. `generations` is the maximum per island and epoch."""

    pool_pieces: int = 2048
    islands: int = 3
    population: int = 4
    epochs: int = 2
    generations: int = 32


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the token ids into chunks.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Every chunk after a document's first has
    `capacity` ids. A null or empty text yields one chunk containing only `end_id`. Each row is
    chunked independently, regardless of its `doc_id`; other columns are ignored.
    """
    end_bytes = np.array(end_id, bpe.ID_TYPE).tobytes()
    ids = col("ids")
    terminated_ids = concat(bpe.encode(col("text"), vocabulary), lit(end_bytes))
    docs = docs.select("doc_id", terminated_ids.alias("ids"))
    first_length = (bpe.count_token_ids(ids) - 1) % capacity + 1

    def build_chunk(stop):
        start = greatest(stop - capacity, lit(0))
        token_ids = substring(
            ids, start * bpe.ID_BYTES + 1, (stop - start) * bpe.ID_BYTES
        )
        return struct(
            start.alias("start"), (stop - start).alias("length"), token_ids.alias("ids")
        )

    chunks = transform(
        sequence(first_length, bpe.count_token_ids(ids), lit(capacity)), build_chunk
    )
    rows = docs.select("doc_id", posexplode(chunks).alias("piece", "content"))
    return rows.select("doc_id", "piece", "content.*")


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add or replace each row's `sequence_id` and `offset`, packing chunks contiguously from 0.

    Only `length` is read, and other columns pass through. Duplicate rows are each packed. If a
    row's length is null or outside 1 to `capacity`, it is not packed and both columns are null.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed = chunks.select(
        monotonically_increasing_id().alias("item"),
        col("length").cast("long"),
        struct("*").alias("row"),
    )
    indexed = materialize_with_cleanup(indexed)
    is_partial = zeroifnull("length").between(1, capacity - 1)
    pools, pool_count = _partition_into_pools(
        indexed.filter(is_partial).drop("row"), evolution.pool_pieces
    )
    packings = _find_best_packings(pools, pool_count, capacity, evolution)
    packed = indexed.filter(is_partial).join(
        materialize_with_cleanup(
            _assign_sequence_offsets(pools.join(packings, "pool"))
        ),
        "item",
    )

    is_full = col("length") == capacity
    full_chunk_columns = [when(is_full, col("item")), when(is_full, 0)]
    return packed.select("row.*", "sequence_id", "offset").union(
        indexed.filter(~is_partial).select("row.*", *full_chunk_columns)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `ids`, and `pieces` for attention masks."""
    metadata_columns = ["offset", "length", "doc_id", "piece", "start"]
    sorted_chunks = sort_array(collect_list(struct(*metadata_columns, "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return sequences.agg(F.sum("length").alias("n_tokens"), sorted_chunks).select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _partition_into_pools(items: DataFrame, pool_size: int) -> tuple[DataFrame, int]:
    """Return each `pool` with its `items`, and the number of pools.

    Items are hashed into bounded buckets, sorted by length and assigned to pools round-robin.
    """
    item_count = max(items.count(), 1)
    bucket_count = math.ceil(
        item_count / max(get_rows_per_task(items.sparkSession), pool_size)
    )
    pools_per_bucket = math.ceil(item_count / bucket_count / pool_size)
    bucket = pmod(xxhash64("item"), lit(bucket_count))
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy("length", "item")
    )
    pooled_items = items.withColumn(
        "pool", bucket * pools_per_bucket + row_number % pools_per_bucket
    )
    sorted_items = sort_array(collect_list(struct("length", "item"))).alias("items")
    return (
        materialize_with_cleanup(pooled_items.groupBy("pool").agg(sorted_items)),
        bucket_count * pools_per_bucket,
    )


def _find_best_packings(
    pools: DataFrame, pool_count: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    island = explode(lit(list(range(evolution.islands)))).alias("island")
    islands = pools.select("pool", island, col("items.length").alias("lengths"))
    partition_count = get_partition_count(
        pools.sparkSession, pool_count * evolution.islands, _ISLANDS_PER_TASK
    )
    individuals = islands.limit(0).select(
        "pool", "island", array(lit(0)).alias("packing")
    )
    for epoch in range(evolution.epochs):
        populations = (
            islands.unionByName(individuals, allowMissingColumns=True)
            .repartition(partition_count, "pool", "island")
            .groupBy("pool", "island")
            .agg(
                first("lengths", ignorenulls=True).alias("lengths"),
                sort_array(collect_list("packing")).alias("packings"),
            )
        )
        run_epoch = partial(_run_epoch, epoch, capacity, evolution)
        individuals = materialize_with_cleanup(
            flat_map_batches(populations, run_epoch, _INDIVIDUAL_SCHEMA)
        )
    return first_per_key(individuals, ["pool"], ["bins", "evenness", "packing"])


def _run_epoch(
    epoch: int, capacity: int, evolution: EvolutionConfig, batch: pa.RecordBatch
) -> Iterator[list]:
    for pool_id, island_id, lengths, packings in zip(*batch.columns):
        pool_id = pool_id.as_py()
        island_id = island_id.as_py()
        island = Island(
            lengths.values.to_numpy(), capacity, seed=[pool_id, island_id, epoch]
        )
        island.populate(
            [packing.values.to_numpy() for packing in packings], evolution.population
        )
        island.evolve(evolution.generations)
        individuals = [*island.population, island.population[0]]
        target_islands = [island_id] * len(island.population) + [
            (island_id + 1) % evolution.islands
        ]
        yield [
            [pool_id] * len(individuals),
            target_islands,
            *zip(*map(island.cost, individuals)),
            individuals,
        ]


def _assign_sequence_offsets(packed_pools: DataFrame) -> DataFrame:
    """Return each item's `sequence_id` (the id of the sequence's first item) and `offset`."""
    items = packed_pools.select("pool", inline(arrays_zip("items", "packing")))
    bin_window = Window.partitionBy("pool", "packing").orderBy("item")
    return items.select("pool", "packing", "items.*").select(
        "item",
        first("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )

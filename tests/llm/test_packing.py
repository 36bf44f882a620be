import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tiffin.llm import queries
from tiffin.llm.genetic import Island
from tiffin.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def validate_and_count_sequences(packed_rows, capacity) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def make_triplet_lengths(num_bins: int) -> list[int]:
    """Generate lengths that exactly fill `num_bins` bins of capacity 100.

    Best-fit decreasing packs these suboptimally.
    """
    rng, lengths = random.Random(1), []
    for _ in range(num_bins):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    return lengths


def place(spark, lengths, **options):
    chunks_df = with_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "length int")
    )
    chunks_df = chunks_df.withColumn("offset", lit("old"))
    return pack_chunks(chunks_df, 100, EvolutionConfig(**options)).collect()


def test_edge_case_rows_are_chunked_packed_and_assembled(
    spark, vocabulary, tokenizer, as_if_large
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(100 + n, " a" * n) for n in (14, 15, 16, 31, 32)],
    ]
    rows += [(None, "no id"), *[(200, "twice")] * 2]
    rows += [(n, generate_text(n, n - 300)) for n in range(300, 360)]
    chunks_df = chunk_documents(
        documents(spark, [*rows, (400, generate_text(1, 9000))]), vocabulary, 16
    )
    packed_df = pack_chunks(chunks_df, 16, EvolutionConfig(pool_pieces=20))
    actual = packed_df.collect()
    expected = expected_pieces(tokenizer, [*rows, (400, generate_text(1, 9000))], 16)
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(actual, 16)
    for row in actual:
        sequence = sequences[row.sequence_id]
        assert len(sequence.ids) == 4 * sequence.n_tokens
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (
            row.offset,
            row.length,
            row.doc_id,
            row.piece,
            row.start,
        ) in sequence.pieces


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    baseline = place(
        spark,
        make_triplet_lengths(60),
        population=1,
        islands=1,
        epochs=1,
        generations=0,
    )
    evolved = place(spark, make_triplet_lengths(60))
    assert len(evolved) == 180 and preserves_conflicting_columns(evolved)
    assert (
        60
        <= validate_and_count_sequences(evolved, 100)
        <= 62
        < validate_and_count_sequences(baseline, 100)
    )


def test_crossover_assigns_each_item_once_within_bin_capacity():
    lengths = np.array(make_triplet_lengths(40))
    island = Island(lengths, 100, seed=[1])
    island.populate([], 4)
    for _ in range(100):
        child = island.crossover(island.population[0], island.population[-1])
        loads = np.bincount(child, lengths)
        assert len(child) == len(lengths) and 0 < loads.min() and loads.max() <= 100
        best_cost = island.cost(island.population[0])
        island.evolve(1)
        assert island.cost(island.population[0]) <= best_cost


def test_invalid_lengths_and_empty_table(spark):
    unassigned_rows = place(spark, [None, 0, -1, 101])
    assert [(row.sequence_id, row.offset) for row in unassigned_rows] == [
        (None, None)
    ] * 4
    assert place(spark, []) == []


def test_packing_overhead_on_sample_data_is_within_one_percent(
    spark, sample_dir, tokenizer
):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.sequence_packing(spark, sample_dir).collect()
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_pieces(tokenizer, rows, 1024)
    ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert (
        validate_and_count_sequences(actual, 1024)
        <= 1.01 * sum(row.length for row in actual) / 1024
    )

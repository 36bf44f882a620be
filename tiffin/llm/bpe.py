"""Byte-level BPE encoding and decoding, with a pair occurrence index for encoding.

Each task stores its partition's distinct words as one linked list of bytes and maps each mergeable
pair to its positions. Merges are applied in ascending rank order, each to all its positions at
once, and newly formed pairs are added to the index. No shuffle is required.

Token ids are stored as binary little-endian uint32 values, the format that training jobs read.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8, octet_length

from tiffin.llm.arrays import (
    run_offsets,
    find_in_sorted,
    is_run_start,
    positions_in_run,
    run_lengths,
    sorted_distinct,
)
from tiffin.llm.pretokens import word_bounds
from tiffin.llm.tasks import make_text_udf
from tiffin.llm.texts import Texts
from tiffin.llm.vocabulary import Vocabulary, encode_pair

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
INDEX_BYTES = 16 << 20

_NO_SYMBOL = -1
_POSITIONS_PER_BATCH = 1 << 19


def encode(
    text: Column, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> Column:
    """Encode the full text as token ids, matching `tokenizers` with `add_special_tokens=False`.

    Null or empty text yields no ids. Special tokens that appear in the text map to their ids, and
    invalid UTF-8 is replaced with U+FFFD. Partitions with more than `index_bytes` of text are
    indexed in chunks of that size, which bounds memory use without affecting the output.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    encode_udf = make_text_udf(
        lambda texts: encode_texts(texts, broadcast_vocab.value),
        "binary",
        index_bytes,
        rows=index_bytes,
    )
    return encode_udf(make_valid_utf8(text))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and incomplete UTF-8 sequences are
    replaced with U+FFFD.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    decode_udf = make_text_udf(
        lambda packed_ids: _decode_token_ids(packed_ids, broadcast_vocab.value),
        "binary",
    )
    return make_valid_utf8(decode_udf(ids).cast("string"))


def count_token_ids(ids: Column) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> pa.Array:
    """Encode texts with a shared pair index, so each distinct word is encoded only once."""
    if not len(texts.data):
        return texts.to_arrow()
    words, words_per_text = [], []
    for chunk in texts.slices():
        word_offsets = word_bounds(chunk, vocabulary.special_ids)
        words.append(Texts(chunk.data, word_offsets).to_arrow())
        words_per_text.append(np.diff(np.searchsorted(word_offsets, chunk.bounds)))
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    encoded_words = _PairIndex(Texts.of(words.dictionary), vocabulary).merge_all()
    ids = Texts.of(encoded_words.to_arrow().take(words.indices))
    return Texts(
        ids.data, ids.bounds[run_offsets(np.concatenate(words_per_text))]
    ).to_arrow()


def _decode_token_ids(packed_ids: Texts, vocabulary: Vocabulary) -> pa.Array:
    ids = packed_ids.data.view(ID_TYPE)
    known_ids = pa.array(ids, mask=ids >= len(vocabulary.spellings))
    token_bytes = Texts.of(vocabulary.spellings.take(known_ids))
    return Texts(
        token_bytes.data, token_bytes.bounds[packed_ids.bounds // ID_BYTES]
    ).to_arrow()


class _PairIndex:
    """A doubly linked list of word symbols, with the start positions of mergeable pairs by rank.

    Both ends of every word link to a sentinel at the last position. A merge leaves stale positions
    in other pairs' lists; these are detected and skipped when their rank is processed.
    """

    def __init__(self, words: Texts, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.word_bounds = words.bounds
        end = len(words.data)
        self.symbols = np.append(vocabulary.byte_ids[words.data], np.int32(_NO_SYMBOL))
        self.after = np.arange(1, end + 2, dtype=np.int32)
        self.before = np.arange(-1, end, dtype=np.int32)
        self.after[words.bounds[1:] - 1] = self.after[end] = self.before[
            words.bounds
        ] = end
        for token, special_id in vocabulary.special_ids.items():
            if (word_index := words.to_arrow().index(token).as_py()) >= 0:
                self.symbols[
                    words.bounds[word_index] : words.bounds[word_index + 1]
                ] = _NO_SYMBOL
                self.symbols[words.bounds[word_index]] = special_id

        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, end, _POSITIONS_PER_BATCH):
            self._list_pairs(
                np.arange(start, min(start + _POSITIONS_PER_BATCH, end), dtype=np.int32)
            )

    def merge_all(self) -> Texts:
        """Apply every merge and return each word's packed token ids."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            self._merge(
                np.concatenate(self.positions.pop(rank)), *self.vocabulary.merges[rank]
            )
        token_positions = np.flatnonzero(self.symbols != _NO_SYMBOL)
        packed_ids = self.symbols[token_positions].astype(ID_TYPE).view(np.uint8)
        return Texts(
            packed_ids, ID_BYTES * np.searchsorted(token_positions, self.word_bounds)
        )

    def _merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        positions = positions[self.symbols[positions] == left_id]
        positions = positions[self.symbols[self.after[positions]] == right_id]
        if not len(positions):
            return
        if left_id == right_id:
            # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
            positions = sorted_distinct(positions)
            is_start = np.append(True, self.after[positions[:-1]] != positions[1:])
            positions = positions[positions_in_run(run_lengths(is_start)) % 2 == 0]
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, _NO_SYMBOL
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._list_pairs(np.concatenate([self.before[positions], positions]))

    def _list_pairs(self, positions: np.ndarray) -> None:
        keys = encode_pair(self.symbols[positions], self.symbols[self.after[positions]])
        is_mergeable, pair_indices = find_in_sorted(self.vocabulary.pair_keys, keys)
        ranks = self.vocabulary.pair_ranks[pair_indices]
        order = np.argsort(ranks, kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(positions[start:stop].copy())

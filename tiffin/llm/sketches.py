"""Fast similarity sketches over word shingles.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each of the first `size`
rounds hashes every shingle to a bin. Each of the next `size` assigns all shingles to one fixed bin,
so no bin stays empty. Bins keep their minimum value and values increase with each round, so hashing
stops once all bins are filled. The probability that two sets match in a bin equals their Jaccard
similarity, and the number of matching bins satisfies Chernoff bounds.

A shingle is `width` consecutive words, with ASCII letters lowercased. A shorter text has a single
shingle containing all its words, and a text with no words has no shingles.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import GOLDEN_RATIO_64, hash_windows, mix64, sorted_distinct
from tiffin.llm.texts import Texts

SKETCH_SCHEMA = "struct<n_shingles: long, sketch: binary>"

_MAX_BITMAP_BITS = 1 << 18
_EMPTY_BIN = np.iinfo(np.uint64).max
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's unhashed shingles for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def sketch_texts(texts: Texts, width: int, size: int) -> pa.Array:
    """Return each text's distinct shingle count and sketch (low byte per bin, null if empty)."""
    shingle_sets = list(_hash_shingle_sets(texts, width))
    sketches = [
        (
            compute_minhash_bins(hashes, size).astype("u1").tobytes()
            if len(hashes)
            else None
        )
        for hashes in shingle_sets
    ]
    columns = [
        pa.array(map(len, shingle_sets), pa.int64()),
        pa.array(sketches, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "sketch"])


def parity_bitmaps(texts: Texts, width: int) -> pa.Array:
    """Return each text's distinct shingle count and a bitmap in which each shingle flips one bit.

    After the longer bitmap is folded onto the shorter, their Hamming distance is a lower bound on
    the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020). With eight
    bits per shingle, the bound is within a few percent for similar sets.
    """
    counts, bitmaps = [], []
    for hashes in _hash_shingle_sets(texts, width):
        num_bits = min(max(8 << len(hashes).bit_length(), 64), _MAX_BITMAP_BITS)
        flip_counts = np.bincount(hashes.view(np.int64) % num_bits, minlength=num_bits)
        counts.append(len(hashes))
        bitmaps.append(np.packbits(flip_counts & 1).tobytes())
    return pa.StructArray.from_arrays([counts, bitmaps], ["n_shingles", "sketch"])


def compute_minhash_bins(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute the minimum value in each of `size` bins for a non-empty set of 64-bit hashes."""
    bins = np.full(size, _EMPTY_BIN, np.uint64)
    rounds_per_batch = math.ceil(size * (1 + math.log(size)) / len(elements))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_RATIO_64)
        hashed_bin = (hashes >> _HALF) * np.uint64(size) >> _HALF
        bin_indices = np.where(
            rounds < size, hashed_bin, rounds - np.uint64(size)
        ).view(np.int64)
        np.minimum.at(
            bins, bin_indices.ravel(), (rounds << _HALF | hashes & _LOW_HALF).ravel()
        )
        if bins.max() != _EMPTY_BIN:
            break
    return bins


def _hash_shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    words = texts.lower().words()
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(word_hashes, width)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            yield sorted_distinct(shingle_hashes[start : stop - width + 1])
        else:
            yield hash_windows(word_hashes[start:stop], max(stop - start, 1))

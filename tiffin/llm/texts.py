"""Arrow text columns as flat byte buffers, for vectorized word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import run_offsets, hash_runs, mix64, positions_in_run

SLICE_BYTES = 512 << 10
SLICE_ROWS = 1024

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def iter_slice_ranges(
    offsets: np.ndarray, size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, int]]:
    """Yield ranges of at most `max_rows` rows and total `size`; an oversized row gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield start, stop
        start = stop


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from a string or binary column, treating null as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, row: int) -> bytes:
        """Return the text at index `row`."""
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def between(self, start: int, stop: int) -> "Texts":
        """Return the texts in the row range `[start, stop)`."""
        bounds = self.bounds[start : stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def slices(
        self, size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
    ) -> Iterator["Texts"]:
        """Split the batch into slices that limit task memory usage, keeping each text intact."""
        return (
            self.between(start, stop)
            for start, stop in iter_slice_ranges(self.bounds, size, max_rows)
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def words(self, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK) -> "Words":
        """Split each text into maximal runs of the bytes allowed by a 256-entry mask."""
        in_word = word_byte_mask.take(self.data)
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return Words(
            self.data, starts, ends, np.diff(np.searchsorted(starts, self.bounds))
        )


@dataclass(frozen=True)
class Words:
    """Word spans, where word `i` is `data[starts[i]:ends[i]]` and `counts` holds words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return run_offsets(self.counts)

    def eight_bytes_at(self, offsets: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte offset."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))[offsets]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        offsets = np.repeat(self.starts, block_counts) + 8 * positions_in_run(
            block_counts
        )
        excess_bytes = np.maximum(offsets + 8 - np.repeat(self.ends, block_counts), 0)
        blocks = self.eight_bytes_at(offsets) << (8 * excess_bytes).view(np.uint64)
        return mix64(hash_runs(blocks, block_counts) + lengths.view(np.uint64))

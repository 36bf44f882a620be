import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tiffin.llm import arrays
from tiffin.llm.texts import Texts

examples = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("ab\x00é \n\x0b\x1c ", max_size=40), max_size=8)
hashes = st.lists(st.integers(0, 3), max_size=30).map(
    lambda x: arrays.mix64(np.array(x, np.uint64))
)


@examples
@given(texts)
def test_words_split_on_ascii_whitespace_and_hashes_match_iff_equal(values):
    words = Texts.of(pa.array(["skipped", *values], pa.string())[1:]).words()
    expected = [(value or "").encode().split() for value in values]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for row_words in expected for word in row_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@examples
@given(texts, st.integers(1, 50), st.integers(1, 4))
def test_slices_respect_limits_without_splitting_texts(values, max_bytes, max_rows):
    slices = list(Texts.of(pa.array(values, pa.string())).slices(max_bytes, max_rows))
    reassembled = [
        chunk.text(row).decode() for chunk in slices for row in range(len(chunk))
    ]
    assert reassembled == [value or "" for value in values]
    assert all(
        len(chunk) == 1 or (len(chunk) <= max_rows and len(chunk.data) <= max_bytes)
        for chunk in slices
    )


@examples
@given(hashes, st.integers(1, 12))
def test_window_hashes_and_minima_depend_only_on_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashed = arrays.hash_windows(values, width)
    assert (
        len(set(zip(windows, hashed, strict=True)))
        == len(set(windows))
        == len(set(hashed))
    )
    assert arrays.window_minima(values, width).tolist() == list(map(min, windows))

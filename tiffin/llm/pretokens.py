"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is an English contraction, a run of whitespace, or a run of letters, digits or other symbols
with an optional leading space. Boundaries are computed for many texts at once from the character
class of each byte.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tiffin.llm.texts import Texts

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_character_class_cache = np.full(0x110000, _UNKNOWN, np.uint8)


def word_bounds(texts: Texts, special_tokens: Iterable[bytes]) -> np.ndarray:
    """Return word start offsets in `texts.data`, then its total length. A special token is one word."""
    data = texts.data
    special_spans = _special_spans(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.bounds] = True
    is_hard_boundary[special_spans.ravel()] = True

    classes = _byte_classes(data)
    is_word_boundary = is_hard_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # The last character of a whitespace run is its own word or, if it is a space, starts the next.
    is_space = classes == _SPACE
    last_whitespace = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_word_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_word_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + len(contraction)] = True

    for start, end in special_spans:
        is_word_boundary[start + 1 : end] = False
    return np.flatnonzero(is_word_boundary)


def _special_spans(texts: Texts, special_tokens: Iterable[bytes]) -> np.ndarray:
    content = texts.data.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    spans = []
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in zip(texts.bounds, texts.bounds[1:]):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _byte_classes(data: np.ndarray) -> np.ndarray:
    classes = _character_classes(np.arange(256)).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(_character_classes(code_points), widths)
    return classes


def _character_classes(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, caching the result per character.

    Classes come from `tokenizers` because its Unicode version may differ from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(
        code_points[_character_class_cache[code_points] == _UNKNOWN]
    ):
        character = chr(code_point)
        matching_classes = (
            char_class
            for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
            if len(pre_tokenize(sample + character)) == 1
        )
        _character_class_cache[code_point] = next(matching_classes, _SPACE)
    return _character_class_cache[code_points]

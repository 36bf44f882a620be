"""Parse untrusted JSON objects into variants without losing documents or numeric precision.

Spark's parser ignores content after the first value, discards the original formatting of numbers,
and rejects valid JSON with very long strings or numbers or very deep nesting. This module works
around all three inside the JVM. Typical input is parsed once; only long input that fails is retried.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    try_parse_json,
    when,
)

# Randomly generated per process and never persisted, so it cannot collide with input data.
SENTINEL_KEY = f"seal{secrets.token_hex(8)}"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_ANY_NUMBER = rf"{_NUMBER}(?:[eE][+-]?\d++)?"
# Numbers that a variant stores as doubles. For longer exponents, zero or infinity is acceptable.
_INEXACT_NUMBER = rf"{_NUMBER}(?:[eE][+-]?0*\d{{1,4}}|(?<=[\d.]{{38}}))"

# Spark's parser limits start at this many digits or nesting levels.
_SAFE_PARSE_BYTES = 1000
_MAX_NESTING_DEPTH = 64
_STRICT_UNLIMITED_OPTIONS = """map(
    'maxStringLen', '2147483647', 'maxNumLen', '2147483647', 'maxNestingDepth', '2147483647',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""

# Empties the arrays and objects in `text` that exceed the maximum nesting depth. The text is split
# after each bracket outside a string. A segment's depth is derived from its overall index and its
# index among the opening or closing segments.
_TRUNCATE_NESTING_SQL = rf"""transform(
    array(transform(
        regexp_extract_all(text, r'(?s)(?:[^\[\]{{}}"]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{{}}]', 0),
        (piece, place) -> named_struct(
            'place', place, 'piece', piece, 'opens', right(piece, 1) IN ('[', '{{')))),
    pieces -> array_join(sort_array(concat(
        filter(filter(pieces, p -> p.opens), (p, nth) -> 2 * nth - p.place <= {_MAX_NESTING_DEPTH}),
        transform(filter(pieces, p -> NOT p.opens), (p, nth) -> named_struct(
            'place', p.place,
            'piece', CASE
                WHEN p.place - 2 * nth <= {_MAX_NESTING_DEPTH} THEN p.piece
                WHEN p.place - 2 * nth = {_MAX_NESTING_DEPTH} + 1 THEN right(p.piece, 1) END,
            'opens', false)))).piece, ''))[0]"""


def sealed_text(
    raw_json: Column, text_fields: Sequence[str], amount_fields: Sequence[str]
) -> Column:
    """Wrap the JSON text and a sentinel in a two-element array, `sealed`; null for non-objects.

    Trailing content is detectable because the sentinel is then no longer the second element.
    Numbers in `text_fields` are quoted. Numbers in `amount_fields` that a variant would round are
    also quoted, with the sentinel as a prefix to distinguish them from strings.
    """
    is_object = _starts_with_object(raw_json)
    raw_json = _quote_numbers(raw_json, text_fields, _ANY_NUMBER, "")
    raw_json = _quote_numbers(raw_json, amount_fields, _INEXACT_NUMBER, SENTINEL_KEY)
    suffix = f',{{"{SENTINEL_KEY}":true}}]}}'
    return when(is_object, concat(lit('{"sealed":['), raw_json, lit(suffix)))


def parse_wrapped_json(column: str) -> Column:
    """Parse a column produced by `sealed_text` into a variant, or null if it is malformed.

    If the fallback parse is needed, arrays and objects more than 64 levels deep are read as empty.
    """
    # Parsing with a schema validates the entire input and skips unknown fields without recursion.
    schema = f"struct<sealed: array<struct<{SENTINEL_KEY}: boolean>>>"
    fallback_sql = f"""transform(array({column}), text -> CASE
        WHEN get(from_json(text, '{schema}', {_STRICT_UNLIMITED_OPTIONS}).sealed, 1).{SENTINEL_KEY}
        THEN from_json({_TRUNCATE_NESTING_SQL}, 'variant', {_STRICT_UNLIMITED_OPTIONS}) END)[0]"""
    is_long = octet_length(column) > _SAFE_PARSE_BYTES
    return coalesce(try_parse_json(column), when(is_long, expr(fallback_sql)))


def parse_raw_json(raw_json: Column) -> Column:
    """Parse the object and a sentinel as a variant array without quoting numbers; null on failure.

    The sentinel's value is an empty array, which unlike a scalar can be read without a cast.
    """
    wrapped = concat(lit("["), raw_json, lit(f',{{"{SENTINEL_KEY}":[]}}]'))
    return try_parse_json(when(_starts_with_object(raw_json), wrapped))


def _starts_with_object(raw_json: Column) -> Column:
    return raw_json.startswith("{") | raw_json.rlike(r"\A\s*\{")


def _quote_numbers(
    raw_json: Column, fields: Sequence[str], number_pattern: str, prefix: str
) -> Column:
    if not fields:
        return raw_json
    # Match the quote and first character before any group, so most positions fail in one comparison.
    first_chars = re.escape("".join(name[0] for name in fields))
    name_pattern = "|".join(map(_build_member_name_pattern, fields))
    pattern = rf'"(?=[{first_chars}\\])((?:{name_pattern})"\s*+:\s*+)({number_pattern})(?=\s*+[,}}])'
    return regexp_replace(raw_json, pattern, f'"$1"{prefix}$2"')


def _build_member_name_pattern(name: str) -> str:
    """Build a regex for a field name in which any character may be written as a Unicode escape."""
    char_patterns = (rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
    return "".join(char_patterns)

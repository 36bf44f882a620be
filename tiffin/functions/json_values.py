"""Extract typed values from untrusted JSON text.

Each document is parsed once into a variant, and fields are then extracted by path. A field of the
wrong type nulls only its own column, whereas `from_json` would discard the enclosing array.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    struct,
    substring,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from tiffin.functions import times
from tiffin.functions.json_parsing import (
    SENTINEL_KEY,
    parse_wrapped_json,
    parse_raw_json,
    sealed_text,
)
from tiffin.functions.money import AMOUNT_TYPE

_PLAIN_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"

# Matches an object, array or number cast to string. A false positive only costs a second parse.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[{\[]|-?(?:\d[\d.E+-]*+|Infinity)\z)"

# Maps a JSON value's first character to its type; anything else is a string or a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Like `withColumn`, but the expression is evaluated once however many filters use it.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    but a generator acts as a barrier. The generator's input is projected first because only a
    projection adds a column's width to the size estimate: dropping a wide column that was never
    counted would make large results look small enough to broadcast.
    """
    return rows.withColumn(name, array(expression)).withColumn(
        name, explode_outer(name)
    )


@dataclass(frozen=True)
class Json:
    """A lazy path into a variant. Indexing only extends the path; nothing is copied until read."""

    variant: Column | str
    path: str = "$"

    def __getitem__(self, field: str) -> "Json":
        return Json(self.variant, f"{self.path}.{field}")

    def text(self) -> Column:
        """Return a decoded string, a number's digits, or other JSON text; null if missing or null."""
        return self._as("string")

    def amount(self) -> Column:
        """Cast a JSON number or quoted plain decimal to an amount; null if invalid or too large."""
        plain_decimal = regexp_extract(self.text(), _PLAIN_DECIMAL, 0).try_cast(
            AMOUNT_TYPE
        )
        # Exponents are accepted only in JSON numbers, not in strings.
        is_number = ~self.is_string() | self.text().startswith(SENTINEL_KEY)
        number_text = replace(self.text(), lit(SENTINEL_KEY))
        return coalesce(
            plain_decimal, when(is_number, number_text.try_cast(AMOUNT_TYPE))
        )

    def is_string(self) -> Column:
        """Check whether the value is a JSON string, the only type that can be cast to binary."""
        return self._as("binary").isNotNull()

    def object_id(self) -> Column:
        """Extract the id from an Extended JSON `{"$oid": ...}`."""
        return self["$oid"].text()

    def moment(self) -> Column:
        """Extract the timestamp from an Extended JSON `{"$date": ...}`, dropping its time zone."""
        return times.parse_iso(self["$date"].text())

    def elements(self) -> Column:
        """Return an array's elements as variants; null for other types."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return an object's fields as a map from name to variant; null for other types."""
        return self._as("map<string, variant>")

    def _as(self, data_type: str) -> Column:
        return try_variant_get(self.variant, self.path, data_type)


# The root of the object parsed by `with_parsed_document`.
DOCUMENT = Json("_parsed", "$.sealed[0]")


def with_parsed_document(
    rows: DataFrame,
    text_column: str,
    text_fields: Sequence[str] = (),
    amount_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse a JSON column for access through `DOCUMENT`, and add a `readable` flag.

    A document is readable if it is a single well-formed object; otherwise all its fields are null.
    Numbers keep their original formatting in `text_fields`, at any depth, and their full precision
    in `amount_fields`.
    """
    rows = rows.withColumn(
        "_sealed", sealed_text(col(text_column), text_fields, amount_fields)
    )
    is_valid = Json("_sealed", "$.sealed[1]")[SENTINEL_KEY].text().isNotNull()
    parsed = with_column_evaluated_once(rows, "_sealed", parse_wrapped_json("_sealed"))
    return parsed.withColumns(
        {"readable": is_valid, "_parsed": when(is_valid, col("_sealed"))}
    ).drop("_sealed")


def with_text_members(
    rows: DataFrame,
    text_column: str,
    extract_fields: Callable[[Json], list[Column]],
    text_fields: Sequence[str],
) -> DataFrame:
    """Add `readable` and the string, id or timestamp columns returned by `extract_fields`.

    The values match those from `with_parsed_document`. Scanning for numbers to quote costs as much
    as parsing and is unnecessary for strings, so each document is first parsed as is. It falls back
    to `with_parsed_document` only if that fails or an extracted field might not be a string.
    """
    raw_json = col(text_column)
    is_valid = Json("_plain", "$[1]")[SENTINEL_KEY].elements().isNotNull()
    first_pass = rows.withColumn("_plain", parse_raw_json(raw_json)).select(
        *rows.columns,
        is_valid.alias("readable"),
        *extract_fields(Json("_plain", "$[0]")),
    )
    added_dtypes = dict(first_pass.dtypes[len(rows.columns) :])
    is_resolved = col("readable")
    for name, data_type in added_dtypes.items():
        if data_type == "string":
            is_resolved &= col(name).isNull() | ~col(name).rlike(
                _MAYBE_NON_STRING_PATTERN
            )
    resolved = first_pass.select(
        *rows.columns, when(is_resolved, struct(*added_dtypes)).alias("_settled")
    )
    fallback_input = resolved.withColumn(
        "_rest", when(col("_settled").isNull(), raw_json)
    )
    result_struct = coalesce("_settled", struct("readable", *extract_fields(DOCUMENT)))
    parsed = with_parsed_document(fallback_input, "_rest", text_fields).withColumn(
        "_found", result_struct
    )
    return parsed.select(*rows.columns, "_found.*")


def kind(variant: Column) -> Column:
    """Return the JSON type: `object`, `array`, `string`, `number`, `boolean` or `null`."""
    first_character = substring(to_json(variant), 1, 1)
    type_map = map_from_arrays(
        lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    non_string_type = coalesce(try_element_at(type_map, first_character), lit("number"))
    return when(Json(variant).is_string(), "string").otherwise(non_string_type)

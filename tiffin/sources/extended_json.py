"""Turning typed documents, as a connector hands them over, into change-feed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tiffin.functions import times


def to_feed(documents: DataFrame, id_field: str = "id") -> DataFrame:
    """Documents of any schema as `object_id`, `object_value` and `update_ts`.

    The value is extended JSON. At every depth, `id_field` becomes `_id: {"$oid": ...}`, any other
    `id` is a link and becomes `{"$oid": ...}`, and a time becomes `{"$date": ...}`. Nulls are
    written out, and a number that JSON can't hold is written as null.
    """
    whole = _encode_fields(documents.schema, id_field, documents)
    update_ts = _to_timestamp_ntz(
        col("update_ts"), documents.schema["update_ts"].dataType
    )
    return documents.select(
        col(id_field).cast("string").alias("object_id"),
        to_json(whole, {"ignoreNullFields": "false"}).alias("object_value"),
        update_ts.alias("update_ts"),
    )


def _encode_fields(
    schema: StructType, id_field: str, parent: Column | DataFrame
) -> Column:
    members = []
    for field in schema:
        value = parent[field.name]
        if field.name == id_field:
            members.append(
                _wrap_with_type_tag("$oid", value.cast("string")).alias("_id")
            )
        elif field.name == "id":
            members.append(
                _wrap_with_type_tag("$oid", value.cast("string")).alias("id")
            )
        else:
            members.append(_encode(value, field.dataType, id_field).alias(field.name))
    return struct(*members)


def _encode(value: Column, data_type: DataType, id_field: str) -> Column:
    match data_type:
        case StructType():
            return when(value.isNotNull(), _encode_fields(data_type, id_field, value))
        case ArrayType():
            return transform(
                value, lambda item: _encode(item, data_type.elementType, id_field)
            )
        case TimestampNTZType() | TimestampType():
            return _wrap_with_type_tag(
                "$date", _format_iso_millis(_to_timestamp_ntz(value, data_type))
            )
        case DoubleType() | FloatType():
            return when(F.abs(value) < float("inf"), value)
        case _:
            return value


def _wrap_with_type_tag(tag: str, text: Column) -> Column:
    return when(text.isNotNull(), struct(text.alias(tag)))


def _to_timestamp_ntz(time: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, TimestampType):
        return time
    return times.literal(times.EPOCH) + lit(times.MICROSECOND) * unix_micros(time)


def _format_iso_millis(time: Column) -> Column:
    millis = translate(substring(times.format_timestamp(time), 1, 23), " ", "T")
    return concat(replace(millis, lit(".000")), lit("Z"))

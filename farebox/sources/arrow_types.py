"""Spark SQL type names for Arrow types found in Parquet footers."""

from __future__ import annotations


def spark_type_name(arrow_type) -> str:
    import pyarrow as pa
    import pyarrow.types as pat

    if pat.is_int64(arrow_type):
        return "bigint"
    if pat.is_int32(arrow_type):
        return "int"
    if pat.is_int16(arrow_type):
        return "smallint"
    if pat.is_int8(arrow_type):
        return "tinyint"
    if pat.is_float64(arrow_type):
        return "double"
    if pat.is_float32(arrow_type):
        return "float"
    if pat.is_boolean(arrow_type):
        return "boolean"
    if pat.is_string(arrow_type) or pat.is_large_string(arrow_type):
        return "string"
    if pat.is_binary(arrow_type) or pat.is_large_binary(arrow_type):
        return "binary"
    if pat.is_date32(arrow_type):
        return "date"
    if pat.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz is not None else "timestamp_ntz"
    if pat.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if isinstance(arrow_type, pa.DataType):
        return str(arrow_type)
    return repr(arrow_type)

"""Lenient casts for raw files: values that cannot be cast become null and the row is kept."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripmart.schemas import quoted, type_kind

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"


def lenient_cast(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column, returning null instead of failing or altering a numeric value.

    NaN becomes null, integer types accept only values they can represent exactly, and
    ``timestamp_ntz`` values are truncated to whole seconds.
    """
    value = quoted(column)
    if target_type == "timestamp_ntz":
        return expr(_truncate_to_seconds_sql(value, source_type))
    if type_kind(target_type) == "integer":
        return expr(
            f"try_cast({_integer_or_null_sql(value, source_type)} AS {target_type})"
        )
    if target_type == "double":
        return expr(f"nanvl(try_cast({value} AS double), NULL)")
    return expr(f"try_cast({value} AS {target_type})")


def _integer_or_null_sql(value: str, source_type: str) -> str:
    source_kind = type_kind(source_type)
    if source_kind == "integer":
        return value
    if source_kind == "floating":
        return f"if(rint({value}) = {value} AND {value} < pow(2, 63), {value}, NULL)"
    decimal_value = f"try_cast(string({value}) AS decimal(38, 18))"
    return f"if(floor({decimal_value}) = {decimal_value}, {decimal_value}, NULL)"


def _truncate_to_seconds_sql(value: str, source_type: str) -> str:
    if source_type == "date":
        return f"cast({value} AS timestamp_ntz)"
    if source_type == "timestamp_ntz":
        seconds = f"hour({value}) * 3600 + minute({value}) * 60 + second({value})"
        return (
            f"cast(date({value}) AS timestamp_ntz) + cast({seconds} AS INTERVAL SECOND)"
        )
    if source_type == "timestamp":
        return f"TIMESTAMP_NTZ '1970-01-01' + cast(unix_seconds({value}) AS INTERVAL SECOND)"
    string_value = f"string({value})"
    parsed = f"try_cast(substring_index({string_value}, '.', 1) AS timestamp_ntz)"
    return f"if({string_value} RLIKE r'{_TIMESTAMP_PATTERN}', {parsed}, NULL)"

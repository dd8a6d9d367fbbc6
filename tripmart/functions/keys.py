"""Hash key expressions. All preserve null positions, so (1, null) and (null, 1) differ."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripmart.schemas import Columns, quoted, type_kind


def surrogate_key(columns: Columns) -> Column:
    """Build an engine-independent key: the MD5 of the values as strings, joined by ``-``.

    Nulls become empty strings, timestamps use ``yyyy-MM-dd HH:mm:ss`` and doubles have six
    decimal places.
    """
    string_exprs = (
        f"coalesce({_to_string_sql(quoted(name), sql_type)}, '')"
        for name, sql_type in columns.items()
    )
    return expr(f"md5(concat_ws('-', {', '.join(string_exprs)}))")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the exact values as 32 hexadecimal digits.

    Unlike `surrogate_key`, it distinguishes values that differ only in their last bit. It also
    avoids formatting the values as strings, so it is cheap enough for every row of a fact table.
    """
    hex_hashes = (f"lpad(hex({_hash(columns, seed)}), 16, '0')" for seed in (1, 2))
    return expr(" || ".join(hex_hashes))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the exact values."""
    return expr(_hash(columns, seed=0))


def _hash(columns: Sequence[str], seed: int) -> str:
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    values = [quoted(name) for name in columns]
    return f"xxhash64({seed}, {', '.join(f'{value}, isnull({value})' for value in values)})"


def _to_string_sql(value: str, sql_type: str) -> str:
    if sql_type == "timestamp_ntz":
        return f"substring_index(string({value}), '.', 1)"
    if type_kind(sql_type) == "floating":
        fixed_point = f"string(try_cast({value} AS decimal(38, 6)))"
        return (
            f"if(abs({value}) >= 1e31, format_string('%.6f', {value}), {fixed_point})"
        )
    return f"string({value})"

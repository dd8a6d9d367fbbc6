"""Exact decimal arithmetic on amounts stored as doubles.

Calculations use decimals rather than floating point and are exact to eight places. An amount or sum
of 10^20 or more is out of range, and any result derived from it is NaN regardless of row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

_AMOUNT_TYPE = "decimal(28, 8)"
# Sentinel for an out-of-range partial sum, so the overflow propagates to any sum that includes it.
_OUT_OF_RANGE = f"{10**20}BD"
_NAN = "double('NaN')"


def finite_or_null_sql(column: str) -> str:
    """Return the SQL expression for `finite_or_null`."""
    return f"if(abs({column}) < double('Infinity'), {column}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(finite_or_null_sql(column))


def exact_sum(column: str) -> Column:
    """Sum amounts as a decimal, for further arithmetic with this module's functions."""
    amount = _to_decimal_sql(column)
    return expr(
        f"if(count({amount}) = count({column}), sum({amount}), {_OUT_OF_RANGE})"
    )


def as_double(amount: Column | str) -> Column:
    """Convert a decimal amount to the nearest double for output, or NaN if out of range."""
    value = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(value) >= expr(_OUT_OF_RANGE), expr(_NAN)).otherwise(value)


def decimal_sum(column: str) -> Column:
    """Sum amounts as decimals and return a double, so 0.1 + 0.2 gives 0.3."""
    return as_double(exact_sum(column))


def to_cents(column: str) -> Column:
    """Convert to whole cents, rounding half away from zero (1.005 -> 101). Null if out of range."""
    # Most amounts are already whole cents, and checking that is far cheaper than a decimal cast.
    cents = f"rint({column} * 100)"
    rounded = f"try_cast({column} AS decimal(22, 2)) * 100"
    is_whole_cents = f"abs({cents}) < 1e15 AND {cents} / 100 = {column}"
    return expr(
        f"CAST(if({is_whole_cents}, bigint({cents}), {rounded}) AS decimal(22, 0))"
    )


def decimal_difference(left: str, right: str) -> Column:
    """Compute ``left - right`` without floating-point error, so 0.3 - 0.1 gives 0.2."""
    return _nan_if_out_of_range(
        f"{_to_decimal_sql(left)} - {_to_decimal_sql(right)}", left, right
    )


def rounded_ratio(numerator: str, denominator: str, factor: int = 1) -> Column:
    """Compute ``numerator / denominator * factor`` to two places, rounding half away from zero.

    Returns null if the denominator is zero. The remainder is subtracted first to make the division
    exact, because rounding a quotient that Spark has already rounded can give the wrong result.
    """
    num = _to_decimal_sql(numerator)
    denom = _to_decimal_sql(denominator)
    dividend = f"(abs({num}) * {200 * factor} + abs({denom}))"
    divisor = f"(abs({denom}) * 2)"
    exact_multiple = f"{dividend} - try_mod({dividend}, {divisor})"
    ratio = f"double(try_divide({exact_multiple}, {divisor} * 100)) * sign({num}) * sign({denom}) + 0"
    return _nan_if_out_of_range(ratio, numerator, denominator)


def _to_decimal_sql(column: str) -> str:
    return f"try_cast({column} AS {_AMOUNT_TYPE})"


def _nan_if_out_of_range(result_sql: str, *columns: str) -> Column:
    is_out_of_range = " OR ".join(
        f"({name} IS NOT NULL AND {_to_decimal_sql(name)} IS NULL)" for name in columns
    )
    return expr(f"if({is_out_of_range}, {_NAN}, double({result_sql}))")

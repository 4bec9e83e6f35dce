"""Numeric expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

DECIMAL_NUMBER = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def int_div(value: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return int_div(value - F.pmod(value, F.lit(divisor)), divisor)


def is_in_integers(column: str, values: Iterable[int]) -> Column:
    """Build an integer ``isin`` predicate as one SQL expression, regardless of list size."""
    in_list = ", ".join(str(int(value)) for value in sorted(values))
    return F.expr(f"`{column}` IN ({in_list})") if in_list else F.lit(False)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Return whether ``value`` is finite and greater than zero."""
    return (value > 0) & is_finite(value)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether the latitude and longitude, in degrees, are within range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def abs_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference, in the precision of the operands."""
    return F.abs(left - right)


def sum_or_zero(value: Column) -> Column:
    """Sum a group's non-null values, defaulting to zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or does not fit the type.

    A plain cast is too lenient for floats (it accepts 'NaN' and '1f', and overflows 1e50 to
    infinity) and too strict for integers (it rejects '1.6E12').
    """
    is_number = text.rlike(DECIMAL_NUMBER)
    if not isinstance(data_type, IntegralType):
        value = text.try_cast(data_type)
        return F.when(is_number & is_finite(value), value)
    via_decimal = text.try_cast("decimal(38, 18)").try_cast(data_type)
    return F.coalesce(
        text.try_cast(data_type), F.when(is_number & _is_integral(text), via_decimal)
    )


def _is_integral(text: Column) -> Column:
    """Return whether a numeric string is an exact integer. A cast would round off tiny fractions."""
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    n_integer_digits = F.length(F.substring_index(mantissa, ".", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("double"), F.lit(0.0)
    )
    return (digits == "") | (F.length(digits) <= n_integer_digits + exponent)

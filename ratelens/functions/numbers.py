"""Numeric parsing and validation expressions that work with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DIGITS = 12
_PLAIN_DIGITS = rf"\A[0-9]{{1,{_MAX_DIGITS}}}\z"
# Spark's cast also accepts "1d", "NaN" and hexadecimal forms, so the syntax is checked first.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def _parse_double_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, r'{_NUMBER_PATTERN}', 1) AS double)"


def number(text: str) -> Column:
    """Parse a decimal string as a double; null if it is invalid or its magnitude is 1e12 or more."""
    parsed_sql = _parse_double_sql(text)
    return F.expr(f"if(abs({parsed_sql}) < 1e{_MAX_DIGITS}, {parsed_sql}, NULL)")


def whole_number(text: str) -> Column:
    """Parse like `number` and truncate toward zero.

    Digit-only strings, by far the most common case, are cast directly. For the rest, casting
    through a 12-digit decimal enforces the magnitude limit without parsing the text twice.
    """
    return F.expr(f"""
        if({text} RLIKE r'{_PLAIN_DIGITS}', bigint({text}),
           bigint(try_cast(try_cast({_parse_double_sql(text)} AS bigint) AS decimal({_MAX_DIGITS}))))
    """)


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({value}) < double('Infinity'), {value}, NULL)")


def null_above(value: str, cap: float) -> Column:
    """Replace non-finite values and values above `cap` with null instead of clipping them."""
    return F.when(F.expr(value) <= cap, finite_or_null(value))

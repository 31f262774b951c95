"""Lenient number parsing, money and rounding.

Dirty text never fails a job: a value that does not read as the wanted number becomes NULL.
The patterns make the accepted forms explicit instead of relying on cast quirks (a JVM cast
would also accept ``1d`` or ``0x1p3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyframe.functions.text import col_of, trim_outer

# A plain or scientific decimal literal, optionally signed: 4, 4.0, .5, -3.5e2
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal literal without exponent, optionally signed: 4, 4.5, 3.0, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MONEY = DecimalType(18, 2)
_INF = float("inf")


def finite_number(c: str | Column) -> Column:
    """Trimmed text read as a finite double, else NULL (NaN and infinities are not finite)."""
    t = trim_outer(c)
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(_INF)), v)


def decimal_number(c: str | Column) -> Column:
    """Trimmed text read as a plain decimal number (no exponent), else NULL."""
    t = trim_outer(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_number(c: str | Column, type_name: str = "bigint") -> Column:
    """Trimmed text read as an integer of ``type_name``, else NULL (also on overflow)."""
    t = trim_outer(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def money(c: str | Column) -> Column:
    """An amount at its two-decimal value, as an exact decimal (half-up from the double)."""
    return col_of(c).try_cast(MONEY)


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Half-up rounding of a double at its shortest decimal form: 3.125 -> 3.13, 1.005 -> 1.01."""
    return F.round(col_of(c), digits)


def mean_of(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as a double, NULL when the count is zero."""
    return F.try_divide(col_of(total).cast("double"), col_of(count))

"""Report-line formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.numbers import round_half_up
from tallyframe.functions.text import col_of


def fixed2(c: str | Column, missing: str | None = None) -> Column:
    """A number with exactly two decimals, rounded half-up; ``missing`` (if given) for NULL."""
    c = col_of(c)
    # format_string renders NULL as the text "null" cut to the precision, so test for NULL first.
    return F.when(c.isNotNull(), F.format_string("%.2f", round_half_up(c, 2))).otherwise(F.lit(missing))

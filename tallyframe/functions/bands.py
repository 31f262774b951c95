"""Bucketing a number into labelled bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import col_of

# Right-closed age bands: up to 18, up to 35, up to 50, above 50.
AGE_EDGES = (18, 35, 50)
AGE_LABELS_CLOSED_RIGHT = ("0-18", "18-35", "35-50", "50+")
# Left-closed age bands: below 18, 18 to 34, 35 to 49, 50 and over; missing ages are Unknown.
AGE_LABELS_CLOSED_LEFT = ("<18", "18-34", "35-49", "50+")
UNKNOWN_AGE = "Unknown"


def bucketize(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "right",
    default: str | None = None,
) -> Column:
    """Label of the band holding the value; ``len(labels) == len(edges) + 1``.

    ``closed="right"`` puts a value equal to an edge in the lower band, ``"left"`` in the upper.
    NULL values get ``default``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    if closed not in ("right", "left"):
        raise ValueError("closed must be 'right' or 'left'")
    c = col_of(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = c <= edge if closed == "right" else c < edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(c.isNotNull(), labels[-1])
    return expr.otherwise(F.lit(default)) if default is not None else expr


def age_band_closed_right(age: str | Column) -> Column:
    return bucketize(age, AGE_EDGES, AGE_LABELS_CLOSED_RIGHT, "right")


def age_band_closed_left(age: str | Column) -> Column:
    return bucketize(age, AGE_EDGES, AGE_LABELS_CLOSED_LEFT, "left", UNKNOWN_AGE)

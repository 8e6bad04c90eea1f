"""Numeric casts and count arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column) -> Column:
    """Round to a whole number with halves away from zero (2.5 -> 3, -2.5 -> -3).

    A plain cast to long would truncate, putting 3599.5 seconds into the wrong hour.
    """
    return F.round(c, 0)


def cast_numeric(c: Column, to: str) -> Column:
    """Cast to ``long`` (rounding halves away from zero first) or ``double``.

    Session ANSI mode makes text that is not a number, such as 'None', an error instead of NULL.
    """
    if to == "long":
        return round_half_away(c).cast("long")
    if to == "double":
        return c.cast("double")
    raise ValueError(f"unsupported numeric type {to!r}")


def add_counts(a: Column, b: Column) -> Column:
    """Sum of two counts with NULL treated as zero; never NULL."""
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

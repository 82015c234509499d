"""Numeric helpers for traffic metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("users", "sessions", "pageviews")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through. For floating-point columns."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def truncate_metric(c: str | Column) -> Column:
    """64-bit whole number, truncated toward zero (2.9 -> 2, -2.9 -> -2); NaN and NULL give NULL."""
    return nan_to_null(c).cast("long")


def require_whole(c: str | Column, name: str) -> Column:
    """Like :func:`truncate_metric`, but a NULL or NaN value fails the query."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.raise_error(F.lit(f"missing value in metric {name}"))).otherwise(
        c.cast("long")
    )


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips NULL and gives 0, never NULL, for an all-NULL group."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives NULL, not an error or an infinity, on a zero divisor or NULL operand."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def damped_ratio(value: str | Column, base: str | Column) -> Column:
    """``(value - base) / (base + 1)``, NULL when ``base + 1`` is zero."""
    v, b = _col(value), _col(base)
    return safe_div(v - b, b + 1)

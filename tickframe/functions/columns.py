"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons and counts treat it as missing."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(col(a), col(b))


def clean_currency(c: str | Column = "currency") -> Column:
    """Quote currency trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col(c)))

"""Numeric column expressions.

Spark's defaults differ from the profile's rules in a few places: ``count``
includes NaN, ``avg`` and ``max`` return NaN when one is present, ``corr``
raises on a zero variance under ANSI mode, and ``round`` rounds halves up.
These helpers give the profile's semantics with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

INF = float("inf")


def is_fractional(dt: DataType) -> bool:
    return isinstance(dt, (DoubleType, FloatType))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """Only finite values survive; NaN and +/-infinity become null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def null_if_not_finite(c: Column) -> Column:
    """A statistic that came out NaN or infinite is reported as null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def pearson(a: Column, b: Column) -> Column:
    """Pearson's r over rows where both ``a`` and ``b`` are non-null.

    Undefined results (fewer than two rows, zero variance, overflow) are 0,
    and rounding noise is clamped into [-1, 1]. ``regr_*`` skip a row when
    either side is null, which gives the pairwise-complete behaviour.
    """
    r = F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b)))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.nanvl(F.coalesce(r, F.lit(0.0)), F.lit(0.0))))


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """The same coefficient from already aggregated co-moments."""
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.nanvl(F.coalesce(r, F.lit(0.0)), F.lit(0.0))))


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation ``lo + frac * (hi - lo)``; exactly ``lo`` when frac is 0.

    Returning ``lo`` for a whole position keeps an infinite value from turning
    into NaN through ``0 * inf``.
    """
    return F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo))

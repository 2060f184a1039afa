"""Numeric and array expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = -9999


def tenths_c_to_f(col: Column | str) -> Column:
    """Tenths of a degree Celsius to Fahrenheit: ``x * 0.1 * 1.8 + 32``, in that order, in doubles."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def ceil_bucket(col: Column | str, width: float) -> Column:
    """Ceiling of ``x / width`` as an integer, with no upper cap."""
    c = F.col(col) if isinstance(col, str) else col
    return F.ceil(c / F.lit(float(width))).cast("int")


def safe_ratio(num: Column, den: Column, when_zero: Column | float | None = 0.0) -> Column:
    """``num / den``, or ``when_zero`` where the denominator is 0 or NULL."""
    fallback = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    return F.when(den.isNotNull() & (den != 0), num / den).otherwise(fallback)


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length double arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def normal_density(x: Column, mean: Column, sd: Column) -> Column:
    """Normal density at x; NULL when the deviation is 0."""
    z = (x - mean) * (x - mean) / (F.lit(2.0) * sd * sd)
    dens = F.exp(-z) / (sd * F.lit(math.sqrt(2.0 * math.pi)))
    return F.when(sd > 0, dens)


def rescale(arr: Column | str, divisor: float = 255.0) -> Column:
    """Every element of an array divided by ``divisor`` (flatten nested arrays first with ``F.flatten``)."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(c, lambda v: v.cast("double") / F.lit(float(divisor)))


def to_indicator(label: Column | str, n: int) -> Column:
    """Class id 0..n-1 as a 0/1 array of length n."""
    c = F.col(label) if isinstance(label, str) else label
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.when(i == c.cast("int"), 1.0).otherwise(0.0))


def to_label(arr: Column | str) -> Column:
    """Position (from 0) of the largest element: the inverse of ``to_indicator``."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")

"""Small column expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_point_length(column: str | Column) -> Column:
    """Length of a string in Unicode code points (an emoji counts one)."""
    return F.length(column)


def usable_stars(column: str = "stars") -> Column:
    """The rating when it is a real 1-5 star value, else NULL (ignored by aggregates)."""
    c = F.col(column)
    return F.when((c >= 1.0) & (c <= 5.0), c)


def as_fraction(value: float | Fraction, max_denominator: int = 1_000_000) -> Fraction:
    """A threshold as an exact fraction, so boundary tests need no float rounding."""
    return Fraction(value).limit_denominator(max_denominator)


def meets_fraction(numerator: Column, denominator: Column, threshold: float) -> Column:
    """``numerator / denominator >= threshold`` tested exactly in integers."""
    frac = as_fraction(threshold)
    return numerator * F.lit(frac.denominator) >= denominator * F.lit(frac.numerator)

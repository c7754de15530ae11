"""Exact sums of two-decimal amounts.

Amounts are stored as doubles with two decimals. Summing them as whole cents in
64-bit integers is exact, independent of summation order (so every partial
aggregate and retry gives the same total), and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100).cast("long")


def from_cents(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / 100.0


def exact_sum(col) -> Column:
    """Sum of a two-decimal amount column, as a double."""
    return from_cents(F.sum(cents(col)))

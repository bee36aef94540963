"""Exact money arithmetic.

Prices are doubles written with two decimals.  Adding doubles makes the last digits
depend on row order, so sums are taken over whole cents in a ``bigint`` (exact and
associative, hence identical under any partitioning) and turned back into a double
once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column | str) -> Column:
    """A price as whole cents (NULL stays NULL)."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(p * 100).cast("long")


def money_from_cents(total_cents: Column) -> Column:
    return total_cents / F.lit(100.0)


def exact_sum(price: Column | str) -> Column:
    """Sum of prices at two decimals, skipping NULLs; NULL when the group has none."""
    return money_from_cents(F.sum(cents(price)))


def exact_avg(price: Column | str) -> Column:
    """The exact sum divided by the number of non-NULL prices."""
    return exact_sum(price) / F.count(price)

"""Order-independent money sums.

A double sum depends on the order rows meet in, which varies with
partitioning.  Money is summed as decimals with eight places, which is exact
up to about 10^30 dollars, then turned back into a double, so every run and
every partitioning gives the same figure.

A single amount of 10^20 dollars or more does not fit and stops the job with an
error, so that no sum is silently short of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1e20


def exact_money(col: Column | str) -> Column:
    """A money column as decimals; amounts that are not numbers give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < LARGEST, c.try_cast("decimal(28,8)")).when(
        F.abs(c) < float("inf"), F.raise_error(F.concat(F.lit("amount too large to sum: "), c.cast("string"))).cast("decimal(28,8)"))


def money_sum(col: Column | str) -> Column:
    """Sum of a money column; null when every value is null."""
    return F.sum(exact_money(col)).cast("double")

"""Unusual expenses and unusual months.

An expense is unusual when its amount lies more than ``expense_z`` standard
deviations above the mean of its category; a category's month is unusual
when its total spend lies more than ``month_z`` standard deviations from
that category's mean month.  Statistics are per-category aggregates (one
row per category, partial on the map side).  They are read first, so that the
planner knows their size and can send them to the expenses instead of
shuffling the expenses onto a few categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_sum
from ledgerflow.functions.rounding import round_half_even
from ledgerflow.operators.kpis import key_date, key_month, key_year

EXPENSE_Z = 3.0
MONTH_Z = 2.0


# More categories than this stay a distributed table.
KNOWN_ROWS = 100_000


def _of_known_size(small: DataFrame) -> DataFrame:
    """The rows of a table as a local one, whose size the planner can see; a large table stays as it is."""
    rows = small.limit(KNOWN_ROWS + 1).toArrow()
    return small if rows.num_rows > KNOWN_ROWS else small.sparkSession.createDataFrame(rows)


def expense_anomalies(fact_expenses: DataFrame, expense_z: float = EXPENSE_Z,
                      month_z: float = MONTH_Z) -> DataFrame:
    """``(kind, category, period, expense_key, amount_usd, expected_usd, z_score)``.

    ``kind`` is ``expense`` for a single unusual expense (period is its
    month) or ``month`` for an unusual category month (no expense key).
    Expenses without a category or date are not assessed.
    """
    rows = fact_expenses.filter(F.col("category").isNotNull() & F.col("date_key").isNotNull())
    stats = rows.groupBy("category").agg(
        F.avg("amount_usd").alias("_mean"), F.stddev_samp("amount_usd").alias("_std"))
    stats = _of_known_size(stats)
    z = F.try_divide(F.col("amount_usd") - F.col("_mean"), F.col("_std"))
    expenses = (
        rows.join(stats, "category").withColumn("_z", z).filter(F.col("_z") > expense_z)
        .select(
            F.lit("expense").alias("kind"), "category",
            F.trunc(key_date("date_key"), "MM").alias("period"), "expense_key",
            F.col("amount_usd"), round_half_even(F.col("_mean"), 2).alias("expected_usd"),
            round_half_even(F.col("_z"), 2).alias("z_score"),
        )
    )
    months = rows.groupBy(
        "category", key_year("date_key").alias("_y"), key_month("date_key").alias("_m")
    ).agg(money_sum("amount_usd").alias("amount_usd"))
    month_stats = months.groupBy("category").agg(
        F.avg("amount_usd").alias("_mean"), F.stddev_samp("amount_usd").alias("_std"))
    month_rows = (
        months.join(month_stats, "category").withColumn("_z", z)
        .filter(F.abs(F.col("_z")) > month_z)
        .select(
            F.lit("month").alias("kind"), "category",
            F.make_date("_y", "_m", F.lit(1)).alias("period"),
            F.lit(None).cast("string").alias("expense_key"),
            "amount_usd", round_half_even(F.col("_mean"), 2).alias("expected_usd"),
            round_half_even(F.col("_z"), 2).alias("z_score"),
        )
    )
    return expenses.unionByName(month_rows)

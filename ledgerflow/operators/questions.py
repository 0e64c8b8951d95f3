"""Business questions answered from the KPI views.

Each takes its period or label as a parameter.  Single-figure answers return
exactly one row even when nothing matches (the figure is then null), except
where a missing month or year means there is nothing to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_sum
from ledgerflow.functions.rounding import round_half_up
from ledgerflow.operators.kpis import key_month, key_year
from ledgerflow.operators.marts import in_calendar


def mrr_for_month(monthly_mrr_df: DataFrame, year: int = 2024, month: int = 8) -> DataFrame:
    """Total recurring revenue of one month, labelled ``yyyy-MM``."""
    return (
        monthly_mrr_df.filter((F.col("year") == year) & (F.col("month") == month))
        .agg(money_sum("mrr_usd").alias("mrr_total_usd"))
        .select(F.lit(f"{year:04d}-{month:02d}").alias("period"), "mrr_total_usd")
    )


def new_customers_in_quarter(quarterly_df: DataFrame, year: int = 2024, quarter: str = "Q1") -> DataFrame:
    """Registrations in one quarter over all countries and channels."""
    return (
        quarterly_df.filter((F.col("year") == year) & (F.col("quarter") == quarter))
        .agg(F.sum("new_customers").cast("long").alias("new_customers"))
        .select(F.lit(quarter).alias("quarter"), "new_customers")
    )


def category_spend_in_period(monthly_expenses_df: DataFrame, year: int = 2024, last_month: int = 6,
                             category: str = "MARKETING") -> DataFrame:
    """One category's spend from January up to ``last_month`` of ``year``."""
    return (
        monthly_expenses_df.filter(
            (F.col("year") == year) & (F.col("month") <= last_month) & (F.col("category") == category))
        .agg(money_sum("expenses_usd").alias("expenses_usd"))
        .select(F.lit(category).alias("category"), "expenses_usd")
    )


def fcf_for_month(monthly_fcf_df: DataFrame, year: int = 2024, month: int = 12) -> DataFrame:
    """Revenue, expenses and free cash flow of one month; no row if absent."""
    return (
        monthly_fcf_df.filter((F.col("year") == year) & (F.col("month") == month))
        .select(F.format_string("%04d-%02d", "year", "month").alias("period"),
                "revenue_usd", "expenses_usd", "fcf_usd")
    )


def top_revenue_country(monthly_revenue_df: DataFrame, year: int = 2024) -> DataFrame:
    """The sale country with the most revenue in a year.

    A null country competes like any other; ties go to the smallest country
    text by code point, null last.  A top-1 over per-country sums: the sort
    runs on at most one row per country.
    """
    per_country = (
        monthly_revenue_df.filter(F.col("year") == year)
        .groupBy("country")
        .agg(money_sum("revenue_usd").alias("revenue_usd"))
    )
    return (
        per_country.orderBy(F.desc_nulls_last("revenue_usd"), F.asc_nulls_last("country"))
        .limit(1)
        .select("country", F.lit(year).cast("int").alias("year"), "revenue_usd")
    )


def average_cac(cac_df: DataFrame, year: int = 2024) -> DataFrame:
    """Plain mean of a year's channel CACs (a mean of ratios), rounded to a
    whole number, halves away from zero.  No row when the year has none."""
    return (
        cac_df.filter(F.col("year") == year)
        .groupBy("year")
        .agg(round_half_up(F.avg("cac_usd"), 0).alias("avg_cac_usd"))
        .select(F.col("year").cast("int").alias("year"), "avg_cac_usd")
    )


def transactions_with_customer(fact_transactions_df: DataFrame, dim_customers_df: DataFrame,
                               extra: tuple[str, ...] = ()) -> DataFrame:
    """Each sale with its customer's country and segment (inner join on the
    natural key).  A customer with two dimension rows gives two rows.

    The join is left to adaptive execution: it broadcasts the dimension when
    its measured size allows, and otherwise splits the partitions of a hot
    customer (such as a reseller account) across tasks.
    """
    sales = fact_transactions_df.filter(F.col("customer_key").isNotNull()).select(
        "transaction_key", "customer_key", "total_usd", *extra)
    customers = dim_customers_df.filter(F.col("customer_key").isNotNull()).select(
        "customer_key", "country", "segment")
    return sales.join(customers, "customer_key", "inner").select(
        "transaction_key", "customer_key", "country", "segment", "total_usd", *extra)


def revenue_by_segment(sales_with_customer: DataFrame) -> DataFrame:
    """Monthly calendar revenue per customer segment; needs ``date_key`` in the input."""
    return (
        sales_with_customer.filter(in_calendar(F.col("date_key")))
        .groupBy(key_year("date_key").alias("year"), key_month("date_key").alias("month"), "segment")
        .agg(F.count(F.lit(1)).alias("transaction_count"), money_sum("total_usd").alias("revenue_usd"))
    )

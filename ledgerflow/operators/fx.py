"""Currency conversion of sales.

Rates are dollars per one local unit, so a local amount is multiplied by
its rate.  Both rate tables are small reference tables (a dozen currencies,
one rate per currency and weekday).  The joins carry no hint: the planner
broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold``, so the sales side is not shuffled,
and falls back to a shuffled join if a rate table ever outgrows it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_key
from ledgerflow.functions.money import exact_money, money_sum
from ledgerflow.operators.kpis import key_month, key_year
from ledgerflow.operators.marts import CALENDAR_END, CALENDAR_START, calendar_keys, in_calendar


def sales_with_currency(stg_transactions_with_currency: DataFrame) -> DataFrame:
    """Staged sales (carrying currency columns) keyed for conversion."""
    return stg_transactions_with_currency.select(
        F.col("transaction_id").alias("transaction_key"),
        F.col("customer_id").alias("customer_key"),
        date_key("date").alias("date_key"),
        "currency_key", "total_local_currency", "country",
    )


def fx_current_rate(sales: DataFrame, currencies: DataFrame) -> DataFrame:
    """Convert at each currency's current rate; unknown or null currencies drop out."""
    rates = currencies.select("currency_key", F.col("code").alias("currency"), "usd_conv_rate")
    return sales.join(rates, "currency_key", "inner").select(
        "transaction_key", "customer_key", "date_key", "total_local_currency", "currency",
        "usd_conv_rate",
        (F.col("total_local_currency") * F.col("usd_conv_rate")).alias("total_usd_equivalent"),
        "country",
    )


def fx_historical_rate(sales: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Convert at the rate published for the sale's own day.

    The day must match exactly (no fallback to an earlier rate), so weekend
    sales and days without a rate drop out; a day with two rate rows gives
    two rows.
    """
    rates = daily_rates.select("currency_key", "date_key", "usd_conv_rate")
    return sales.join(rates, ["currency_key", "date_key"], "inner").select(
        "transaction_key", "date_key", "total_local_currency", "usd_conv_rate",
        (F.col("total_local_currency") * F.col("usd_conv_rate")).alias("total_usd"),
        "currency_key",
    )


def usd_monthly_revenue(converted: DataFrame, currencies: DataFrame) -> DataFrame:
    """Converted revenue per calendar month and currency code.

    Converted amounts carry many decimals, so they are summed as doubles.
    """
    codes = currencies.select("currency_key", F.col("code").alias("currency"))
    return (
        converted.filter(in_calendar(F.col("date_key")))
        .join(codes, "currency_key", "inner")
        .groupBy(key_year("date_key").alias("year"), key_month("date_key").alias("month"), "currency")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_usd").alias("revenue_usd"))
    )


def currency_effect(sales: DataFrame, daily_rates: DataFrame, currencies: DataFrame,
                    start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """How much of each month's dollar revenue per currency comes from rates that moved since ``start``.

    Every sale is converted at the latest rate up to its own day, so weekend
    sales count, and at the opening rate, the latest one before ``start``.  Of
    several rates for a day, that with the highest ``conv_rate_key`` holds.
    Sales without a local total, a known currency or both rates drop out.
    ``rate_index`` above 1 means that rates raised revenue.

    Local totals are summed per currency and day before they meet a rate, so
    the join sees a few thousand rows whatever the number of sales.
    """
    per_day = (
        sales.select("currency_key", "date_key", exact_money("total_local_currency").alias("amount"))
        .where(F.col("amount").isNotNull() & in_calendar(F.col("date_key"), start, end))
        .groupBy("currency_key", "date_key").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").cast("double").alias("local"))
    )
    rates = daily_rates.groupBy("currency_key", F.col("date_key").alias("since")).agg(F.max_by("usd_conv_rate", "conv_rate_key").alias("rate"))
    following = F.lead("since").over(Window.partitionBy("currency_key").orderBy("since"))
    spans = rates.withColumn("until", following)
    opening = (rates.where(F.col("since") < calendar_keys(start, end)[0])
               .groupBy("currency_key").agg(F.max_by("rate", "since").alias("opening_rate")))
    in_span = (F.col("d.currency_key") == F.col("r.currency_key")) & (F.col("date_key") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("date_key") < F.col("until")))
    converted = (
        per_day.alias("d").join(spans.alias("r"), in_span).select("d.*", "rate")
        .join(opening, "currency_key").join(currencies.select("currency_key", F.col("code").alias("currency")), "currency_key")
    )
    return (
        converted.groupBy(key_year("date_key").alias("year"), key_month("date_key").alias("month"), "currency")
        .agg(F.sum("sales").alias("sale_count"), money_sum(F.col("local") * F.col("rate")).alias("revenue_usd"),
             money_sum(F.col("local") * F.col("opening_rate")).alias("opening_rate_usd"))
        .withColumn("rate_index", F.try_divide("revenue_usd", "opening_rate_usd"))
    )

"""Star schema: the calendar, two dimensions and four facts.

Keys are natural keys (the staged ids); dates become integer ``yyyyMMdd``
keys.  There are no physical foreign keys; the relationship checks in
``checks`` count the rows that would break them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_key, monday_week_of_year, quarter_label
from ledgerflow.sources.sinks import carried

# The business calendar: the year 2024, both ends included.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2024, 12, 31)


def calendar_keys(start: date = CALENDAR_START, end: date = CALENDAR_END) -> tuple[int, int]:
    return (start.year * 10000 + start.month * 100 + start.day,
            end.year * 10000 + end.month * 100 + end.day)


def in_calendar(key: Column, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """True when an integer date key falls on a calendar day.

    Every valid date key between the two ends names a calendar day, so
    this range test is the same as an inner join to ``dim_date`` on the key
    and needs no join at all.
    """
    lo, hi = calendar_keys(start, end)
    return key.between(lo, hi)


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per calendar day: date_day, date_key, year, quarter ('Q1'..'Q4'),
    month, day, week_of_year (weeks from Monday, week 0 before the first
    Monday) and is_weekend (1 on Saturday and Sunday)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d.alias("date_day"),
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        quarter_label(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        monday_week_of_year(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend"),
    )


def calendar_months(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row (year, month) per month that the calendar touches."""
    month = F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("interval 1 month")))
    return spark.range(1).select(month.alias("first_day")).select(
        F.year("first_day").alias("year"), F.month("first_day").alias("month"))


def dim_customers(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("customer_id").alias("customer_key"),
        "country", "acquisition_channel", "segment",
        date_key("registration_date").alias("registration_date_key"),
        *carried(stg),
    ).distinct()


def dim_employees(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("employee_id").alias("employee_key"),
        "area", "salary_usd", "country",
        date_key("hire_date").alias("hire_date_key"),
        *carried(stg),
    ).distinct()


def fact_expenses(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("expense_id").alias("expense_key"),
        date_key("date").alias("date_key"),
        "provider", "category", "amount_usd", "country",
        *carried(stg),
    )


def fact_payments(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("payment_id").alias("payment_key"),
        F.col("transaction_id").alias("transaction_key"),
        date_key("payment_date").alias("payment_date_key"),
        F.col("method").alias("payment_method"),
        "amount_usd",
        *carried(stg),
    )


def fact_subscriptions(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("subscription_id").alias("subscription_key"),
        F.col("customer_id").alias("customer_key"),
        date_key("start_date").alias("start_date_key"),
        date_key("end_date").alias("end_date_key"),
        "plan", "status", "monthly_price_usd",
        *carried(stg),
    )


def fact_transactions(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("transaction_id").alias("transaction_key"),
        F.col("customer_id").alias("customer_key"),
        date_key("date").alias("date_key"),
        "country", "quantity", "unit_price_usd", "total_usd",
        *carried(stg),
    )

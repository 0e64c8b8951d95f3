"""Staging: typed, label-normalised tables built from the cleaned raw tables.

Ids become their decimal text, labels go through ``normalize_label`` and
amounts stay doubles.  Each staging table keeps only rows with an id (and,
for money tables, a positive amount); customers keep every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.labels import normalize_label
from ledgerflow.sources.sinks import carried


def _id_text(name: str) -> Column:
    return F.col(name).cast("string").alias(name)


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        _id_text("customer_id"),
        normalize_label("country").alias("country"),
        normalize_label("acquisition_channel").alias("acquisition_channel"),
        normalize_label("segment").alias("segment"),
        F.col("registration_date").cast("timestamp_ntz").alias("registration_date"),
        *carried(raw),
    )


def stg_employees(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("employee_id").isNotNull() & (F.col("salary_usd") > 0)).select(
        _id_text("employee_id"),
        normalize_label("area").alias("area"),
        F.col("salary_usd").cast("double").alias("salary_usd"),
        normalize_label("country").alias("country"),
        F.col("hire_date").cast("timestamp_ntz").alias("hire_date"),
        *carried(raw),
    )


def stg_expenses(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("expense_id").isNotNull() & (F.col("amount_usd") > 0)).select(
        _id_text("expense_id"),
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.col("provider").cast("string").alias("provider"),
        normalize_label("category").alias("category"),
        F.col("amount_usd").cast("double").alias("amount_usd"),
        normalize_label("country").alias("country"),
        *carried(raw),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("payment_id").isNotNull() & (F.col("amount_usd") > 0)).select(
        _id_text("payment_id"),
        _id_text("transaction_id"),
        F.col("payment_date").cast("timestamp_ntz").alias("payment_date"),
        normalize_label("method").alias("method"),
        F.col("amount_usd").cast("double").alias("amount_usd"),
        *carried(raw),
    )


def repair_date_range(start: Column, end: Column, open_ended: bool = False) -> tuple[Column, Column]:
    """Order a (start, end) pair.

    Both known: the earlier becomes the start.  End missing: both become
    null, or with ``open_ended`` the start is kept and the end stays open.
    Only the start missing: both become the end.
    """
    both = start.isNotNull() & end.isNotNull()
    swapped = start > end
    new_start = (
        F.when(both, F.when(swapped, end).otherwise(start))
        .when(end.isNull(), start if open_ended else F.lit(None))
        .otherwise(end)
    )
    new_end = (
        F.when(both, F.when(swapped, start).otherwise(end))
        .when(end.isNull(), F.lit(None))
        .otherwise(end)
    )
    return new_start, new_end


def stg_subscriptions(raw: DataFrame, open_ended: bool = False) -> DataFrame:
    s = F.col("start_date").cast("timestamp_ntz")
    e = F.col("end_date").cast("timestamp_ntz")
    start, end = repair_date_range(s, e, open_ended)
    return raw.filter(F.col("subscription_id").isNotNull()).select(
        _id_text("subscription_id"),
        _id_text("customer_id"),
        normalize_label("plan").alias("plan"),
        start.cast("timestamp_ntz").alias("start_date"),
        end.cast("timestamp_ntz").alias("end_date"),
        normalize_label("status").alias("status"),
        F.col("monthly_price_usd").cast("double").alias("monthly_price_usd"),
        *carried(raw),
    )


def stg_transactions(raw: DataFrame, keep_currency: bool = False) -> DataFrame:
    """Sales with an id and a positive total.  ``keep_currency`` also carries
    ``currency_key`` and ``total_local_currency`` for currency conversion."""
    cols = [
        _id_text("transaction_id"),
        _id_text("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("date").cast("timestamp_ntz").alias("date"),
        normalize_label("country").alias("country"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price_usd").cast("double").alias("unit_price_usd"),
        F.col("total_usd").cast("double").alias("total_usd"),
    ]
    if keep_currency:
        cols += [F.col("currency_key"), F.col("total_local_currency")]
    return raw.filter(F.col("transaction_id").isNotNull() & (F.col("total_usd") > 0)).select(*cols, *carried(raw))

"""How recurring revenue and customers move from month to month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import exact_money, money_sum
from ledgerflow.operators.kpis import key_date, key_month, key_year, subscription_months
from ledgerflow.operators.marts import CALENDAR_END, CALENDAR_START, calendar_months, in_calendar

# Differences below half a cent are no change.
LEAST_CHANGE_USD = 0.005


def churned_mrr(fact_subscriptions: DataFrame,
                start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Recurring revenue lost per month and plan, from subscriptions ending in that month.

    Status plays no part, since a subscription that has ended is seldom still
    active.  The sum is null when no row of a group has a price.
    """
    k = "end_date_key"
    return (
        fact_subscriptions.filter(in_calendar(F.col(k), start, end))
        .groupBy(key_year(k).alias("year"), key_month(k).alias("month"), "plan")
        .agg(F.count_distinct("subscription_key").alias("subscription_count"),
             money_sum("monthly_price_usd").alias("churned_mrr_usd"))
    )


def mrr_movements(fact_subscriptions: DataFrame,
                  start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Each month's change in recurring revenue by new, growing, shrinking and lost customers.

    A month compares its first day (closing) with the first day of the month
    before (opening).  Every calendar month has a row.  Each customer's revenue
    on a first day is the closing of one month and the opening of the next, so
    one aggregate per customer and month pairs the two without a join.
    """
    month_before = date(start.year - (start.month == 1), (start.month - 2) % 12 + 1, 1)
    in_force = subscription_months(fact_subscriptions.filter(F.col("customer_key").isNotNull()), month_before, end)
    price = F.coalesce(exact_money("monthly_price_usd"), F.lit(0).cast("decimal(28,8)"))
    none = F.lit(0).cast("decimal(38,8)")
    per_day = in_force.groupBy("customer_key", "month_start").agg(F.sum(price).alias("mrr"))
    sides = per_day.select("customer_key", F.explode(F.array(
        F.struct(F.col("month_start").alias("month_start"), none.alias("opening"), F.col("mrr").alias("closing")),
        F.struct(F.add_months("month_start", 1).alias("month_start"), F.col("mrr").alias("opening"), none.alias("closing")),
    )).alias("side")).select("customer_key", "side.*")
    customers = sides.groupBy("customer_key", "month_start").agg(
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
    opening, closing = F.col("opening"), F.col("closing")
    is_new, is_lost = (opening == 0) & (closing > 0), (opening > 0) & (closing == 0)
    stays = (opening > 0) & (closing > 0)
    sums = {
        "opening_mrr_usd": opening,
        "new_mrr_usd": F.when(is_new, closing),
        "expansion_usd": F.when(stays & (closing - opening >= LEAST_CHANGE_USD), closing - opening),
        "contraction_usd": F.when(stays & (opening - closing >= LEAST_CHANGE_USD), opening - closing),
        "churned_mrr_usd": F.when(is_lost, opening),
        "closing_mrr_usd": closing,
    }
    moved = customers.groupBy(F.year("month_start").alias("year"), F.month("month_start").alias("month")).agg(
        *[F.sum(value).cast("double").alias(name) for name, value in sums.items()],
        F.count_if(is_new).alias("new_customers"), F.count_if(is_lost).alias("churned_customers"))
    return (calendar_months(fact_subscriptions.sparkSession, start, end)
            .join(moved, ["year", "month"], "left").na.fill(0))


def cohort_members(dim_customers: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """(registration_month, acquisition_channel, customer_key) of the customers gained within the calendar."""
    return (
        dim_customers.filter(F.col("customer_key").isNotNull() & in_calendar(F.col("registration_date_key"), start, end))
        .select(F.trunc(key_date("registration_date_key"), "MM").alias("registration_month"), "acquisition_channel", "customer_key")
        .distinct()
    )


def cohort_revenue(dim_customers: DataFrame, fact_transactions: DataFrame,
                   start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Buyers and revenue per month of the customers gained in one month through one channel.

    A null channel is a channel of its own.  A customer with dimension rows in
    two cohorts belongs to both.  Sales are summed per customer and month before
    they meet the cohorts, so a customer with very many sales is a few rows there.
    """
    cohort = ["registration_month", "acquisition_channel"]
    members = cohort_members(dim_customers, start, end)
    sales = (
        fact_transactions.filter(F.col("customer_key").isNotNull() & in_calendar(F.col("date_key"), start, end))
        .groupBy("customer_key", F.trunc(key_date("date_key"), "MM").alias("sale_month"))
        .agg(F.sum(exact_money("total_usd")).alias("spent"))
    )
    bought = members.join(sales, "customer_key").groupBy(*cohort, "sale_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("spent").cast("double").alias("revenue_usd"))
    sizes = members.groupBy(*cohort).agg(F.count(F.lit(1)).alias("cohort_customers")).alias("sizes")
    same = (F.col("bought.registration_month") == F.col("sizes.registration_month")) & F.col(
        "bought.acquisition_channel").eqNullSafe(F.col("sizes.acquisition_channel"))
    return bought.alias("bought").join(sizes, same).select(
        "bought.registration_month", "bought.acquisition_channel", "sale_month", "cohort_customers", "buyers", "revenue_usd")


def cac_payback(dim_customers: DataFrame, fact_transactions: DataFrame, cac_by_channel: DataFrame,
                start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """After how many months the customers gained through each channel have brought in their acquisition cost.

    ``months_since`` counts from the month of registration.  What a customer
    brings in after so many months is an average over the cohorts old enough to
    show it, those without any sale included; ``revenue_per_customer_usd`` adds
    these averages up.  Sales before the registration month do not count.  The
    cost is that of the year in which the calendar starts; without one,
    ``cac_usd`` and ``paid_back`` are null.
    """
    def months_from(day) -> Column:
        return ((F.year(day) - F.year("registration_month")) * 12 + F.month(day) - F.month("registration_month")).cast("int")

    sizes = cohort_members(dim_customers, start, end).groupBy("registration_month", "acquisition_channel").agg(F.count(F.lit(1)).alias("customers"))
    observed = sizes.select("acquisition_channel", F.explode(F.sequence(F.lit(0), months_from(F.lit(end)))).alias("months_since"),
                            "customers", F.lit(None).cast("double").alias("revenue"))
    earned = cohort_revenue(dim_customers, fact_transactions, start, end).select(
        "acquisition_channel", months_from("sale_month").alias("months_since"), F.lit(None).cast("long").alias("customers"),
        F.col("revenue_usd").alias("revenue")).where("months_since >= 0")
    steps = observed.unionByName(earned).groupBy("acquisition_channel", "months_since").agg(
        (F.coalesce(money_sum("revenue"), F.lit(0.0)) / F.sum("customers")).alias("step"))
    so_far = Window.partitionBy("acquisition_channel").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    brought = steps.select("acquisition_channel", "months_since", F.sum("step").over(so_far).alias("revenue_per_customer_usd")).alias("brought")
    cost = cac_by_channel.where(F.col("year") == start.year).select("acquisition_channel", "cac_usd").alias("cost")
    return brought.join(cost, F.col("brought.acquisition_channel").eqNullSafe(F.col("cost.acquisition_channel")), "left").select(
        "brought.acquisition_channel", "months_since", "revenue_per_customer_usd", "cac_usd",
        (F.col("revenue_per_customer_usd") >= F.col("cac_usd")).alias("paid_back"))

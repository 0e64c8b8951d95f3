"""KPI views over the star schema.

Joins to the calendar are written as range tests on the integer date key
(``in_calendar``): the calendar holds every day between its ends, so the
result equals an inner join to ``dim_date`` while the plan keeps a single
scan-filter-aggregate pipeline.  Aggregations are partial on the map side,
so a hot country or customer never lands whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import exact_money, money_sum
from ledgerflow.functions.rounding import round_half_up
from ledgerflow.operators.marts import CALENDAR_END, CALENDAR_START, in_calendar
from ledgerflow.sources.sinks import PERIOD, carried

# Label values the views select on (after normalisation).
ACTIVE_STATUS = "ACTIVE"
MARKETING_CATEGORY = "MARKETING"

# Size of the HLL sketch for approximate distinct counts: 2^14 registers.
APPROX_SKETCH_LG_K = 14


def key_year(key: str) -> Column:
    return F.floor(F.col(key) / 10000).cast("int")


def key_month(key: str) -> Column:
    return (F.floor(F.col(key) / 100) % 100).cast("int")


def key_date(key: str) -> Column:
    k = F.col(key)
    return F.make_date(F.floor(k / 10000), F.floor(k / 100) % 100, k % 100)


def month_quarter(month: Column) -> Column:
    return F.concat(F.lit("Q"), (F.floor((month - 1) / 3) + 1).cast("string"))


def _by_month(facts: DataFrame, start: date, end: date) -> DataFrame:
    """The facts of the calendar with their ``year`` and ``month``.

    Stored facts are partitioned by month.  Both columns then come from the
    partition, so a query for some months reads the files of those only.
    """
    facts = facts.filter(in_calendar(F.col("date_key"), start, end))
    month = F.floor(F.col("date_key") / 100)
    if carried(facts):
        month = F.col(PERIOD)
        facts = facts.filter(month.between(start.year * 100 + start.month, end.year * 100 + end.month))
    return facts.withColumns({"year": F.floor(month / 100).cast("int"), "month": (month % 100).cast("int")})


def monthly_revenue(fact_transactions: DataFrame,
                    start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Sales count and summed totals per calendar month and sale country."""
    return (
        _by_month(fact_transactions, start, end).groupBy("year", "month", "country")
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             money_sum("total_usd").alias("revenue_usd"))
    )


def monthly_expenses(fact_expenses: DataFrame,
                     start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Summed spend per calendar month, country and category."""
    return (
        _by_month(fact_expenses, start, end).groupBy("year", "month", "country", "category")
        .agg(money_sum("amount_usd").alias("expenses_usd"))
    )


def _in_force(fact_subscriptions: DataFrame, start: date, end: date) -> DataFrame:
    """Subscriptions in force on the first of any calendar month, with the first
    (``_lo``) and last (``_hi``) such day."""
    first = F.lit(date(start.year, start.month, 1) if start.day == 1
                  else date(start.year + (start.month // 12), start.month % 12 + 1, 1))
    last = F.lit(date(end.year, end.month, 1))
    s = key_date("start_date_key")
    e = key_date("end_date_key")
    lo = F.greatest(F.add_months(F.trunc(F.date_sub(s, 1), "MM"), 1), first)
    hi = F.least(F.coalesce(F.trunc(F.date_sub(e, 1), "MM"), last), last)
    return (
        fact_subscriptions.filter(F.col("start_date_key").isNotNull())
        .withColumns({"_lo": lo, "_hi": hi})
        .filter(F.col("_lo") <= F.col("_hi"))
    )


def subscription_months(fact_subscriptions: DataFrame,
                        start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Each subscription with one row per calendar month start it is in force on.

    A subscription counts on day ``d`` (the first of a month) when
    ``start <= d < end``; a null end means no end and a null start never
    counts.  Instead of testing every subscription against every month (a
    nested-loop join), each subscription expands only to its own months,
    clamped to the calendar, so the output is at most twelve rows per
    subscription per calendar year.
    """
    return (
        _in_force(fact_subscriptions, start, end)
        .withColumn("month_start", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))))
        .drop("_lo", "_hi")
    )


def subscription_month_bits(fact_subscriptions: DataFrame,
                            start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """The same months as ``subscription_months``, as one number per year.

    Bit 0 of ``months`` stands for January, bit 11 for December.  A calendar
    within one year needs one row per subscription, a longer one a row for each
    year that the subscription touches.
    """
    spans = _in_force(fact_subscriptions, start, end)
    if start.year == end.year:
        spans = spans.withColumn("year", F.lit(start.year))
    else:
        spans = spans.withColumn("year", F.explode(F.sequence(F.year("_lo"), F.year("_hi"))))
    return spans.withColumn("months", F.expr(
        "shiftleft(1, if(year(_hi) > year, 12, month(_hi))) - shiftleft(1, if(year(_lo) < year, 0, month(_lo) - 1))")).drop("_lo", "_hi")


def _active_with_customer(fact_subscriptions: DataFrame, dim_customers: DataFrame) -> DataFrame:
    active = fact_subscriptions.filter(F.col("status") == ACTIVE_STATUS)
    customers = dim_customers.select("customer_key", "country")
    return active.join(customers, "customer_key", "inner")


def monthly_mrr(fact_subscriptions: DataFrame, dim_customers: DataFrame,
                start: date = CALENDAR_START, end: date = CALENDAR_END,
                approximate: bool = False) -> DataFrame:
    """Recurring revenue on the first of each calendar month, by the customer's
    country and the plan.

    Only subscriptions whose status is ``ACTIVE`` count (today's status
    applies to all history).  The count is of distinct subscriptions; the sum
    runs over joined rows, so a customer with two dimension rows doubles the
    sum but not the count.

    Months stay bits of one number until only few rows are left: one aggregate
    merges the bits per subscription and sums the prices per set of months, and
    its result is counted per set before it is spread over the months.

    ``approximate`` estimates the distinct count with
    a mergeable HLL sketch instead of an exact distinct, which avoids the
    second shuffle of an exact distinct on very large inputs.  The sketch
    keeps exact hash lists for small groups and switches to HLL registers
    (2^14 of them, about 0.8% standard error) only for large ones, so small
    groups are not undercounted by register collisions.
    """
    joined = _active_with_customer(fact_subscriptions, dim_customers)
    if approximate:
        return (
            subscription_months(joined, start, end)
            .groupBy(F.year("month_start").alias("year"), F.month("month_start").alias("month"), "country", "plan")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("subscription_key", APPROX_SKETCH_LG_K)).cast("long").alias("subscription_count"),
                 money_sum("monthly_price_usd").alias("mrr_usd"))
        )
    group = ["year", "country", "plan"]
    spans = subscription_month_bits(joined, start, end).select(*group, "subscription_key", "months", F.col("months").alias("bits"), "monthly_price_usd")
    merged = spans.groupingSets([[*group, "subscription_key"], [*group, "months"]], *group, "subscription_key", "months").agg(
        F.grouping("months").alias("_of_key"), F.bit_or("bits").alias("bits"), F.sum(exact_money("monthly_price_usd")).alias("amount"))
    of_key = F.col("_of_key") == 1
    per_bits = merged.groupBy(*group, "bits").agg(
        F.count_if(of_key & F.col("subscription_key").isNotNull()).alias("n"), F.sum(F.when(~of_key, F.col("amount"))).alias("amount"))
    month = F.explode(F.expr("filter(sequence(1, 12), m -> (bits & shiftleft(1, m - 1)) <> 0)"))
    return (
        per_bits.withColumn("month", month).groupBy("year", "month", "country", "plan")
        .agg(F.sum("n").cast("long").alias("subscription_count"), F.sum("amount").cast("double").alias("mrr_usd"))
    )


def quarterly_new_customers(dim_customers: DataFrame,
                            start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """New customers labelled by quarter but counted per month.

    Groups are (year, month, country, channel) and the month is then left
    out, so one quarter, country and channel can have up to three rows;
    readers sum them.  ``new_customers`` counts non-null customer keys.
    """
    k = "registration_date_key"
    return (
        dim_customers.filter(in_calendar(F.col(k), start, end))
        .groupBy(key_year(k).alias("year"), key_month(k).alias("month"),
                 "country", "acquisition_channel")
        .agg(F.count("customer_key").alias("new_customers"))
        .select("year", month_quarter(F.col("month")).alias("quarter"),
                "country", "acquisition_channel", "new_customers")
    )


def monthly_fcf(monthly_revenue_df: DataFrame, monthly_expenses_df: DataFrame) -> DataFrame:
    """Free cash flow per month: revenue minus expenses.

    A month found on one side only takes 0 for the other side; a month on
    neither side has no row.
    """
    rev = monthly_revenue_df.groupBy("year", "month").agg(money_sum("revenue_usd").alias("revenue_usd"))
    exp = monthly_expenses_df.groupBy("year", "month").agg(money_sum("expenses_usd").alias("expenses_usd"))
    joined = rev.join(exp, ["year", "month"], "full")
    revenue = F.coalesce(F.col("revenue_usd"), F.lit(0.0))
    expenses = F.coalesce(F.col("expenses_usd"), F.lit(0.0))
    return joined.select(
        "year", "month", revenue.alias("revenue_usd"), expenses.alias("expenses_usd"),
        (revenue - expenses).alias("fcf_usd"),
    )


def cac_by_channel(monthly_expenses_df: DataFrame, quarterly_new_customers_df: DataFrame) -> DataFrame:
    """Acquisition cost per year and channel.

    The year's ``MARKETING`` spend is split evenly over that year's non-null
    channels and divided by each channel's new customers, rounded to cents
    (halves away from zero).  A null channel gets a row but is not counted
    among the channels; a zero divisor gives null; a year without marketing
    spend has no rows.
    """
    spend = (
        monthly_expenses_df.filter(F.col("category") == MARKETING_CATEGORY)
        .groupBy("year").agg(money_sum("expenses_usd").alias("spend"))
    )
    customers = (
        quarterly_new_customers_df.groupBy("year", "acquisition_channel")
        .agg(F.sum("new_customers").cast("long").alias("new_customers"))
    )
    channels = customers.groupBy("year").agg(
        F.count("acquisition_channel").alias("channels")
    )
    joined = customers.join(channels, "year").join(spend, "year")
    per_channel = F.try_divide(F.col("spend"), F.col("channels").cast("double"))
    cac = F.try_divide(per_channel, F.col("new_customers").cast("double"))
    return joined.select(
        "year", "acquisition_channel", "new_customers",
        round_half_up(cac, 2).alias("cac_usd"),
    )

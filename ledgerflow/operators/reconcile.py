"""Reports that set two sides of the books against each other."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_key, parse_date_text
from ledgerflow.functions.money import exact_money, money_sum
from ledgerflow.operators.cleaning import dedup_rows, negative_rule
from ledgerflow.operators.kpis import key_date, key_month, key_year
from ledgerflow.operators.marts import CALENDAR_END, CALENDAR_START, calendar_months, in_calendar
from ledgerflow.sources.schemas import SourceSpec

PAYROLL_CATEGORY = "PAYROLL"
LEAST_DIFFERENCE_USD = 0.005

# What happens to a received row, in the order of the steps that may remove it.
BRIDGE_STAGES = ("received", "repeats", "amount_rule", "rejected", "undated", "outside_calendar", "reported")


def payments_coverage(fact_transactions: DataFrame, fact_payments: DataFrame,
                      start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Each month's sales against the payments received for them, whenever paid.

    A sale is one transaction key, in the month of its earliest date.  Both
    sides are summed per sale before the join, so neither repeats the other.
    """
    sales = (
        fact_transactions.filter(in_calendar(F.col("date_key"), start, end)).groupBy("transaction_key")
        .agg(F.sum(exact_money("total_usd")).alias("amount"), F.min("date_key").alias("date_key"))
    )
    payments = (
        fact_payments.filter(F.col("transaction_key").isNotNull()).groupBy("transaction_key")
        .agg(F.sum(exact_money("amount_usd")).alias("received"))
    )
    none = F.lit(0).cast("decimal(38,8)")
    paid = sales.join(payments, "transaction_key", "left").withColumn("received", F.coalesce("received", none))
    open_amount = F.col("amount") - F.col("received")

    def total(value: Column) -> Column:
        return F.sum(value).cast("double")

    return paid.groupBy(key_year("date_key").alias("year"), key_month("date_key").alias("month")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        total(F.col("amount")).alias("revenue_usd"),
        total(F.col("received")).alias("paid_usd"),
        F.count_if(open_amount >= LEAST_DIFFERENCE_USD).alias("unpaid_sales"),
        total(F.greatest(open_amount, none)).alias("unpaid_usd"),
        F.count_if(open_amount <= -LEAST_DIFFERENCE_USD).alias("overpaid_sales"),
        total(F.greatest(-open_amount, none)).alias("overpaid_usd"),
    )


def headcount_cost(dim_employees: DataFrame, monthly_expenses: DataFrame,
                   start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Salaries of everyone hired so far beside the payroll expenses of the month.

    Every calendar month has a row.  Nobody leaves, as no leaving dates are
    known.  Hires are first summed per starting month; only those sums are
    carried into the months that follow.
    """
    first, last = (d.year * 100 + d.month for d in (start, end))
    hired = dim_employees.filter(F.col("hire_date_key").isNotNull()).select(
        "employee_key", "salary_usd",
        F.greatest(F.floor(F.col("hire_date_key") / 100).cast("int"), F.lit(first)).alias("since")
    ).filter(F.col("since") <= last)
    heads = hired.groupBy("employee_key").agg(F.min("since").alias("since")).groupBy("since").agg(
        F.count(F.lit(1)).alias("headcount"))
    salaries = hired.groupBy("since").agg(F.sum(exact_money("salary_usd")).alias("salaries"))
    starts = heads.join(salaries, "since", "full").na.fill(0)  # a month may bring only second rows of known employees
    months = calendar_months(dim_employees.sparkSession, start, end)
    employed = months.join(F.broadcast(starts), F.col("since") <= F.col("year") * 100 + F.col("month")).groupBy("year", "month").agg(
        F.sum("headcount").alias("headcount"), F.sum("salaries").cast("double").alias("salaries_usd"))
    payroll = monthly_expenses.filter(F.col("category") == PAYROLL_CATEGORY).groupBy("year", "month").agg(
        money_sum("expenses_usd").alias("payroll_expenses_usd"))
    return months.join(employed, ["year", "month"], "left").join(payroll, ["year", "month"], "left").na.fill(0)


def receivables_aging(fact_transactions: DataFrame, fact_payments: DataFrame, as_of: date = CALENDAR_END) -> DataFrame:
    """What each customer still owes on a day, by how many days the sales have been open.

    A sale is one transaction key with the earliest of its dates; payments
    without a date count as received.  Sales open by less than half a cent are
    settled, and overpaid ones settle no others.  Sales without a customer share
    a row.
    """
    last = as_of.year * 10000 + as_of.month * 100 + as_of.day
    sales = fact_transactions.filter(F.col("date_key") <= last).groupBy("transaction_key").agg(
        F.sum(exact_money("total_usd")).alias("amount"), F.min("date_key").alias("date_key"), F.min("customer_key").alias("customer_key"))
    paid = fact_payments.filter(F.col("transaction_key").isNotNull() & (F.col("payment_date_key").isNull() | (F.col("payment_date_key") <= last))).groupBy(
        "transaction_key").agg(F.sum(exact_money("amount_usd")).alias("paid"))
    none = F.lit(0).cast("decimal(38,8)")
    still = sales.join(paid, "transaction_key", "left").select(
        "customer_key", (F.col("amount") - F.coalesce("paid", none)).alias("open"), F.date_diff(F.lit(as_of), key_date("date_key")).alias("days"))

    def between(first: int, end: int | None) -> Column:
        inside = F.col("days") >= first if end is None else F.col("days").between(first, end)
        return F.sum(F.when(inside, F.col("open")).otherwise(none)).cast("double")

    return still.filter(F.col("open") >= LEAST_DIFFERENCE_USD).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("open_sales"), F.sum("open").cast("double").alias("open_usd"), between(0, 30).alias("days_0_30_usd"),
        between(31, 60).alias("days_31_60_usd"), between(61, 90).alias("days_61_90_usd"), between(91, None).alias("over_90_days_usd"))


# The reported figures that may be restated: the amount of each view, and what it is split by beside month and country.
RESTATED = {"monthly_revenue": ("revenue_usd", None), "monthly_expenses": ("expenses_usd", "category"), "monthly_mrr": ("mrr_usd", "plan")}


def restated_figures(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The cells of the monthly views whose amount differs by half a cent or more, or that only one side has, with both amounts."""
    parts = []
    for view, (amount, item) in RESTATED.items():
        for side, views in (("before_usd", before), ("after_usd", after)):
            values = {c: F.col(amount) if c == side else F.lit(None).cast("double") for c in ("before_usd", "after_usd")}
            parts.append(views[view].select(F.lit(view).alias("view_name"), "year", "month", "country",
                                            (F.col(item) if item else F.lit(None).cast("string")).alias("item"), *[v.alias(c) for c, v in values.items()]))
    cells = reduce(DataFrame.unionByName, parts).groupBy("view_name", "year", "month", "country", "item").agg(
        F.max("before_usd").alias("before_usd"), F.max("after_usd").alias("after_usd"))
    one_side = F.col("before_usd").isNull() != F.col("after_usd").isNull()
    return cells.filter(one_side | (F.abs(F.col("before_usd") - F.col("after_usd")) >= LEAST_DIFFERENCE_USD))


def source_to_kpi_bridge(source: DataFrame, spec: SourceSpec, amount: str,
                         start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Rows and dollars of one source from receipt to report, by the step that removes them.

    Every stage of ``BRIDGE_STAGES`` has a row.  ``received`` equals the sum of
    the others, and ``reported`` the total of the KPI.  Amounts that are
    missing or not numbers count as 0.  Repeats are what the received rows
    exceed the distinct ones by, so distinct rows need no counts of their own.
    """
    dated = parse_date_text(spec.date_columns[0])
    kept = F.coalesce(negative_rule(source, spec.amount_columns).keep_condition(), F.lit(False))
    positive = F.coalesce((F.col(amount) > 0) & ~F.isnan(amount), F.lit(False))
    stage = (
        F.when(~kept, "amount_rule").when(F.col(spec.id_column).isNull() | ~positive, "rejected")
        .when(dated.isNull(), "undated").when(~in_calendar(date_key(dated), start, end), "outside_calendar").otherwise("reported")
    )
    totals = [F.count(F.lit(1)).alias("row_count"),
              F.coalesce(F.sum(exact_money(amount)), F.lit(0).cast("decimal(38,8)")).alias("amount")]
    received = source.agg(*totals).select(F.lit("received").alias("stage"), "row_count", "amount")
    distinct = dedup_rows(source).groupBy(stage.alias("stage")).agg(*totals)

    every = source.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in BRIDGE_STAGES])).alias("stage"),
        F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("decimal(38,8)").alias("amount"))
    repeats = F.lit("repeats").alias("stage")
    parts = [every, received, distinct, received.select(repeats, "row_count", "amount"),
             distinct.select(repeats, (-F.col("row_count")).alias("row_count"), (-F.col("amount")).alias("amount"))]
    return reduce(DataFrame.unionByName, parts).groupBy("stage").agg(
        F.sum("row_count").alias("row_count"), F.sum("amount").cast("double").alias("amount_usd")).select(
        F.lit(spec.name).alias("table_name"), "stage", "row_count", "amount_usd")

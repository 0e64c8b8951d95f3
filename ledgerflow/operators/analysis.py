"""Analysis of the KPI views: shares, monthly series, trends, forecasts,
projected margin and the digest of all figures.

Series operators take a long table ``(*keys, period, value)`` and treat
each combination of ``keys`` as one independent series, so one job handles
any number of series (per country, per plan, ...).  With no keys there is a
single series.  Windows run only after aggregation, on at most one row per
series and month, and are always partitioned by the series keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start, period_label
from ledgerflow.functions.money import exact_money, money_sum
from ledgerflow.functions.rounding import round_half_even
from ledgerflow.operators.marts import CALENDAR_END, CALENDAR_START, in_calendar

FORECAST_HORIZON = 3


# ---------------------------------------------------------------- shares

def _share(df: DataFrame, key: str, total_col: str) -> DataFrame:
    """Add ``pct``: the row's share of the column total, in percent (2 places,
    halves to even).  The grand total is a global aggregate fed in as a
    scalar subquery."""
    grand = df.agg(F.sum(total_col))
    pct = round_half_even(F.try_divide(F.col(total_col), grand.scalar()) * 100.0, 2)
    return df.withColumn("pct", pct).orderBy(F.desc(total_col), F.asc(key))


def expense_category_share(monthly_expenses_df: DataFrame) -> DataFrame:
    """Spend per category with the number of view rows (month and country
    cells) and percent of all spend, largest first.  Null categories are
    left out of groups and total."""
    per = (
        monthly_expenses_df.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum("expenses_usd").alias("total_usd"),
             F.count("expenses_usd").alias("row_count"))
    )
    return _share(per, "category", "total_usd").select("category", "total_usd", "row_count", "pct")


def mrr_plan_share(monthly_mrr_df: DataFrame) -> DataFrame:
    """Recurring revenue per plan over all months, subscription-months and
    percent of the total, largest first.  Null plans are left out."""
    per = (
        monthly_mrr_df.filter(F.col("plan").isNotNull())
        .groupBy("plan")
        .agg(F.coalesce(money_sum("mrr_usd"), F.lit(0.0)).alias("mrr_total_usd"),
             F.coalesce(F.sum("subscription_count"), F.lit(0)).cast("long").alias("subscription_months"))
    )
    return _share(per, "plan", "mrr_total_usd").select("plan", "mrr_total_usd", "subscription_months", "pct")


# ---------------------------------------------------------------- series

def to_series(df: DataFrame, value_col: str, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Sum ``value_col`` per series key and month: ``(*keys, period, value)``.

    ``period`` is the first day of the month.  Missing months are not filled;
    a month whose values are all null sums to 0.
    """
    return (
        df.groupBy(*keys, month_start("year", "month").alias("period"))
        .agg(F.coalesce(money_sum(value_col), F.lit(0.0)).alias("value"))
    )


def monthly_series(monthly_revenue_df: DataFrame, monthly_expenses_df: DataFrame,
                   monthly_mrr_df: DataFrame) -> DataFrame:
    """The three monthly series ``revenue``, ``expenses`` and ``mrr`` stacked
    as ``(series, period, value)``."""
    parts = [
        to_series(monthly_revenue_df, "revenue_usd").withColumn("series", F.lit("revenue")),
        to_series(monthly_expenses_df, "expenses_usd").withColumn("series", F.lit("expenses")),
        to_series(monthly_mrr_df, "mrr_usd").withColumn("series", F.lit("mrr")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("series", "period", "value")


# ---------------------------------------------------------------- trends

def trend_stats(series: DataFrame, keys: list[str] | tuple[str, ...] = ("series",)) -> DataFrame:
    """Trend statistics of each series with at least two points.

    mean, max and min (2 places); change from first to last point in percent
    (1 place; 0 when the first point is 0); volatility, the sample standard
    deviation of step-to-step relative change in percent (1 place).  A step
    from 0 to 0 is skipped; a step from 0 to anything else is infinite and
    makes the volatility null, as do fewer than two steps.  All rounding is
    halves to even on the double.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("period") if keys else Window.orderBy("period")
    prev = F.lag("value").over(w)
    stepped = series.withColumn("_prev", prev)
    p, v = F.col("_prev"), F.col("value")
    step = F.when(p.isNull(), None).when((p == 0) & (v == 0), None).when(p == 0, None).otherwise(v / p - 1.0)
    infinite = p.isNotNull() & (p == 0) & (v != 0)
    first = F.min_by("value", "period")
    last = F.max_by("value", "period")
    stats = stepped.groupBy(*keys).agg(
        (F.sum("value") / F.count("value")).alias("_mean"),
        F.max("value").alias("_max"),
        F.min("value").alias("_min"),
        first.alias("_first"),
        last.alias("_last"),
        F.stddev_samp(step).alias("_std"),
        F.count_if(infinite).alias("_inf"),
        F.count(F.lit(1)).alias("n_periods"),
    ).filter(F.col("n_periods") >= 2)
    change = F.when(F.col("_first") == 0, F.lit(0.0)).otherwise(
        (F.col("_last") - F.col("_first")) / F.col("_first") * 100.0)
    volatility = F.when(F.col("_inf") > 0, None).otherwise(F.col("_std") * 100.0)
    return stats.select(
        *keys,
        round_half_even(F.col("_mean"), 2).alias("mean_usd"),
        round_half_even(F.col("_max"), 2).alias("max_usd"),
        round_half_even(F.col("_min"), 2).alias("min_usd"),
        round_half_even(change, 1).alias("change_pct"),
        round_half_even(volatility, 1).alias("volatility_pct"),
        F.col("n_periods").cast("long").alias("n_periods"),
    )


# ---------------------------------------------------------------- forecast

def linear_forecast(series: DataFrame, keys: list[str] | tuple[str, ...] = ("series",),
                    horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Straight-line forecast of each series with at least three points.

    x is the position 0..n-1 in period order (missing months close up).
    The least-squares line through all points is evaluated at n .. n+h-1;
    periods follow the series' own last month.  Forecasts are floored at 0
    and rounded to cents, halves to even.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("period") if keys else Window.orderBy("period")
    positioned = series.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
    fit = positioned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("value", "_x").alias("_b"),
        F.regr_intercept("value", "_x").alias("_a"),
        F.max("period").alias("_last"),
    ).filter(F.col("_n") >= 3)
    steps = fit.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = F.col("_n") - 1 + F.col("_step")
    value = F.col("_a") + F.col("_b") * x
    return steps.select(
        *keys,
        F.add_months(F.col("_last"), F.col("_step")).alias("period"),
        round_half_even(F.greatest(value, F.lit(0.0)), 2).alias("forecast_usd"),
    )


def forecast_backtest(series: DataFrame, keys: list[str] | tuple[str, ...] = ("series",),
                      horizon: int = FORECAST_HORIZON) -> DataFrame:
    """How far straight-line forecasts would have missed the months that followed.

    At each point from the third on, the line through the points so far is
    evaluated for the next months, floored at 0 and compared with the series'
    own value there; a month that the series lacks gives no comparison.
    Errors are averaged per series and months ahead, and nothing is rounded.
    Percentages leave out months whose value is 0.
    """
    keys = list(keys)
    by_period = Window.partitionBy(*keys).orderBy("period")
    so_far = by_period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = series.withColumn("_x", (F.row_number().over(by_period) - 1).cast("double")).select(
        *keys, "period", "_x",
        F.regr_slope("value", "_x").over(so_far).alias("_b"),
        F.regr_intercept("value", "_x").over(so_far).alias("_a"),
    ).filter(F.col("_x") >= 2)
    ahead = fits.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        *keys, "months_ahead", F.add_months("period", F.col("months_ahead")).alias("period"),
        F.greatest(F.col("_a") + F.col("_b") * (F.col("_x") + F.col("months_ahead")), F.lit(0.0)).alias("_forecast"))
    miss = F.col("_forecast") - F.col("value")
    return ahead.join(series, [*keys, "period"]).groupBy(*keys, "months_ahead").agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.avg(F.abs(miss)).alias("mean_abs_error_usd"),
        F.avg(miss).alias("bias_usd"),
        F.avg(F.when(F.col("value") != 0, F.abs(miss) / F.col("value") * 100.0)).alias("mean_abs_pct_error"),
    )


def projected_margin(forecasts: DataFrame, series_col: str = "series") -> DataFrame:
    """Projected margin per forecast period of the revenue series.

    Expense and recurring-revenue forecasts of the same period are joined
    on (left).  margin_usd is revenue minus expenses (2 places), null when
    expenses have no forecast; margin_pct is the rounded margin over revenue
    in percent (1 place), and 0 when revenue is 0.  MRR is shown, not added.
    """
    def pick(name: str, alias: str) -> DataFrame:
        return forecasts.filter(F.col(series_col) == name).select(
            "period", F.col("forecast_usd").alias(alias))

    rev = pick("revenue", "revenue_forecast")
    joined = rev.join(pick("expenses", "expenses_forecast"), "period", "left") \
                .join(pick("mrr", "mrr_forecast"), "period", "left")
    margin = round_half_even(F.col("revenue_forecast") - F.col("expenses_forecast"), 2)
    pct = F.when(F.col("revenue_forecast") == 0, F.lit(0.0)).otherwise(
        round_half_even(margin / F.col("revenue_forecast") * 100.0, 1))
    return joined.select(
        "period", "revenue_forecast", "expenses_forecast", "mrr_forecast",
        margin.alias("margin_usd"), pct.alias("margin_pct"),
    )


# ---------------------------------------------------------------- digest

def _stack(df: DataFrame, section: str, item: Column, metrics: list[str]) -> DataFrame:
    wide = df.select(item.cast("string").alias("item"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(["item"], metrics, "metric", "value")
    return long.select(F.lit(section).alias("section"), "item", "metric", "value")


def financial_digest(monthly_expenses_df: DataFrame, monthly_revenue_df: DataFrame,
                     monthly_mrr_df: DataFrame, category_share: DataFrame, plan_share: DataFrame,
                     trends: DataFrame, margin: DataFrame) -> DataFrame:
    """All figures of the analysis as ``(section, item, metric, value)``.

    Sections: ``rows`` (row counts of the three views), ``expense_category``,
    ``mrr_plan``, ``trend`` (one item per series with a trend) and ``margin``
    (one item per forecast month, ``yyyy-MM``).  A null figure keeps its row
    with a null value.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("rows").alias("section"), F.lit(name).alias("item"),
            F.lit("row_count").alias("metric"), F.col("value").cast("double").alias("value"))
        for name, df in (("monthly_expenses", monthly_expenses_df),
                         ("monthly_revenue", monthly_revenue_df),
                         ("monthly_mrr", monthly_mrr_df))
    ]
    parts = counts + [
        _stack(category_share, "expense_category", F.col("category"), ["total_usd", "pct", "row_count"]),
        _stack(plan_share, "mrr_plan", F.col("plan"), ["mrr_total_usd", "pct", "subscription_months"]),
        _stack(trends, "trend", F.col("series"),
               ["mean_usd", "max_usd", "min_usd", "change_pct", "volatility_pct", "n_periods"]),
        _stack(margin, "margin", period_label("period"),
               ["revenue_forecast", "expenses_forecast", "mrr_forecast", "margin_usd", "margin_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outlook_rows(forecasts: DataFrame, trends: DataFrame) -> DataFrame:
    """Forecast rows of each series with that series' trend columns."""
    return forecasts.join(trends, "series", "inner").select(
        "series", "period", "forecast_usd", "mean_usd", "max_usd", "min_usd",
        "change_pct", "volatility_pct", "n_periods",
    )


def supplier_concentration(fact_expenses: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Each provider's spend per year and category, with its share of the category's and of the whole year's spend.

    A null provider or category is a group of its own.  Totals come from the
    sums per provider, so the expenses are read and shuffled once.
    """
    per = fact_expenses.filter(in_calendar(F.col("date_key"), start, end)).groupBy(
        F.floor(F.col("date_key") / 10000).cast("int").alias("year"), "category", "provider").agg(F.sum(exact_money("amount_usd")).alias("spend"))
    of_category = per.groupBy(F.col("year").alias("_year"), F.col("category").alias("_category")).agg(F.sum("spend").alias("in_category"))
    of_year = of_category.groupBy(F.col("_year").alias("_of")).agg(F.sum("in_category").alias("in_year"))
    totals = of_category.join(of_year, F.col("_year") == F.col("_of"))
    spend = F.col("spend").cast("double")
    return per.join(totals, (F.col("year") == F.col("_year")) & F.col("category").eqNullSafe(F.col("_category"))).select(
        "year", "category", "provider", spend.alias("spend_usd"), F.try_divide(100 * spend, F.col("in_category").cast("double")).alias("category_pct"),
        F.try_divide(100 * spend, F.col("in_year").cast("double")).alias("year_pct"))

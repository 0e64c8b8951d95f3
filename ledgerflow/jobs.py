"""Runnable reports: one function per report, each taking a Spark session
and the folder holding the source exports, and returning a DataFrame.

Each function reads only the sources it needs, so Spark scans nothing
else.  Reports that write tables (ingest, warehouse build, full refresh,
quarantine) are the ``*_job`` functions of ``ledgerflow.plans.pipeline``, and
the streams those of ``ledgerflow.streaming.streams``; they write to a fresh
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import analysis, checks, cleaning, kpis, marts, movements, questions, reconcile, staging
from ledgerflow.operators import anomalies as anomaly_ops
from ledgerflow.operators import fx as fx_ops
from ledgerflow.plans import pipeline
from ledgerflow.plans.model import MART_TABLES, Analysis, FinanceModel
from ledgerflow.session import new_work_dir
from ledgerflow.sources.readers import read_source, read_sources
from ledgerflow.sources.schemas import EXPENSES, FINANCE_SOURCES, SUBSCRIPTIONS, TRANSACTIONS

SALES = ("txns",)
SPEND = ("expenses",)
SUBS = ("subscriptions", "customers")
ALL_ANALYSIS = ("txns", "expenses", "subscriptions", "customers")


def _model(spark: SparkSession, data_dir: str, names: tuple[str, ...], **kw) -> FinanceModel:
    return FinanceModel.from_source(spark, data_dir, names, **kw)


# ------------------------------------------------------------------ reading and cleaning

def source_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each of the six sources as given."""
    sources = read_sources(spark, data_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_profile(read_sources(spark, data_dir))


def deduplicated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_rows(read_source(spark, data_dir, "txns"))


def subscriptions_with_parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_dates(read_source(spark, data_dir, "subscriptions"), SUBSCRIPTIONS.date_columns)


def transactions_without_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sales after the negative-amount rule, values unchanged."""
    sales = read_source(spark, data_dir, "txns")
    return cleaning.drop_negative_amounts(cleaning.dedup_rows(sales), TRANSACTIONS.amount_columns,
                                          flags_from=sales)


def source_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_sources(spark, data_dir), FINANCE_SOURCES)


# ------------------------------------------------------------------ staging and marts

def staged_customers(spark, data_dir):
    return _model(spark, data_dir, ("customers",)).stg_customers


def staged_employees(spark, data_dir):
    return _model(spark, data_dir, ("employees",)).stg_employees


def staged_expenses(spark, data_dir):
    return _model(spark, data_dir, SPEND).stg_expenses


def staged_payments(spark, data_dir):
    return _model(spark, data_dir, ("payments",)).stg_payments


def staged_subscriptions(spark, data_dir):
    return _model(spark, data_dir, ("subscriptions",)).stg_subscriptions


def staged_transactions(spark, data_dir):
    return _model(spark, data_dir, SALES).stg_transactions


def customer_dimension(spark, data_dir):
    return _model(spark, data_dir, ("customers",)).dim_customers


def employee_dimension(spark, data_dir):
    return _model(spark, data_dir, ("employees",)).dim_employees


def expense_facts(spark, data_dir):
    return _model(spark, data_dir, SPEND).fact_expenses


def payment_facts(spark, data_dir):
    return _model(spark, data_dir, ("payments",)).fact_payments


def subscription_facts(spark, data_dir):
    return _model(spark, data_dir, ("subscriptions",)).fact_subscriptions


def transaction_facts(spark, data_dir):
    return _model(spark, data_dir, SALES).fact_transactions


# ------------------------------------------------------------------ KPI views

def revenue_per_month(spark, data_dir):
    return _model(spark, data_dir, SALES).monthly_revenue


def expenses_per_month(spark, data_dir):
    return _model(spark, data_dir, SPEND).monthly_expenses


def recurring_revenue_per_month(spark, data_dir):
    return _model(spark, data_dir, SUBS).monthly_mrr


def recurring_revenue_open_ended(spark, data_dir):
    """Recurring revenue where subscriptions without an end count from their start on."""
    model = _model(spark, data_dir, SUBS)
    return kpis.monthly_mrr(_open_ended_subscriptions(model), model.dim_customers)


def _open_ended_subscriptions(model: FinanceModel) -> DataFrame:
    return marts.fact_subscriptions(staging.stg_subscriptions(model.raw["raw_subscriptions"], open_ended=True))


def recurring_revenue_approximate(spark, data_dir):
    model = _model(spark, data_dir, SUBS)
    return kpis.monthly_mrr(model.fact_subscriptions, model.dim_customers, approximate=True)


def new_customers_labelled_by_quarter(spark, data_dir):
    return _model(spark, data_dir, ("customers",)).quarterly_new_customers


def new_customers_per_quarter(spark, data_dir):
    """New customers per year, true quarter, country and channel."""
    q = _model(spark, data_dir, ("customers",)).quarterly_new_customers
    return q.groupBy("year", "quarter", "country", "acquisition_channel").agg(
        F.sum("new_customers").cast("long").alias("new_customers"))


def free_cash_flow_per_month(spark, data_dir):
    return _model(spark, data_dir, ("txns", "expenses")).monthly_fcf


def acquisition_cost_per_channel(spark, data_dir):
    return _model(spark, data_dir, ("expenses", "customers")).cac_by_channel


# ------------------------------------------------------------------ movements

def recurring_revenue_lost(spark, data_dir):
    return movements.churned_mrr(_model(spark, data_dir, ("subscriptions",)).fact_subscriptions)


def recurring_revenue_movements(spark, data_dir):
    return movements.mrr_movements(_open_ended_subscriptions(_model(spark, data_dir, ("subscriptions",))))


def revenue_per_cohort(spark, data_dir):
    model = _model(spark, data_dir, ("txns", "customers"))
    return movements.cohort_revenue(model.dim_customers, model.fact_transactions)


def acquisition_cost_payback(spark, data_dir):
    """Reads the customers and their acquisition costs from stored copies, as several branches need them."""
    model = _model(spark, data_dir, ("txns", "expenses", "customers")).materialized(("dim_customers",)).materialized(("cac_by_channel",))
    return movements.cac_payback(model.dim_customers, model.fact_transactions, model.cac_by_channel)


# ------------------------------------------------------------------ reconciliation

def sales_against_payments(spark, data_dir):
    model = _model(spark, data_dir, ("txns", "payments"))
    return reconcile.payments_coverage(model.fact_transactions, model.fact_payments)


def open_receivables(spark, data_dir):
    """What each customer owes at the end of 2024."""
    model = _model(spark, data_dir, ("txns", "payments"))
    return reconcile.receivables_aging(model.fact_transactions, model.fact_payments)


def spend_per_supplier(spark, data_dir):
    return analysis.supplier_concentration(_model(spark, data_dir, SPEND).fact_expenses)


def salaries_against_payroll(spark, data_dir):
    model = _model(spark, data_dir, ("employees", "expenses"))
    return reconcile.headcount_cost(model.dim_employees, model.monthly_expenses)


def received_against_reported(spark, data_dir):
    """The steps from received to reported rows and dollars, for sales and expenses."""
    sales, spend = (read_source(spark, data_dir, s.name) for s in (TRANSACTIONS, EXPENSES))
    return reconcile.source_to_kpi_bridge(sales, TRANSACTIONS, "total_usd").unionByName(
        reconcile.source_to_kpi_bridge(spend, EXPENSES, "amount_usd"))


# ------------------------------------------------------------------ questions

def recurring_revenue_in_month(spark, data_dir, year: int = 2024, month: int = 8):
    return questions.mrr_for_month(_model(spark, data_dir, SUBS).monthly_mrr, year, month)


def new_customers_in_quarter(spark, data_dir, year: int = 2024, quarter: str = "Q1"):
    return questions.new_customers_in_quarter(
        _model(spark, data_dir, ("customers",)).quarterly_new_customers, year, quarter)


def category_spend_to_month(spark, data_dir, year: int = 2024, last_month: int = 6,
                            category: str = "MARKETING"):
    return questions.category_spend_in_period(
        _model(spark, data_dir, SPEND).monthly_expenses, year, last_month, category)


def free_cash_flow_in_month(spark, data_dir, year: int = 2024, month: int = 12):
    return questions.fcf_for_month(_model(spark, data_dir, ("txns", "expenses")).monthly_fcf, year, month)


def top_country_by_revenue(spark, data_dir, year: int = 2024):
    return questions.top_revenue_country(_model(spark, data_dir, SALES).monthly_revenue, year)


def mean_acquisition_cost(spark, data_dir, year: int = 2024):
    return questions.average_cac(_model(spark, data_dir, ("expenses", "customers")).cac_by_channel, year)


def sales_with_customer(spark, data_dir):
    model = _model(spark, data_dir, ("txns", "customers"))
    return questions.transactions_with_customer(model.fact_transactions, model.dim_customers)


def revenue_per_segment(spark, data_dir):
    model = _model(spark, data_dir, ("txns", "customers"))
    joined = questions.transactions_with_customer(model.fact_transactions, model.dim_customers,
                                                  extra=("date_key",))
    return questions.revenue_by_segment(joined)


# ------------------------------------------------------------------ currency

def _sales_for_fx(spark, data_dir):
    model = _model(spark, data_dir, SALES)
    stg = staging.stg_transactions(model.raw["raw_transactions"], keep_currency=True)
    return fx_ops.sales_with_currency(stg)


def sales_at_current_rate(spark, data_dir):
    return fx_ops.fx_current_rate(_sales_for_fx(spark, data_dir), read_source(spark, data_dir, "currencies"))


def sales_at_daily_rate(spark, data_dir):
    conv = fx_ops.fx_historical_rate(_sales_for_fx(spark, data_dir),
                                     read_source(spark, data_dir, "daily_rates"))
    return conv.drop("currency_key")


def revenue_per_currency(spark, data_dir):
    conv = fx_ops.fx_historical_rate(_sales_for_fx(spark, data_dir),
                                     read_source(spark, data_dir, "daily_rates"))
    return fx_ops.usd_monthly_revenue(conv, read_source(spark, data_dir, "currencies"))


def revenue_from_moved_rates(spark, data_dir):
    return fx_ops.currency_effect(_sales_for_fx(spark, data_dir), read_source(spark, data_dir, "daily_rates"),
                                  read_source(spark, data_dir, "currencies"))


# ------------------------------------------------------------------ analysis

def _analysis(spark, data_dir, names=ALL_ANALYSIS, stored: bool = True) -> Analysis:
    """The analysis over the three KPI views.  The views are small monthly
    aggregates; computing them as three concurrent jobs and storing them is
    cheaper than planning all three pipelines inside every analysis plan."""
    return Analysis.of(_model(spark, data_dir, names), stored=stored)


def spend_share_by_category(spark, data_dir):
    return analysis.expense_category_share(_model(spark, data_dir, SPEND).monthly_expenses)


def recurring_revenue_share_by_plan(spark, data_dir):
    return analysis.mrr_plan_share(_model(spark, data_dir, SUBS).monthly_mrr)


def series_per_month(spark, data_dir):
    return _analysis(spark, data_dir).series


def series_trends(spark, data_dir):
    return _analysis(spark, data_dir).trends


def series_forecasts(spark, data_dir):
    return _analysis(spark, data_dir).forecasts


def series_forecast_errors(spark, data_dir):
    return analysis.forecast_backtest(_analysis(spark, data_dir).series)


def forecast_margin(spark, data_dir):
    return _analysis(spark, data_dir).margin


def analysis_digest(spark, data_dir):
    return _analysis(spark, data_dir).digest


def analysis_outlook(spark, data_dir):
    """The outlook; the projected margin and the digest are written beside it."""
    return pipeline.write_analysis(spark, _analysis(spark, data_dir), new_work_dir(spark, "outlook")).outlook


def revenue_trend_per_country(spark, data_dir):
    rev = _model(spark, data_dir, SALES).monthly_revenue.filter(F.col("country").isNotNull())
    return analysis.trend_stats(analysis.to_series(rev, "revenue_usd", ["country"]), ["country"])


def revenue_forecast_per_country(spark, data_dir):
    rev = _model(spark, data_dir, SALES).monthly_revenue.filter(F.col("country").isNotNull())
    return analysis.linear_forecast(analysis.to_series(rev, "revenue_usd", ["country"]), ["country"])


def recurring_revenue_forecast_per_plan(spark, data_dir):
    mrr = _model(spark, data_dir, SUBS).monthly_mrr.filter(F.col("plan").isNotNull())
    return analysis.linear_forecast(analysis.to_series(mrr, "mrr_usd", ["plan"]), ["plan"])


def spend_trend_per_category(spark, data_dir):
    exp = _model(spark, data_dir, SPEND).monthly_expenses.filter(F.col("category").isNotNull())
    return analysis.trend_stats(analysis.to_series(exp, "expenses_usd", ["category"]), ["category"])


def spend_forecast_per_category(spark, data_dir):
    exp = _model(spark, data_dir, SPEND).monthly_expenses.filter(F.col("category").isNotNull())
    return analysis.linear_forecast(analysis.to_series(exp, "expenses_usd", ["category"]), ["category"])


# ------------------------------------------------------------------ checks

def _check_model(spark, data_dir) -> FinanceModel:
    """The raw and mart tables the checks read, each computed and stored once
    as the warehouse build stores them."""
    return FinanceModel.from_sources(spark, data_dir).materialized_raw().materialized(MART_TABLES)


def uniqueness_checks(spark, data_dir):
    return checks.unique_checks(_check_model(spark, data_dir).check_tables())


def completeness_checks(spark, data_dir):
    return checks.not_null_checks(_check_model(spark, data_dir).check_tables())


def reference_checks(spark, data_dir):
    model = _model(spark, data_dir, ("txns", "payments", "expenses", "customers", "subscriptions"))
    model = model.materialized(("dim_customers", "fact_expenses", "fact_payments",
                                "fact_subscriptions", "fact_transactions"))
    tables = {n: model.table(n) for n in
              ("dim_date", "dim_customers", "fact_expenses", "fact_payments",
               "fact_subscriptions", "fact_transactions")}
    return checks.relationship_checks(tables)


def money_type_checks(spark, data_dir):
    """The types that the facts have as stored."""
    names = ("fact_expenses", "fact_payments", "fact_subscriptions", "fact_transactions")
    model = _model(spark, data_dir, ("txns", "payments", "expenses", "subscriptions")).materialized(names)
    tables = {n: model.table(n) for n in names}
    return checks.check_column_type(spark, tables)


def all_quality_checks(spark, data_dir):
    """Every declared check in report mode."""
    model = _check_model(spark, data_dir)
    return checks.quality_gate(spark, model.check_tables(), mode="report").results


# ------------------------------------------------------------------ anomalies

def unusual_expenses(spark, data_dir):
    model = _model(spark, data_dir, SPEND).materialized(("fact_expenses",))
    return anomaly_ops.expense_anomalies(model.fact_expenses)

"""Each report that SQL can state is compared with DuckDB over the same files."""

import os

import duckdb
import pytest

from ledgerflow import jobs
from ledgerflow.reference_sql import reference_queries
from tests.helpers import canonical

REPORTS = {
    "stg_customers": jobs.staged_customers, "stg_employees": jobs.staged_employees,
    "stg_expenses": jobs.staged_expenses, "stg_payments": jobs.staged_payments,
    "stg_subscriptions": jobs.staged_subscriptions, "stg_transactions": jobs.staged_transactions,
    "dim_customers": jobs.customer_dimension, "dim_employees": jobs.employee_dimension,
    "fact_expenses": jobs.expense_facts, "fact_payments": jobs.payment_facts,
    "fact_subscriptions": jobs.subscription_facts, "fact_transactions": jobs.transaction_facts,
    "monthly_revenue": jobs.revenue_per_month, "monthly_expenses": jobs.expenses_per_month,
    "monthly_mrr": jobs.recurring_revenue_per_month,
    "quarterly_new_customers": jobs.new_customers_labelled_by_quarter,
    "monthly_fcf": jobs.free_cash_flow_per_month, "cac_by_channel": jobs.acquisition_cost_per_channel,
    "dedup_transactions": jobs.deduplicated_transactions,
    "drop_negative_amounts": jobs.transactions_without_negatives,
    "coerce_dates": jobs.subscriptions_with_parsed_dates,
    "new_customers_by_quarter": jobs.new_customers_per_quarter,
    "mrr_for_month": jobs.recurring_revenue_in_month,
    "new_customers_in_quarter": jobs.new_customers_in_quarter,
    "category_spend_in_period": jobs.category_spend_to_month,
    "fcf_for_month": jobs.free_cash_flow_in_month, "top_revenue_country": jobs.top_country_by_revenue,
    "average_cac": jobs.mean_acquisition_cost, "transactions_with_customer": jobs.sales_with_customer,
    "revenue_by_segment": jobs.revenue_per_segment, "fx_current_rate": jobs.sales_at_current_rate,
    "fx_historical_rate": jobs.sales_at_daily_rate, "usd_monthly_revenue": jobs.revenue_per_currency,
    "expense_category_share": jobs.spend_share_by_category,
    "mrr_plan_share": jobs.recurring_revenue_share_by_plan, "monthly_series": jobs.series_per_month,
    "monthly_mrr_open_ended": jobs.recurring_revenue_open_ended,
    "null_profile": jobs.source_null_profile, "read_source_files": jobs.source_sizes,
    "check_unique": jobs.uniqueness_checks, "check_not_null": jobs.completeness_checks,
    "check_relationships": jobs.reference_checks,
    "churned_mrr": jobs.recurring_revenue_lost, "payments_coverage": jobs.sales_against_payments,
    "cohort_revenue": jobs.revenue_per_cohort, "headcount_cost": jobs.salaries_against_payroll,
    "supplier_concentration": jobs.spend_per_supplier, "receivables_aging": jobs.open_receivables,
    "currency_effect": jobs.revenue_from_moved_rates, "cac_payback": jobs.acquisition_cost_payback,
}
SQL = reference_queries()
TABLES = ("txns", "payments", "expenses", "customers", "employees", "subscriptions",
          "currencies", "daily_rates")


def data_sets():
    root = os.environ["TEST_DATA_DIR"]
    sets = [f"{root}/sf0.01"]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(f"{root}/odd"):
        sets.append(f"{root}/odd")
    elif os.path.isdir(odd):
        sets.append(odd)
    return sets


@pytest.fixture(scope="module", params=data_sets())
def duck(request):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{request.param}/{t}.parquet')")
    return request.param, con


@pytest.mark.parametrize("name", sorted(n for n in REPORTS if n in SQL))
def test_report_matches_sql(spark, duck, name):
    data_dir, con = duck
    expected = canonical(con.execute(SQL[name]).fetchall())
    got = canonical(REPORTS[name](spark, data_dir).collect())
    assert got == expected

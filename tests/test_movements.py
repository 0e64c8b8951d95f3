"""Month-to-month movements, the bridge from source to report, and the forecast backtest."""

from datetime import date

import pytest

from ledgerflow import jobs
from ledgerflow.operators import analysis, movements, reconcile
from ledgerflow.sources.schemas import EXPENSES

FACT = "subscription_key string, customer_key string, start_date_key int, end_date_key int, plan string, status string, monthly_price_usd double"


def test_movements_by_hand(spark):
    facts = spark.createDataFrame([
        ("1", "a", 20231115, 20240301, "P", "ACTIVE", 10.0),   # lost on 1 March ...
        ("2", "a", 20240210, None, "P", "PAUSED", 4.0),        # ... but a smaller one stays: contraction
        ("3", "b", 20240101, 20240201, "P", "ACTIVE", 7.0),    # new in January, lost in February
        ("4", None, 20230101, None, "P", "ACTIVE", 99.0),
        ("5", "c", None, 20240601, "P", "ACTIVE", 99.0),
        ("6", "d", 20230101, None, "P", "ACTIVE", None),
    ], FACT)
    rows = {r["month"]: tuple(r)[2:] for r in movements.mrr_movements(facts).collect()}
    assert sorted(rows) == list(range(1, 13))
    assert rows[1] == (10, 7, 0, 0, 0, 17, 1, 0)
    assert rows[2] == (17, 0, 0, 0, 7, 10, 0, 1)
    assert rows[3] == (10, 0, 0, 6, 0, 4, 0, 0)
    assert rows[12] == (4, 0, 0, 0, 0, 4, 0, 0)


def test_movements_add_up(spark, sf001):
    rows = sorted(jobs.recurring_revenue_movements(spark, sf001).collect())
    assert len(rows) == 12
    for r in rows:
        assert r.closing_mrr_usd == pytest.approx(
            r.opening_mrr_usd + r.new_mrr_usd + r.expansion_usd - r.contraction_usd - r.churned_mrr_usd)
    for before, after in zip(rows, rows[1:]):
        assert before.closing_mrr_usd == after.opening_mrr_usd


def test_bridge_by_hand(spark):
    rows = [(1, "2024-05-01", "p", "c", 5.0, "x")] * 3 + [
        (2, "2024-05-01", "p", "c", -2.0, "x"), (3, "2024-05-01", "p", "c", None, "x"), (4, "2024-05-01", "p", "c", float("nan"), "x"),
        (None, "2024-05-01", "p", "c", 8.0, "x"), (5, "2024-05-01", "p", "c", 0.0, "x"),
        (6, "N/A", "p", "c", 16.0, "x"), (7, "2023-12-31", "p", "c", 32.0, "x")]
    got = reconcile.source_to_kpi_bridge(spark.createDataFrame(rows, EXPENSES.schema), EXPENSES, "amount_usd")
    assert {r.stage: (r.row_count, r.amount_usd) for r in got.collect()} == {
        "received": (10, 69.0), "repeats": (2, 10.0), "amount_rule": (3, -2.0), "rejected": (2, 8.0),
        "undated": (1, 16.0), "outside_calendar": (1, 32.0), "reported": (1, 5.0)}
    empty = reconcile.source_to_kpi_bridge(spark.createDataFrame([], EXPENSES.schema), EXPENSES, "amount_usd")
    assert {(r.row_count, r.amount_usd) for r in empty.collect()} == {(0, 0.0)} and empty.count() == 7


def test_bridge_ends_at_the_reported_figures(spark, sf001):
    rows = jobs.received_against_reported(spark, sf001).collect()
    for table, kpi, column in (("txns", jobs.revenue_per_month, "revenue_usd"), ("expenses", jobs.expenses_per_month, "expenses_usd")):
        stages = {r.stage: r for r in rows if r.table_name == table}
        received = stages.pop("received")
        assert received.row_count == sum(r.row_count for r in stages.values())
        assert received.amount_usd == pytest.approx(sum(r.amount_usd for r in stages.values()))
        assert stages["reported"].amount_usd == pytest.approx(sum(r[column] for r in kpi(spark, sf001).collect()))


def test_backtest_by_hand(spark):
    months = [("s", date(2024, m, 1), v) for m, v in ((1, 100.0), (2, 200.0), (3, 600.0), (4, 900.0))]
    short = [("t", date(2024, m, 1), 1.0) for m in (1, 2, 3)]
    rows = analysis.forecast_backtest(spark.createDataFrame(months + short, "series string, period date, value double")).collect()
    assert len(rows) == 1
    assert tuple(rows[0])[:3] == ("s", 1, 1)
    assert tuple(rows[0])[3:] == pytest.approx((100.0, -100.0, 100 / 9))


def test_payback_averages_over_cohorts_old_enough(spark):
    customers = spark.createDataFrame(
        [(f"j{i}", "ADS", 20240110) for i in range(10)] + [(f"d{i}", "ADS", 20241201) for i in range(10)] + [("n", None, 20241105), (None, "ADS", 20240110)],
        "customer_key string, acquisition_channel string, registration_date_key int")
    sales = spark.createDataFrame([("j1", 20240131, 100.0), ("j2", 20240201, 50.0), ("d1", 20241231, 300.0), ("d2", 20240301, 999.0), ("n", 20241201, 7.0)],
                                  "customer_key string, date_key int, total_usd double")
    costs = spark.createDataFrame([(2024, "ADS", 25.0), (2023, None, 1.0)], "year int, acquisition_channel string, cac_usd double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in movements.cac_payback(customers, sales, costs).collect()}
    assert got == {("ADS", 0): (20.0, 25.0, False)} | {("ADS", n): (25.0, 25.0, True) for n in range(1, 12)} | {
        (None, 0): (0.0, None, None), (None, 1): (7.0, None, None)}

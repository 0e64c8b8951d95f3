"""Recurring revenue over month bits, against counting month by month in Python."""

import random
from datetime import date

from ledgerflow import jobs
from ledgerflow.operators import kpis
from ledgerflow.operators.reconcile import headcount_cost
from tests.helpers import canonical
from tests.test_plans import plan_text

SUBSCRIPTION = ("subscription_key string, customer_key string, start_date_key int, end_date_key int, plan string, status string, "
                "monthly_price_usd double")


def month_by_month(subscriptions, customers, first, last):
    rows = {}
    for year in range(first.year, last.year + 1):
        for month in range(1, 13):
            day = year * 10000 + month * 100 + 1
            if not first <= date(year, month, 1) <= last:
                continue
            for key, customer, start, end, plan, status, price in subscriptions:
                if status != "ACTIVE" or start is None or start > day or (end is not None and end <= day):
                    continue
                for known, country in customers:
                    if known == customer and customer is not None:
                        keys, prices = rows.setdefault((year, month, country, plan), (set(), []))
                        keys.add(key)
                        prices += [price] if price is not None else []
    return [(*group, len(keys - {None}), sum(prices) if prices else None) for group, (keys, prices) in rows.items()]


def check(spark, subscriptions, customers, first, last):
    got = kpis.monthly_mrr(spark.createDataFrame(subscriptions, SUBSCRIPTION),
                           spark.createDataFrame(customers, "customer_key string, country string"), first, last)
    assert canonical(got.collect()) == canonical(month_by_month(subscriptions, customers, first, last))


def test_repeated_keys_and_long_calendars(spark):
    rng = random.Random(3)

    def day():
        return rng.choice([None, rng.randrange(2022, 2027) * 10000 + rng.randrange(1, 13) * 100 + rng.choice([1, 2, 15, 28])])

    # One subscription may come with several spans, prices and plans, and one customer with several countries.
    subscriptions = [(rng.choice([None, *"abcdefgh"]), rng.choice([None, "1", "2", "3", "9"]), day(), day(), rng.choice([None, "P", "Q"]),
                      rng.choice(["ACTIVE", "ACTIVE", "PAUSED"]), rng.choice([None, 10.0, 0.1])) for _ in range(300)]
    customers = [("1", "X"), ("1", "Y"), ("2", None), ("3", "X"), (None, "Z")]
    for first, last in ((date(2024, 1, 1), date(2024, 12, 31)), (date(2023, 2, 5), date(2025, 6, 30)), (date(2024, 3, 1), date(2024, 3, 31))):
        check(spark, subscriptions, customers, first, last)


def test_months_spread_only_after_the_last_large_shuffle(spark, sf0001):
    for job in (jobs.recurring_revenue_per_month, jobs.recurring_revenue_open_ended):
        lines = plan_text(job(spark, sf0001)).splitlines()
        spread = next(i for i, line in enumerate(lines) if "Generate explode" in line)
        # The plan lists the last step first: the month rows come from an aggregate by sets of months, which comes from two shuffles.
        assert sum("Exchange" in line for line in lines[:spread]) <= 1
        assert "bits" in next(line for line in lines[spread:] if "HashAggregate" in line)


def test_salaries_of_second_rows_count_in_their_month(spark):
    employees = spark.createDataFrame([("1", "A", 100.0, "X", 20240115), ("1", "A", 200.0, "X", 20240503), ("2", "A", 50.0, "X", None)],
                                      "employee_key string, area string, salary_usd double, country string, hire_date_key int")
    expenses = spark.createDataFrame([(2024, 2, "X", "PAYROLL", 7.0)], "year int, month int, country string, category string, expenses_usd double")
    rows = {r.month: (r.headcount, r.salaries_usd, r.payroll_expenses_usd) for r in headcount_cost(employees, expenses).collect()}
    assert rows == {m: (1, 100.0 if m < 5 else 300.0, 7.0 if m == 2 else 0.0) for m in range(1, 13)}

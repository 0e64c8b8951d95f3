"""Hand-worked examples of what customers owe, how spend depends on suppliers, and restated figures."""

from ledgerflow.operators.analysis import supplier_concentration
from ledgerflow.operators.reconcile import receivables_aging, restated_figures


def test_receivables_by_age(spark):
    sales = spark.createDataFrame([
        ("1", "A", 20241231, 100.0), ("1", "B", 20241001, 20.0),  # one sale in two rows: the earlier date and smaller customer count
        ("2", "A", 20241201, 50.0), ("3", None, 20241130, 7.0), ("4", "C", 20231101, 9.0), ("5", "C", 20240101, 5.0), ("6", "C", 20250102, 5.0), ("7", "C", None, 5.0),
    ], "transaction_key string, customer_key string, date_key int, total_usd double")
    payments = spark.createDataFrame([
        ("1", None, 20.0), ("1", 20250101, 99.0), ("2", 20241231, 20.0), ("2", 20241231, 20.0), ("5", 20240102, 50.0), (None, 20240102, 1.0), ("4", 20240102, 8.999),
    ], "transaction_key string, payment_date_key int, amount_usd double")
    got = {r.customer_key: tuple(r)[1:] for r in receivables_aging(sales, payments).collect()}
    assert got == {"A": (2, 110.0, 10.0, 0.0, 0.0, 100.0), None: (1, 7.0, 0.0, 7.0, 0.0, 0.0)}


def test_supplier_shares(spark):
    rows = [("A", "LEGAL", 20240105, 50.0), ("A", "LEGAL", 20241231, 10.0), ("B", "LEGAL", 20240601, 20.0), ("A", "CLOUD", 20240101, 20.0),
            ("A", "CLOUD", 20250101, 999.0), ("A", "CLOUD", None, 999.0), (None, None, 20240301, 100.0)]
    table = spark.createDataFrame(rows, "provider string, category string, date_key int, amount_usd double")
    got = {(r.provider, r.category): (r.spend_usd, r.category_pct, r.year_pct) for r in supplier_concentration(table).collect()}
    assert got == {("A", "LEGAL"): (60.0, 75.0, 30.0), ("B", "LEGAL"): (20.0, 25.0, 10.0), ("A", "CLOUD"): (20.0, 100.0, 10.0), (None, None): (100.0, 100.0, 50.0)}


def test_restated_cells(spark):
    def views(revenue, expenses):
        return {"monthly_revenue": spark.createDataFrame(revenue, "year int, month int, country string, revenue_usd double"),
                "monthly_expenses": spark.createDataFrame(expenses, "year int, month int, country string, category string, expenses_usd double"),
                "monthly_mrr": spark.createDataFrame([], "year int, month int, country string, plan string, mrr_usd double")}

    before = views([(2024, 1, "X", 1.0), (2024, 2, None, 2.0), (2024, 3, "X", 3.0), (2024, 4, "X", None)], [(2024, 1, "X", None, 5.0)])
    after = views([(2024, 1, "X", 1.004), (2024, 2, None, 2.5), (2024, 5, "X", 4.0)], [(2024, 1, "X", None, 5.0), (2024, 1, "X", "CLOUD", 6.0)])
    assert sorted(map(tuple, restated_figures(before, after).collect()), key=str) == sorted([
        ("monthly_revenue", 2024, 2, None, None, 2.0, 2.5), ("monthly_revenue", 2024, 3, "X", None, 3.0, None),
        ("monthly_revenue", 2024, 5, "X", None, None, 4.0), ("monthly_expenses", 2024, 1, "X", "CLOUD", None, 6.0)], key=str)
    assert restated_figures(after, after).isEmpty()

import pytest

from ledgerflow.operators import checks


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("c",), ("c",), (None,), (None,)], "k string")
    assert checks.check_unique(df, "t", "k").first().failures == 2


def test_not_null_and_relationships(spark):
    child = spark.createDataFrame([("1", 20240101), ("2", 20250101), ("3", None), ("4", 20250101)],
                                  "k string, date_key int")
    parent = spark.createDataFrame([(20240101,)], "date_key int")
    assert checks.check_not_null(child, "t", ["date_key"]).first().failures == 1
    r = checks.check_relationship(child, "t", "date_key", parent, "date_key").first()
    assert (r.failures, r.passed) == (2, False)


def test_suite_has_sixty_checks_and_gate_modes(spark, sf0001):
    from ledgerflow.plans.model import FinanceModel
    model = FinanceModel.from_sources(spark, sf0001)
    gate = checks.quality_gate(spark, model.check_tables(), mode="report")
    rows = gate.results.collect()
    assert len(rows) == 60
    assert len({(r.table_name, r.column_name, r.check_name) for r in rows}) == 60
    assert all(r.passed == (r.failures == 0) for r in rows)
    types = [r for r in rows if r.check_name == "type_real"]
    assert len(types) == 5 and all(r.passed for r in types)
    if gate.failed:
        with pytest.raises(checks.QualityGateError):
            checks.quality_gate(spark, model.check_tables(), mode="strict")


def test_orphans_match_relationship_failures(spark, sf0001):
    from ledgerflow.plans.model import FinanceModel
    model = FinanceModel.from_source(spark, sf0001, ("txns", "payments", "expenses", "customers",
                                                     "subscriptions"))
    tables = {n: model.table(n) for n in ("dim_date", "dim_customers", "fact_expenses", "fact_payments",
                                          "fact_subscriptions", "fact_transactions")}
    failures = {(r.table_name, r.column_name): r.failures
                for r in checks.relationship_checks(tables).collect()}
    orphan_counts = {}
    for r in checks.orphan_fact_rows(tables).collect():
        orphan_counts[(r.table_name, r.column_name)] = orphan_counts.get((r.table_name, r.column_name), 0) + 1
    assert {k: v for k, v in failures.items() if v} == orphan_counts

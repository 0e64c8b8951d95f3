"""Warehouses with unified labels and with pseudonyms report what their originals report."""

import hmac

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import pseudonyms, unify
from ledgerflow.plans import pipeline
from ledgerflow.plans.model import KPI_VIEWS, MART_TABLES, STAGING_TABLES, FinanceModel
from ledgerflow.sources.sinks import read_table, write_tables
from tests.helpers import canonical


def test_spelling_with_most_rows_wins(spark):
    rows = {name: [] for name in unify.LABELS}
    rows["stg_customers"] = [("PERÚ", "ADS", None), ("PERU", "ADS ", "SMB"), (None, "A DS", "SMB"), (" PERÚ ", None, "")]
    rows["stg_transactions"] = [("PERU",), ("PERU",), ("PERÚ",), ("PERÚ",), ("PERÚ",), ("CHILE ",)]
    staging = {name: spark.createDataFrame(rows[name], ", ".join(f"{c} string" for c in labels)) for name, labels in unify.LABELS.items()}
    found = unify.label_spellings(staging)
    assert {(r.label, r.spelling): (r.unified, r.row_count) for r in found.collect()} == {
        ("country", "PERÚ"): ("PERÚ", 4), ("country", "PERU"): ("PERÚ", 3), ("country", " PERÚ "): ("PERÚ", 1),
        ("country", "CHILE "): ("CHILE ", 1),
        ("acquisition_channel", "ADS"): ("ADS", 1), ("acquisition_channel", "ADS "): ("ADS", 1), ("acquisition_channel", "A DS"): ("A DS", 1),
        ("segment", "SMB"): ("SMB", 2), ("segment", ""): ("", 1)}
    unified = unify.with_unified_labels(staging["stg_customers"], unify.LABELS["stg_customers"], found)
    assert canonical(unified.collect()) == canonical([("PERÚ", "ADS", None), ("PERÚ", "ADS", "SMB"), (None, "A DS", "SMB"), ("PERÚ", None, "")])


@pytest.fixture(scope="module")
def warehouse(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("derived"))
    model = FinanceModel.from_sources(spark, sf0001)
    write_tables({name: model.table(name) for name in STAGING_TABLES + MART_TABLES}, f"{folder}/warehouse")
    return folder


def test_unified_warehouse(spark, warehouse):
    pipeline.publish_stored_views(spark, f"{warehouse}/warehouse")
    totals = [F.sum(F.col(c).cast("decimal(28,4)")) for c in ("revenue_usd", "expenses_usd")]
    before = [spark.table(view).agg(total).first()[0] for view, total in zip(("monthly_revenue", "monthly_expenses"), totals)]
    split = spark.table("monthly_revenue").count()
    spellings = pipeline.unify_labels(spark, f"{warehouse}/warehouse", f"{warehouse}/unified")
    assert [spark.table(view).agg(total).first()[0] for view, total in zip(("monthly_revenue", "monthly_expenses"), totals)] == before
    assert spark.table("monthly_revenue").count() < split
    assert spellings.where("spelling <> unified").count() > 0
    views = {view: canonical(spark.table(view).collect()) for view in KPI_VIEWS}
    again = pipeline.unify_labels(spark, f"{warehouse}/unified", f"{warehouse}/again")
    assert again.where("spelling <> unified").isEmpty()
    assert {view: canonical(spark.table(view).collect()) for view in KPI_VIEWS} == views


def test_pseudonymized_copy(spark, warehouse):
    secret = "a made-up secret for this test, longer than one block of the hash function"
    pipeline.publish_stored_views(spark, f"{warehouse}/warehouse")
    views = {view: canonical(spark.table(view).collect()) for view in KPI_VIEWS}
    counts = canonical(pipeline.pseudonymized_copy(spark, f"{warehouse}/warehouse", f"{warehouse}/copy", secret).collect())
    assert {view: canonical(spark.table(view).collect()) for view in KPI_VIEWS} == views
    originals = {name: read_table(spark, f"{warehouse}/warehouse", name) for name in pseudonyms.ID_COLUMNS}
    assert len(counts) == 9 and counts == canonical(pseudonyms.id_counts(originals).collect())

    sales, copied = originals["fact_transactions"], read_table(spark, f"{warehouse}/copy", "fact_transactions")

    def renamed(kind, value):
        return value and hmac.new(secret.encode(), f"{kind}:{value}".encode(), "sha256").hexdigest()

    expected = [(renamed("transaction_key", r[0]), renamed("customer_key", r[1]), *r[2:]) for r in sales.collect()]
    assert canonical(copied.collect()) == canonical(expected)


def test_secret_stays_out_of_plans(spark):
    table = spark.createDataFrame([("1",), (None,)], "employee_key string")
    hidden = pseudonyms.pseudonymized(table, ("employee_key",), "made-up secret")
    hidden.collect()
    plan = hidden._jdf.queryExecution().toString()
    inner, outer = pseudonyms.hmac_keys("made-up secret")
    assert not [k for k in (inner, outer) if k[:8].hex() in plan.lower() or k[:8].decode("latin-1") in plan]
    assert "made-up secret" not in plan
    with pytest.raises(ValueError):
        pseudonyms.pseudonymized(table, ("employee_key",), "")


def test_rows_move_with_their_short_ids(spark):
    table = spark.createDataFrame([("1", 5.0), (None, 6.0)], "employee_key string, salary_usd double")
    plan = pseudonyms.pseudonymized(table, ("employee_key",), "made-up secret")._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange")[:2]
    assert "AS employee_key" in after and "AS employee_key" not in before

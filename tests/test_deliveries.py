"""A warehouse fed by deliveries holds the same rows as one built at once."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import checks
from ledgerflow.operators.cleaning import clean_source, dedup_in_ranges, dedup_rows
from ledgerflow.plans import pipeline
from ledgerflow.plans.model import KPI_VIEWS, MART_TABLES, STAGING_TABLES, Analysis
from ledgerflow.sources.readers import read_sources
from ledgerflow.sources.schemas import CUSTOMERS, EXPENSES, FINANCE_SOURCES
from ledgerflow.sources.sinks import Draft, read_table
from tests.helpers import canonical
from tests.test_plans import plan_text


def contents(spark, raw_dir, warehouse_dir):
    tables = {s.raw_table: read_table(spark, raw_dir, s.raw_table) for s in FINANCE_SOURCES}
    tables |= {n: read_table(spark, warehouse_dir, n) for n in STAGING_TABLES + MART_TABLES}
    tables |= {v: spark.table(v) for v in KPI_VIEWS}
    return {name: canonical(df.select(*sorted(df.columns)).collect()) for name, df in tables.items()}


def test_deliveries_equal_one_build(spark, sf0001, scratch):
    sources = read_sources(spark, sf0001)
    # No negative amount comes first, so the later ones remove rows that were kept.
    def early(spec):
        amounts = [F.coalesce(F.col(c) >= 0, F.lit(True)) for c in spec.amount_columns]
        test = F.coalesce(F.col(spec.id_column) % 3 != 0, F.lit(True))
        for a in amounts:
            test = test & a
        return test

    first = {s.name: sources[s.name].where(early(s)) for s in FINANCE_SOURCES}
    second = {s.name: sources[s.name].where(~early(s)).unionByName(first[s.name].limit(20)) for s in FINANCE_SOURCES}
    standing = [f"{scratch}/standing/warehouse"] * 2
    pipeline.add_delivery(spark, first, f"{scratch}/standing", "2024-01")
    before = contents(spark, *standing)
    digest = canonical(pipeline.add_delivery(spark, second, f"{scratch}/standing", "2024-02").digest.collect())
    after = contents(spark, *standing)
    again = canonical(pipeline.add_delivery(spark, second, f"{scratch}/standing", "2024-02").digest.collect())
    assert contents(spark, *standing) == after and again == digest

    at_once = canonical(pipeline.full_refresh(spark, sf0001, f"{scratch}/once").digest.collect())
    assert contents(spark, f"{scratch}/once/raw", f"{scratch}/once/warehouse") == after
    assert at_once == digest

    with pytest.raises(KeyError, match="2023-12"):
        pipeline.restore_delivery(spark, f"{scratch}/standing", "2023-12")
    pipeline.restore_delivery(spark, f"{scratch}/standing", "2024-01")
    assert contents(spark, *standing) == before != after
    assert canonical(pipeline.restore_delivery(spark, f"{scratch}/standing", "2024-02").digest.collect()) == digest
    assert contents(spark, *standing) == after


def test_a_delivery_rewrites_only_its_periods(spark, sf0001, scratch):
    sources = read_sources(spark, sf0001)
    pipeline.add_delivery(spark, sources, scratch, "first")
    before = Draft(spark, f"{scratch}/warehouse").tables
    # One made-up sale in March and nothing else.
    sale = spark.createDataFrame([(10 ** 9, 1, "PRD-00001", "2024-03-09", "Chile", 1, 5.0, 5.0, 1, 5.0)], sources["txns"].schema)
    pipeline.add_delivery(spark, {name: sale if name == "txns" else df.limit(0) for name, df in sources.items()}, scratch, "second")
    after = Draft(spark, f"{scratch}/warehouse").tables
    for table, was in before.items():
        lost = [part for part in was["parts"] if part not in after[table]["parts"]]
        gained = [part for part in after[table]["parts"] if part not in was["parts"]]
        if table in ("received_txns", "raw_transactions", "stg_transactions", "fact_transactions"):
            assert not lost and [part.split("/")[-1] for part in gained] == ["period=202403"], table
            assert Draft(spark, f"{scratch}/warehouse")._read(table, gained).count() == 1, table
        elif table not in ("amounts_txns", "quality_checks"):
            assert not lost, table


def test_what_a_delivery_leaves_alone_is_not_computed_again(spark, sf0001, scratch, monkeypatch):
    sources = read_sources(spark, sf0001)
    first = canonical(pipeline.add_delivery(spark, sources, scratch, "first").digest.collect())
    run = {"checks": set(), "views": []}
    unique, written = checks.check_unique, Draft.write
    monkeypatch.setattr(checks, "check_unique", lambda df, table, column: run["checks"].add(table) or unique(df, table, column))
    monkeypatch.setattr(Draft, "write", lambda self, frames, *a: run["views"].extend(n for n in frames if n.startswith(KPI_VIEWS)) or written(self, frames, *a))
    # One made-up expense without a category, whose id is taken.
    spent = spark.createDataFrame([(1, "2024-03-09", "Paper & Co", None, 5.0, "Chile")], EXPENSES.schema)
    second = pipeline.add_delivery(spark, {name: spent if name == "expenses" else df.limit(0) for name, df in sources.items()}, scratch, "second")
    assert run["checks"] == {"raw_expenses", "fact_expenses"}
    assert [name.rsplit("_", 1)[0] for name in run["views"]] == ["monthly_expenses"]

    draft = Draft(spark, f"{scratch}/warehouse")
    tables = {name: draft.read(name) for name in [s.raw_table for s in FINANCE_SOURCES] + list(MART_TABLES)}
    results = canonical(draft.read("quality_checks").collect())
    assert len(results) == 60 and results == canonical(checks.quality_checks(spark, tables).collect())
    assert results != canonical(Draft(spark, draft.root, "first").read("quality_checks").collect())

    # From here on the facts are not needed for a digest.
    monkeypatch.setattr(Analysis, "of", None)
    assert canonical(pipeline.digest_after(spark, scratch).collect()) == canonical(second.digest.collect()) != first
    assert canonical(pipeline.restore_delivery(spark, scratch, "first").digest.collect()) == first


def test_tables_stay_as_they_were_after_a_failed_write(spark, scratch):
    good = spark.range(5).withColumn("period", (F.col("id") % 2).cast("int"))
    draft = Draft(spark, scratch)
    draft.write({"a": good, "b": good.drop("period")})
    draft.publish("good")
    bad = good.withColumn("id", F.expr("if(id = 3, raise_error('made to fail'), id)").cast("long"))
    draft = Draft(spark, scratch)
    with pytest.raises(Exception, match="made to fail"):
        draft.write({"b": good.limit(1).drop("period"), "a": bad})
    assert read_table(spark, scratch, "a").count() == read_table(spark, scratch, "b").count() == 5
    late, early = Draft(spark, scratch), Draft(spark, scratch)
    for turn in (early, late):
        turn.write({"a": good.where("id = 1")}, {"a": [1]})
    early.publish()
    with pytest.raises(RuntimeError, match="another run"):
        late.publish()
    assert sorted(r.id for r in read_table(spark, scratch, "a").collect()) == [0, 1, 2, 4]
    assert read_table(spark, scratch, "a").columns == ["id"] and Draft(spark, scratch, "good").read("a").count() == 5
    with pytest.raises(FileNotFoundError, match="'c'"):
        read_table(spark, scratch, "c")


def test_a_month_of_a_view_reads_the_files_of_that_month(spark, sf0001, scratch):
    pipeline.full_refresh(spark, sf0001, scratch)
    for view, fact in (("monthly_revenue", "fact_transactions"), ("monthly_expenses", "fact_expenses")):
        march = spark.table(view).where("year = 2024 AND month = 3")
        assert march.count() > 0 and "PartitionFilters: [isnotnull(period" in plan_text(march)
        files = Draft(spark, f"{scratch}/warehouse").read(fact).where("period = 202403").select(F.input_file_name()).distinct().collect()
        assert {f[0].split("/")[-2] for f in files} == {"period=202403"}


# Made-up expenses with repeats, missing ids and dates, and amounts that are not numbers.
SPENT = [(i, d, "Paper & Co", "Office", a, None) for i in (1, 2, None) for d in ("2024-03-09", "N/A", None) for a in (5.0, None, float("nan"))]


def test_received_rows_are_shuffled_once(spark):
    rows = spark.createDataFrame(SPENT * 2, EXPENSES.schema)
    once = dedup_in_ranges(rows, EXPENSES)
    assert plan_text(once).count("Exchange ") == 1
    assert canonical(once.collect()) == canonical(dedup_rows(rows).collect()) == canonical(SPENT)


def test_only_hashes_of_stored_rows_are_moved(spark):
    stored = spark.createDataFrame(SPENT, EXPENSES.schema)
    # The same values as in a stored row, but in other columns.
    moved = [(1, "2024-03-09", "Paper & Co", None, 5.0, "Office"), (None, None, "Paper & Co", None, None, "Office")]
    new = pipeline._not_in(spark.createDataFrame(SPENT + moved * 2, EXPENSES.schema), stored, "expense_id")
    assert re.search(r"Project \[coalesce\(expense_id\S* 0\) AS _id\S* xxhash64\(.*\) AS _hash#\w+\]\n", plan_text(new))
    assert canonical(new.collect()) == canonical(moved)


def test_ingested_rows_are_shuffled_once(spark, sf0001):
    customers = read_sources(spark, sf0001)["customers"]
    cleaned = clean_source(customers, CUSTOMERS, in_ranges=True)
    assert plan_text(cleaned).count("Exchange ") == 1
    assert canonical(cleaned.collect()) == canonical(clean_source(customers, CUSTOMERS).collect())

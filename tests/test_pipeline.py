import os
import shutil

import pytest

from ledgerflow.operators.checks import QualityGateError
from ledgerflow.plans import pipeline
from ledgerflow.sources.readers import read_csv_source, read_sources
from ledgerflow.sources.schemas import FINANCE_SOURCES
from ledgerflow.sources.sinks import read_table


def test_missing_folder_and_source_are_named(spark, scratch, sf0001):
    with pytest.raises(FileNotFoundError, match="folder"):
        read_sources(spark, f"{scratch}/nowhere")
    partial = f"{scratch}/partial"
    os.makedirs(partial)
    for spec in FINANCE_SOURCES:
        if spec.name != "subscriptions":
            shutil.copy(f"{sf0001}/{spec.name}.parquet", partial)
    with pytest.raises(FileNotFoundError, match="subscriptions"):
        read_sources(spark, partial)
    raw_dir = f"{scratch}/raw"
    with pytest.raises(FileNotFoundError, match="subscriptions"):
        pipeline.ingest_raw_tables(spark, partial, raw_dir)
    assert not os.path.exists(raw_dir)


def test_ingest_is_idempotent(spark, scratch, sf0001):
    raw_dir = f"{scratch}/raw"
    first = sorted(pipeline.ingest_raw_tables(spark, sf0001, raw_dir).row_counts.collect())
    snapshot = {s.raw_table: sorted(map(tuple, read_table(spark, raw_dir, s.raw_table).collect()),
                                    key=str) for s in FINANCE_SOURCES}
    second = sorted(pipeline.ingest_raw_tables(spark, sf0001, raw_dir).row_counts.collect())
    assert first == second and len(first) == 6
    for s in FINANCE_SOURCES:
        again = sorted(map(tuple, read_table(spark, raw_dir, s.raw_table).collect()), key=str)
        assert again == snapshot[s.raw_table]
    schema = read_table(spark, raw_dir, "raw_transactions").schema
    assert [f.name for f in schema.fields] == [f.name for f in FINANCE_SOURCES[0].schema.fields]
    assert schema["date"].dataType.typeName() == "timestamp_ntz"


def test_warehouse_strict_mode_stops_before_views(spark, scratch, sf0001):
    raw_dir = f"{scratch}/raw"
    pipeline.ingest_raw_tables(spark, sf0001, raw_dir)
    for view in ("monthly_revenue", "monthly_fcf"):
        spark.catalog.dropTempView(view)
    with pytest.raises(QualityGateError):
        pipeline.warehouse_build(spark, raw_dir, f"{scratch}/wh", mode="strict")
    assert not spark.catalog.tableExists("monthly_fcf")
    assert read_table(spark, f"{scratch}/wh", "quality_checks").count() == 60
    result = pipeline.warehouse_build(spark, raw_dir, f"{scratch}/wh", mode="report")
    counts = {r.table_name: r.row_count for r in result.row_counts.collect()}
    assert len(counts) == 19 and counts["dim_date"] == 366
    assert spark.sql("SELECT count(*) AS n FROM monthly_fcf").first().n == counts["monthly_fcf"]


def test_full_refresh_rerun_gives_same_rows(spark, scratch, sf0001):
    from ledgerflow import jobs
    first = sorted(pipeline.full_refresh(spark, sf0001, scratch).outlook.collect())
    second = sorted(pipeline.full_refresh(spark, sf0001, scratch).outlook.collect())
    assert first == second
    assert first == sorted(jobs.analysis_outlook(spark, sf0001).collect())


def test_csv_export_reads_by_name(spark, scratch):
    path = f"{scratch}/expenses.csv"
    # Columns deliberately out of order; values made up for the test.
    with open(path, "w") as fh:
        fh.write("amount_usd,category,expense_id,date,provider,country\n")
        fh.write("12.5,Cloud,7,2024-01-02,Acme,Chile\n")
        fh.write("NA,Legal,8,not a date,Acme,Chile\n")
    rows = read_csv_source(spark, scratch, "expenses").orderBy("expense_id").collect()
    assert rows[0].expense_id == 7 and rows[0].amount_usd == 12.5 and rows[0].category == "Cloud"
    assert rows[1].amount_usd is None and rows[1].date == "not a date"


def test_failed_step_stops_later_steps(spark, scratch, sf0001):
    partial = f"{scratch}/partial"
    os.makedirs(partial)
    for spec in FINANCE_SOURCES[:-1]:
        shutil.copy(f"{sf0001}/{spec.name}.parquet", partial)
    with pytest.raises(FileNotFoundError):
        pipeline.full_refresh(spark, partial, f"{scratch}/run")
    assert not os.path.exists(f"{scratch}/run/warehouse")
    assert not os.path.exists(f"{scratch}/run/analysis")


def test_csv_exports_ingest_like_parquet(spark, scratch, sf0001):
    import pandas as pd
    csv_dir = f"{scratch}/csv"
    os.makedirs(csv_dir)
    for spec in FINANCE_SOURCES:
        pd.read_parquet(f"{sf0001}/{spec.name}.parquet").to_csv(f"{csv_dir}/{spec.name}.csv", index=False)
    from_csv = pipeline.ingest_raw_tables(spark, csv_dir, f"{scratch}/raw_csv", fmt="csv")
    from_parquet = pipeline.ingest_raw_tables(spark, sf0001, f"{scratch}/raw_pq")
    assert sorted(from_csv.row_counts.collect()) == sorted(from_parquet.row_counts.collect())
    for spec in FINANCE_SOURCES:
        rows = [read_table(spark, f"{scratch}/{raw}", spec.raw_table) for raw in ("raw_csv", "raw_pq")]
        assert rows[0].exceptAll(rows[1]).isEmpty() and rows[1].exceptAll(rows[0]).isEmpty(), spec.name


def test_ingest_audit_equals_standalone_audit(spark, scratch, sf001):
    from ledgerflow import jobs
    result = pipeline.ingest_raw_tables(spark, sf001, f"{scratch}/raw")
    assert sorted(result.audit.collect()) == sorted(jobs.source_cleaning_audit(spark, sf001).collect())


def test_csv_quoted_text_round_trips(spark, scratch):
    import pandas as pd
    # Provider names made up for the test, with commas, quotes and accents.
    frame = pd.DataFrame({
        "expense_id": [1, 2], "date": ["2024-05-01", "2024-05-02"],
        "provider": ['Cóndor, "Datos" S.A.', "Logística Norte SpA"],
        "category": ["Cloud", "Legal"], "amount_usd": [10.5, 20.25], "country": ["Chile", "Perú"]})
    frame.to_csv(f"{scratch}/expenses.csv", index=False)
    rows = read_csv_source(spark, scratch, "expenses").orderBy("expense_id").collect()
    assert [r.provider for r in rows] == list(frame.provider)
    assert [r.amount_usd for r in rows] == [10.5, 20.25]


def test_reading_unpublished_views_names_them(spark):
    from ledgerflow.plans.model import Analysis
    for view in ("monthly_revenue", "monthly_expenses", "monthly_mrr"):
        spark.catalog.dropTempView(view)
    with pytest.raises(RuntimeError, match="monthly_revenue"):
        Analysis.from_views(spark)

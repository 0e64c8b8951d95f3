"""Inputs must not lose values on their way in, and large totals must stay exact.

The files and rows are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_date_text
from ledgerflow.functions.money import money_sum
from ledgerflow.operators import analysis
from ledgerflow.operators.anomalies import expense_anomalies
from ledgerflow.sources.readers import read_csv_source
from ledgerflow.streaming.streams import stream_dedup_transactions
from ledgerflow.sources.schemas import TRANSACTIONS


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


HEAD = "expense_id,date,provider,category,amount_usd,country\n"


def test_whole_numbers_with_zero_fraction(spark, scratch):
    write(f"{scratch}/expenses.csv", HEAD + "9007199254740993.0,2024-01-01,P,C,1.5, Chile \n1.5,2024-01-01,P,C,2,X\n")
    rows = sorted(read_csv_source(spark, scratch, "expenses").collect(), key=lambda r: r.amount_usd)
    assert [(r.expense_id, r.country) for r in rows] == [(9007199254740993, " Chile "), (None, "X")]


def test_quoted_line_breaks(spark, scratch):
    write(f"{scratch}/expenses.csv", HEAD + '1,2024-01-01,"Two\nlines",C,1.5,Chile\n')
    assert [r.provider for r in read_csv_source(spark, scratch, "expenses", multi_line=True).collect()] == ["Two\nlines"]


def test_missing_column_is_named(spark, scratch):
    write(f"{scratch}/expenses.csv", "expense_id,date\n1,2024-01-01\n")
    with pytest.raises(ValueError, match="amount_usd"):
        read_csv_source(spark, scratch, "expenses")


def test_date_with_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "d string").select(parse_date_text("d").alias("d")).collect()
    assert [r.d for r in rows] == [None, datetime.datetime(2024, 1, 1)]


def test_totals_beyond_64_bits(spark):
    rows = spark.createDataFrame([(4e15,)] * 500 + [(0.00000001,)], "x double")
    assert rows.agg(money_sum("x")).first()[0] == 2e18


def test_stream_takes_both_zeros_as_one_value(spark, scratch):
    row = {"transaction_id": 1, "total_usd": 0.0}
    rows = [tuple(row.get(n) if n != "total_usd" else v for n in TRANSACTIONS.schema.names) for v in (0.0, -0.0)]
    spark.createDataFrame(rows, TRANSACTIONS.schema).write.parquet(f"{scratch}/in")
    assert stream_dedup_transactions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").count() == 1


def test_keyed_trends_and_forecasts_skip_gaps(spark):
    """Each key has its own line; months without a row are not counted as zero."""
    rows = [("A", 2024, m, 100.0 * m) for m in (1, 2, 4)] + [("B", 2024, m, 50.0) for m in (1, 2, 3)]
    series = analysis.to_series(spark.createDataFrame(rows, "category string, year int, month int, expenses_usd double"), "expenses_usd", ["category"])
    trends = {r.category: r for r in analysis.trend_stats(series, ["category"]).collect()}
    assert trends["A"].n_periods == 3 and trends["A"].max_usd == 400.0 and trends["B"].mean_usd == 50.0
    forecasts = analysis.linear_forecast(series, ["category"]).collect()
    assert len(forecasts) == 6 and all(r.forecast_usd == 50.0 for r in forecasts if r.category == "B")


def test_anomalies_do_not_shuffle_expenses(spark, capsys):
    rows = [("C", 20240101 + i % 28, str(i), 10.0 + i % 3) for i in range(200)] + [("C", 20240105, "big", 900.0)]
    fact = spark.createDataFrame(rows, "category string, date_key int, expense_key string, amount_usd double")
    found = expense_anomalies(fact)
    assert [r.expense_key for r in found.where("kind = 'expense'").collect()] == ["big"]
    found.where(F.col("kind") == "expense").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""CSV exports with line breaks in quoted fields."""

import csv
import io
import os
import random

from pyspark.sql import functions as F

from ledgerflow.plans import pipeline
from ledgerflow.sources.csv_records import csv_records
from ledgerflow.sources.readers import read_csv_source, read_sources
from ledgerflow.sources.schemas import FINANCE_SOURCES
from ledgerflow.sources.sinks import read_table


def test_one_file_is_read_by_many_tasks_without_a_broken_row(spark, scratch):
    rng = random.Random(8)
    # Provider names made up for the test, with breaks, quotes and commas.
    pieces = ['\n', '\r\n', '"', ',', ' ', '\n\n', "Norte", "Sur", "é"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 2, 6, 60, 900])))) for i in range(1500)]
    os.makedirs(f"{scratch}/expenses.csv")
    for part, (some, end) in enumerate(((rows[:1400], "\n"), (rows[1400:], "\r\n"))):
        with open(f"{scratch}/expenses.csv/part-{part}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(["provider", "amount_usd", "expense_id", "date", "category", "country"])
            writer.writerows([name, 1.5, i, "2024-01-01", "Cloud", "Chile"] for i, name in some)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # splits end within records, and long records span several
        found = csv_records(spark, f"{scratch}/expenses.csv")
        assert found.rdd.getNumPartitions() > 20
        assert sorted(next(csv.reader(io.StringIO(r.record, newline="")))[2] for r in found.collect()) == sorted(str(i) for i, _ in rows)
        got = {r.expense_id: r for r in read_csv_source(spark, scratch, "expenses").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    assert all((got[i].provider or "") == name and got[i].country == "Chile" for i, name in rows)


def test_ingest_of_csv_and_parquet_gives_the_same_rows(spark, scratch, sf0001):
    sources = read_sources(spark, sf0001)
    sources["expenses"] = sources["expenses"].withColumn("provider", F.concat("provider", F.lit('\n"branch", 2')))  # made up for the test
    for spec in FINANCE_SOURCES:
        table = sources[spec.name].coalesce(1)
        table.write.parquet(f"{scratch}/in/{spec.name}.parquet")
        table.toPandas().to_csv(f"{scratch}/in/{spec.name}.csv", index=False)
    for fmt in ("csv", "parquet"):
        pipeline.ingest_raw_tables(spark, f"{scratch}/in", f"{scratch}/{fmt}", fmt=fmt)
    for spec in FINANCE_SOURCES:
        one, other = (read_table(spark, f"{scratch}/{fmt}", spec.raw_table) for fmt in ("csv", "parquet"))
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty(), spec.name


def test_only_records_over_the_end_of_a_split_are_moved_between_tasks(spark, scratch):
    with open(f"{scratch}/few.csv", "w") as out:
        out.write("id\n1\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large file
        plan = csv_records(spark, f"{scratch}/few.csv")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan

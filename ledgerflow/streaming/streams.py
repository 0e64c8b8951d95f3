"""Structured Streaming jobs over arriving sales and expenses.

``stream_dedup_transactions`` appends each distinct sales row once,
however many batches later a repeat arrives: the set of rows seen so far is
streaming state (kept in the RocksDB state store, which spills to disk), and
the file sink's commit log makes a restart from the checkpoint neither lose
nor repeat rows.

The KPI streams keep ``monthly_revenue`` and ``monthly_expenses`` up to
date.  The batch cleaning rule for negative amounts depends on the whole
table (a missing amount is dropped only if the column has a negative
somewhere), which no single batch knows.  So the stream does not apply it
row by row; it keeps, per month, country (and category) and per *amount
class* (negative, missing, zero, positive) the row count and the summed
amount.  These class aggregates are small (bounded by months x labels x
classes, not by rows) and hold everything the rule needs, so the final KPI
applies the rule exactly, as the batch job does.  Each micro-batch upserts
its changed groups into a versioned result table: version ``N`` is derived
from the latest version before ``N`` alone, so a batch replayed after a
restart rewrites the same version and counts nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_key, parse_date_text
from ledgerflow.functions.labels import normalize_label
from ledgerflow.functions.money import exact_money
from ledgerflow.operators.cleaning import negative_rule
from ledgerflow.operators.kpis import key_month, key_year
from ledgerflow.operators.marts import in_calendar
from ledgerflow.session import DEFAULT_CONF, new_work_dir
from ledgerflow.sources.readers import source_path
from ledgerflow.sources.schemas import EXPENSES, TRANSACTIONS

VERSION_PREFIX = "v="
KEPT_VERSIONS = 3
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _hadoop_fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def _version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/{VERSION_PREFIX}{version:012d}"


def read_latest_version(spark: SparkSession, table_dir: str, schema: str,
                        before: int | None = None) -> DataFrame:
    """The newest committed version (optionally older than ``before``), or
    an empty table when there is none."""
    versions = [v for v in _committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_path(table_dir, versions[-1]))


def upsert_version(spark: SparkSession, table_dir: str, keys: list[str], schema: str):
    """A ``foreachBatch`` function that merges each batch's changed groups
    into the result table under a new version named by the batch id."""
    written: list[str] = []  # by this run; older ones go once newer ones stand

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # it is read twice, and its stateful stage must run once
        base = read_latest_version(spark, table_dir, schema, before=batch_id)
        same_key = reduce(lambda a, b: a & b,
                          [base[k].eqNullSafe(batch[k]) for k in keys])
        kept = base.join(batch, same_key, "left_anti")
        merged = kept.unionByName(batch.select(*base.columns))
        merged.repartition(1).write.mode("overwrite").parquet(_version_path(table_dir, batch_id))
        batch.unpersist()
        written.append(_version_path(table_dir, batch_id))
        while len(written) > KEPT_VERSIONS:
            fs, old = _hadoop_fs(spark, written.pop(0))
            fs.delete(old, True)
    return merge


def _amount_class(c: Column, zero_apart: bool) -> Column:
    """Representative value of an amount's class: -1 negative, null missing
    (NaN included), 0 zero, 1 positive (or 0 for any non-negative)."""
    value = F.when(F.isnan(c), None).otherwise(c)
    positive = F.lit(1.0) if zero_apart else F.lit(0.0)
    return (F.when(value.isNull(), None).when(value < 0, F.lit(-1.0))
            .when(value == 0, F.lit(0.0)).otherwise(positive))


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """Files arriving in a folder, in arrival order.  ``path`` may also name
    a single file, which is then read as its folder filtered to that name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, hpath = _hadoop_fs(spark, path)
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    rows = reader.parquet(path)
    # 0.0 and -0.0 are one value, but state keys compare their bytes.
    return rows.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c, kind in rows.dtypes if kind == "double"})


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


# ------------------------------------------------------------------ dedup

def stream_dedup_transactions(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct sales row once to ``out_dir``; returns the table."""
    rows = _read_stream(spark, source, TRANSACTIONS.schema, max_files_per_trigger)
    writer = rows.dropDuplicates().writeStream.format("parquet").outputMode("append") \
        .option("path", out_dir)
    _run(writer, checkpoint)
    return spark.read.schema(TRANSACTIONS.schema).parquet(out_dir)


# ------------------------------------------------------------------ revenue

REVENUE_STATE_SCHEMA = (
    "year int, month int, country string, has_id boolean, total_class double, "
    "price_class double, quantity_class double, rows long, total_usd_sum decimal(38,8)"
)
REVENUE_KEYS = ["year", "month", "country", "has_id", "total_class", "price_class", "quantity_class"]


def revenue_class_aggregates(deduped: DataFrame) -> DataFrame:
    """Sales rows folded into (month, country, id present, amount classes)."""
    d = parse_date_text("date")
    k = date_key(d)
    total = F.when(~F.isnan("total_usd"), F.col("total_usd"))
    return deduped.select(
        F.when(k.isNotNull(), F.floor(k / 10000)).cast("int").alias("year"),
        F.when(k.isNotNull(), F.floor(k / 100) % 100).cast("int").alias("month"),
        normalize_label("country").alias("country"),
        F.col("transaction_id").isNotNull().alias("has_id"),
        _amount_class(F.col("total_usd"), True).alias("total_class"),
        _amount_class(F.col("unit_price_usd"), False).alias("price_class"),
        _amount_class(F.col("quantity").cast("double"), False).alias("quantity_class"),
        F.when(total > 0, exact_money(total)).alias("_money"),
    ).groupBy(*REVENUE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_money"), F.lit(0)).cast("decimal(38,8)").alias("total_usd_sum"))


def revenue_from_classes(state: DataFrame) -> DataFrame:
    """The monthly revenue KPI from the class aggregates, applying the
    negative-amount rule and the staging filters exactly."""
    named = state.withColumnsRenamed({"total_class": "total_usd", "price_class": "unit_price_usd",
                                      "quantity_class": "quantity"})
    rule = negative_rule(named, TRANSACTIONS.amount_columns, weight="rows")
    kept = named.filter(rule.keep_condition() & F.col("has_id") & (F.col("total_usd") > 0))
    key = F.col("year") * 10000 + F.col("month") * 100 + 1
    return (
        kept.filter(in_calendar(key))
        .groupBy("year", "month", "country")
        .agg(F.sum("rows").cast("long").alias("transaction_count"),
             F.sum("total_usd_sum").cast("double").alias("revenue_usd"))
    )


def stream_monthly_revenue(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    rows = _read_stream(spark, source, TRANSACTIONS.schema, max_files_per_trigger)
    classes = revenue_class_aggregates(rows.dropDuplicates())
    writer = classes.writeStream.outputMode("update").foreachBatch(
        upsert_version(spark, state_dir, REVENUE_KEYS, REVENUE_STATE_SCHEMA))
    _run(writer, checkpoint)
    return revenue_from_classes(read_latest_version(spark, state_dir, REVENUE_STATE_SCHEMA))


# ------------------------------------------------------------------ expenses

EXPENSE_STATE_SCHEMA = (
    "year int, month int, country string, category string, has_id boolean, "
    "amount_class double, rows long, amount_usd_sum decimal(38,8)"
)
EXPENSE_KEYS = ["year", "month", "country", "category", "has_id", "amount_class"]


def expense_class_aggregates(deduped: DataFrame) -> DataFrame:
    d = parse_date_text("date")
    k = date_key(d)
    amount = F.when(~F.isnan("amount_usd"), F.col("amount_usd"))
    return deduped.select(
        F.when(k.isNotNull(), F.floor(k / 10000)).cast("int").alias("year"),
        F.when(k.isNotNull(), F.floor(k / 100) % 100).cast("int").alias("month"),
        normalize_label("country").alias("country"),
        normalize_label("category").alias("category"),
        F.col("expense_id").isNotNull().alias("has_id"),
        _amount_class(F.col("amount_usd"), True).alias("amount_class"),
        F.when(amount > 0, exact_money(amount)).alias("_money"),
    ).groupBy(*EXPENSE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_money"), F.lit(0)).cast("decimal(38,8)").alias("amount_usd_sum"))


def expenses_from_classes(state: DataFrame) -> DataFrame:
    named = state.withColumnRenamed("amount_class", "amount_usd")
    rule = negative_rule(named, EXPENSES.amount_columns, weight="rows")
    kept = named.filter(rule.keep_condition() & F.col("has_id") & (F.col("amount_usd") > 0))
    key = F.col("year") * 10000 + F.col("month") * 100 + 1
    return (
        kept.filter(in_calendar(key))
        .groupBy("year", "month", "country", "category")
        .agg(F.sum("amount_usd_sum").cast("double").alias("expenses_usd"))
    )


def stream_monthly_expenses(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    rows = _read_stream(spark, source, EXPENSES.schema, max_files_per_trigger)
    classes = expense_class_aggregates(rows.dropDuplicates())
    writer = classes.writeStream.outputMode("update").foreachBatch(
        upsert_version(spark, state_dir, EXPENSE_KEYS, EXPENSE_STATE_SCHEMA))
    _run(writer, checkpoint)
    return expenses_from_classes(read_latest_version(spark, state_dir, EXPENSE_STATE_SCHEMA))


# ------------------------------------------------------------------ runnable forms

def stream_dedup_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-dedup")
    return stream_dedup_transactions(spark, source_path(data_dir, "txns"), f"{work}/table",
                                     f"{work}/checkpoint")


def stream_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-revenue")
    return stream_monthly_revenue(spark, source_path(data_dir, "txns"), f"{work}/state",
                                  f"{work}/checkpoint")


def stream_monthly_expenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-expenses")
    return stream_monthly_expenses(spark, source_path(data_dir, "expenses"), f"{work}/state",
                                   f"{work}/checkpoint")

"""Declared data checks over the raw and mart tables.

Four kinds: ``unique`` (non-null values occurring in more than one row),
``not_null`` (null rows), ``relationships`` (child rows whose non-null key
has no parent) and ``type_real`` (a money column is stored as an 8-byte
float; no scan).  Every check returns
``(table_name, column_name, check_name, failures, passed)``; the quality
gate runs the whole declared suite and, in strict mode, fails after
reporting when any check failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

# The declared suite: unique keys of raw and mart tables.
UNIQUE_CHECKS = (
    ("raw_transactions", "transaction_id"), ("raw_payments", "payment_id"),
    ("raw_expenses", "expense_id"), ("raw_customers", "customer_id"),
    ("raw_employees", "employee_id"), ("raw_subscriptions", "subscription_id"),
    ("dim_customers", "customer_key"), ("dim_employees", "employee_key"),
    ("dim_date", "date_day"), ("dim_date", "date_key"),
    ("fact_expenses", "expense_key"), ("fact_payments", "payment_key"),
    ("fact_subscriptions", "subscription_key"), ("fact_transactions", "transaction_key"),
)

# Declared not-null columns, per table.
NOT_NULL_CHECKS = (
    ("raw_transactions", ("transaction_id", "customer_id", "total_usd")),
    ("raw_payments", ("payment_id",)),
    ("raw_expenses", ("expense_id",)),
    ("raw_customers", ("customer_id",)),
    ("raw_employees", ("employee_id",)),
    ("raw_subscriptions", ("subscription_id",)),
    ("dim_customers", ("customer_key", "country")),
    ("dim_employees", ("employee_key", "salary_usd")),
    ("dim_date", ("date_day", "date_key")),
    ("fact_expenses", ("expense_key", "date_key", "category", "amount_usd")),
    ("fact_payments", ("payment_key", "payment_date_key", "payment_method", "amount_usd")),
    ("fact_subscriptions", ("subscription_key", "customer_key", "start_date_key", "plan", "status",
                            "monthly_price_usd")),
    ("fact_transactions", ("transaction_key", "customer_key", "date_key", "country", "quantity",
                           "unit_price_usd", "total_usd")),
)

# Declared references: (child table, child column, parent table, parent column).
RELATIONSHIP_CHECKS = (
    ("fact_expenses", "date_key", "dim_date", "date_key"),
    ("fact_payments", "payment_date_key", "dim_date", "date_key"),
    ("fact_subscriptions", "customer_key", "dim_customers", "customer_key"),
    ("fact_subscriptions", "start_date_key", "dim_date", "date_key"),
    ("fact_transactions", "customer_key", "dim_customers", "customer_key"),
    ("fact_transactions", "date_key", "dim_date", "date_key"),
)

# Money columns declared as 8-byte floating point.
TYPE_REAL_CHECKS = (
    ("fact_expenses", "amount_usd"),
    ("fact_payments", "amount_usd"),
    ("fact_subscriptions", "monthly_price_usd"),
    ("fact_transactions", "unit_price_usd"),
    ("fact_transactions", "total_usd"),
)

# Row key of each fact, used to name quarantined rows.
FACT_ROW_KEYS = {
    "fact_expenses": "expense_key",
    "fact_payments": "payment_key",
    "fact_subscriptions": "subscription_key",
    "fact_transactions": "transaction_key",
}

# Parents with a fixed, small size (the calendar) are broadcast.
BOUNDED_PARENTS = {"dim_date"}


def _result(df: DataFrame, table: str, column: str, check: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-null values that occur in more than one row.

    Counting per value aggregates partially on each partition first, so a
    value repeated millions of times costs one row per partition.
    """
    repeated = (
        df.filter(F.col(column).isNotNull()).groupBy(column).count()
        .agg(F.count_if(F.col("count") > 1).alias("failures"))
    )
    return _result(repeated, table, column, "unique")


def check_not_null(df: DataFrame, table: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Null rows per column, all columns of one table in a single scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "failures")
    return long.select(
        F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"),
        F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"),
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            bounded_parent: bool = False) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent value (repeats kept)."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    if bounded_parent:
        keys = F.broadcast(keys)
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_relationship(child: DataFrame, table: str, column: str, parent: DataFrame,
                       parent_column: str, bounded_parent: bool = False) -> DataFrame:
    failing = orphans(child.select(column), column, parent, parent_column, bounded_parent)
    return _result(failing.agg(F.count(F.lit(1)).alias("failures")), table, column, "relationships")


def check_column_type(spark: SparkSession, tables: dict[str, DataFrame],
                      checks=TYPE_REAL_CHECKS) -> DataFrame:
    """Declared-type checks read only the schemas; no data is scanned."""
    rows = []
    for table, column in checks:
        dtype = tables[table].schema[column].dataType
        failures = 0 if isinstance(dtype, T.DoubleType) else 1
        rows.append((table, column, "type_real", failures, failures == 0))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def unique_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(tables[t], t, c) for t, c in UNIQUE_CHECKS])


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[t], t, cols) for t, cols in NOT_NULL_CHECKS])


def relationship_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_relationship(tables[c], c, col, tables[p], pcol, p in BOUNDED_PARENTS)
        for c, col, p, pcol in RELATIONSHIP_CHECKS
    ])


def orphan_fact_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per failing child row and reference check:
    ``(table_name, column_name, row_key, missing_value)``."""
    parts = []
    for child, column, parent, pcol in RELATIONSHIP_CHECKS:
        key = FACT_ROW_KEYS[child]
        rows = orphans(tables[child].select(key, column), column, tables[parent], pcol,
                       parent in BOUNDED_PARENTS)
        parts.append(rows.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).cast("string").alias("row_key"),
            F.col(column).cast("string").alias("missing_value"),
        ))
    return _union(parts)


def quality_checks(spark: SparkSession, tables: dict[str, DataFrame], unchanged: set[str] | frozenset[str] = frozenset()) -> DataFrame:
    """The whole declared suite (60 checks) as one DataFrame, without the
    checks that read only ``unchanged`` tables."""
    return _union([
        *[check_unique(tables[t], t, c) for t, c in UNIQUE_CHECKS if t not in unchanged],
        *[check_not_null(tables[t], t, cols) for t, cols in NOT_NULL_CHECKS if t not in unchanged],
        *[check_relationship(tables[c], c, col, tables[p], pcol, p in BOUNDED_PARENTS)
          for c, col, p, pcol in RELATIONSHIP_CHECKS if not {c, p} <= unchanged],
        check_column_type(spark, tables),
    ])


class QualityGateError(RuntimeError):
    """Raised in strict mode when a declared check fails."""


@dataclass
class GateResult:
    results: DataFrame
    failed: list[tuple[str, str, str, int]]


def quality_gate(spark: SparkSession, tables: dict[str, DataFrame], mode: str = "strict",
                 earlier: DataFrame | None = None, unchanged: set[str] | frozenset[str] = frozenset()) -> GateResult:
    """Run the suite once and report.  In ``strict`` mode raise
    ``QualityGateError`` (after reporting) when any check failed; in
    ``report`` mode return the results and carry on.

    ``earlier`` holds the results of an earlier run of the suite.  They still
    hold for checks that read only tables which are ``unchanged`` since then,
    so these checks are not run again.

    Only the 60 result rows reach the Spark driver.
    """
    if mode not in ("strict", "report"):
        raise ValueError(f"unknown gate mode: {mode}")
    rows = quality_checks(spark, tables, unchanged if earlier is not None else frozenset()).collect()
    if earlier is not None:
        renewed = {r[:3] for r in rows}
        rows += [r for r in earlier.collect() if r[:3] not in renewed]
    results = spark.createDataFrame(rows, RESULT_SCHEMA)
    failed = [(r.table_name, r.column_name, r.check_name, r.failures) for r in rows if not r.passed]
    if failed and mode == "strict":
        listing = ", ".join(f"{t}.{c} {k} ({n})" for t, c, k, n in failed)
        raise QualityGateError(f"{len(failed)} data checks failed: {listing}")
    return GateResult(results, failed)

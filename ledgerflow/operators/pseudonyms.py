"""Safe pseudonyms for the ids of the star schema.

A pseudonym is the HMAC-SHA-256 of an id and its kind under a secret text.  Equal
ids of one kind have equal pseudonyms in all tables, so joins still work, but
nobody without the secret can compute one, not even by trying all numbers.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.sinks import carried

# The id columns of the marts, each table's own id first.
ID_COLUMNS = {
    "dim_customers": ("customer_key",),
    "dim_employees": ("employee_key",),
    "fact_expenses": ("expense_key",),
    "fact_payments": ("payment_key", "transaction_key"),
    "fact_subscriptions": ("subscription_key", "customer_key"),
    "fact_transactions": ("transaction_key", "customer_key"),
}

_BLOCK = 64  # bytes that SHA-256 takes at a time


def hmac_keys(secret: str) -> tuple[bytes, bytes]:
    """The inner and the outer key block of HMAC-SHA-256."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def _pseudonym(kind: str, inner: Column, outer: Column) -> Column:
    message = F.encode(F.concat(F.lit(f"{kind}:"), F.col(kind)), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymized(table: DataFrame, ids: tuple[str, ...], secret: str) -> DataFrame:
    """``table`` with pseudonyms in its ``ids`` columns; null stays null.

    Rows are dealt out and sorted by their first pseudonym, as the order of the
    originals would give their ids away.  They move with their short ids, and the
    long pseudonyms are put in afterwards.  The keys reach the plan as a
    subquery's result, so they stand in no plan text or event log.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    keys = table.sparkSession.createDataFrame([hmac_keys(secret)], "inner binary, outer binary")
    inner, outer = (keys.select(name).scalar() for name in ("inner", "outer"))
    dealt = table.withColumn("_deal", F.hash(_pseudonym(ids[0], inner, outer))).hint("rebalance", F.col("_deal")).drop("_deal")
    return dealt.withColumns({name: _pseudonym(name, inner, outer) for name in ids}).sortWithinPartitions(*carried(table), ids[0])


def as_bytes(table: DataFrame, ids: tuple[str, ...]) -> DataFrame:
    """The pseudonyms of a table in half their length, for counting them."""
    return table.select(*(F.unhex(name).alias(name) for name in ids))


def id_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id_count, distinct_ids) for every id column of the marts."""
    parts = [tables[table].groupBy(name).agg(F.count(name).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("id_count"), F.count(name).alias("distinct_ids")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "id_count", "distinct_ids")
        for table, names in ID_COLUMNS.items() for name in names]
    return reduce(DataFrame.unionByName, parts)

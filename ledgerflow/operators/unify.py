"""One spelling for each label value, so that no report splits a value into several groups.

Spellings mean the same value if they differ only in accents, in how accented
letters are encoded, or in white space at their ends.  The spelling that most
rows use then stands for all of them.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The labels of each staging table; a label of one name has the same values in all tables.
LABELS = {
    "stg_customers": ("country", "acquisition_channel", "segment"),
    "stg_employees": ("country", "area"),
    "stg_expenses": ("country", "category"),
    "stg_payments": ("method",),
    "stg_subscriptions": ("plan", "status"),
    "stg_transactions": ("country",),
}

# Unicode's White_Space characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


def value_of(spelling: str) -> str:
    """What all spellings of one value have in common."""
    letters = (c for c in unicodedata.normalize("NFD", spelling) if unicodedata.category(c) != "Mn")
    return "".join(letters).strip(WHITE_SPACE)


@F.arrow_udf(StringType())
def _values(spellings: pa.Array) -> pa.Array:
    return pa.array([value_of(s) for s in spellings.to_pylist()], pa.string())


def label_spellings(staging: dict[str, DataFrame]) -> DataFrame:
    """(label, spelling, unified, row_count): every spelling in the staging tables and the one to use for it.

    ``unified`` is the value's spelling with most rows, of equally frequent ones
    the first in code point order.  Null labels give no row.  Rows are counted
    first, so only distinct spellings are compared.
    """
    def counted(table: str) -> DataFrame:
        names = LABELS[table]
        rows = staging[table].groupBy(*names).agg(F.count(F.lit(1)).alias("rows"))
        each = F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("spelling")) for n in names]))
        return rows.select(each.alias("e"), "rows").select("e.*", "rows")

    found = (reduce(DataFrame.unionByName, map(counted, staging)).where("spelling IS NOT NULL")
             .groupBy("label", "spelling").agg(F.sum("rows").alias("row_count"))
             .withColumn("value", _values("spelling")))
    chosen = found.groupBy("label", "value").agg(
        F.min(F.struct((-F.col("row_count")).alias("rank"), F.col("spelling").alias("unified"))).alias("best"))
    return found.join(chosen, ["label", "value"]).select("label", "spelling", F.col("best.unified").alias("unified"), "row_count")


def with_unified_labels(staged: DataFrame, labels: tuple[str, ...], spellings: DataFrame) -> DataFrame:
    """A staging table with every label in its unified spelling.

    Only spellings that change are looked up; the planner broadcasts them while
    their measured size allows it.
    """
    columns = staged.columns
    for name in labels:
        changes = spellings.where((F.col("label") == name) & (F.col("spelling") != F.col("unified"))).select(
            F.col("spelling").alias(name), F.col("unified").alias("_unified"))
        staged = staged.join(changes, name, "left").withColumn(name, F.coalesce("_unified", name)).drop("_unified")
    return staged.select(*columns)

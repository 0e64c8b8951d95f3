"""Readers for the finance sources.

Sources are read by name with their declared schema, so columns bind by
name and keep their declared types whatever the file holds.  A missing
folder or source raises ``FileNotFoundError`` naming it.  Parquet is the
default format; CSV exports are read as text and cast by name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.csv_records import csv_records
from ledgerflow.sources.schemas import (
    FINANCE_SOURCES,
    REFERENCE_SCHEMAS,
    SOURCES_BY_NAME,
)

# Text that CSV exports use for a missing value; read as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "n/a")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def source_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def check_sources_exist(
    spark: SparkSession, data_dir: str, names: list[str], fmt: str = "parquet"
) -> None:
    """Raise ``FileNotFoundError`` naming the folder or the first missing source."""
    if not path_exists(spark, data_dir):
        raise FileNotFoundError(f"source folder not found: {data_dir}")
    for name in names:
        path = source_path(data_dir, name, fmt)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"missing source '{name}': {path}")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One finance source or reference table, with its declared schema."""
    if name in SOURCES_BY_NAME:
        schema = SOURCES_BY_NAME[name].schema
    else:
        schema = REFERENCE_SCHEMAS[name]
    path = source_path(data_dir, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"missing source '{name}': {path}") from exc
        raise


def read_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet", multi_line: bool = True) -> dict[str, DataFrame]:
    """All six finance sources (``fmt`` is ``parquet`` or ``csv``); fails
    before reading if any one is missing.  ``multi_line`` is for CSV, see
    ``read_csv_source``."""
    names = [spec.name for spec in FINANCE_SOURCES]
    check_sources_exist(spark, data_dir, names, fmt)
    if fmt == "csv":
        return {name: read_csv_source(spark, data_dir, name, multi_line) for name in names}
    if fmt != "parquet":
        raise ValueError(f"unsupported source format: {fmt}")
    return {name: read_source(spark, data_dir, name) for name in names}


def read_csv_source(spark: SparkSession, data_dir: str, name: str, multi_line: bool = True) -> DataFrame:
    """A CSV export with a header row, cast by column name to the declared schema.

    Every field is read as text so that a column's position in the file does
    not matter; missing-value tokens become null and values that do not fit
    the declared type become null instead of failing the job.  Whole numbers
    may be written with a zero fraction, as some exports do where a column has
    missing values.  A declared column that the file lacks is an error.

    Quoted fields may hold line breaks, and a large file is still read by many
    tasks.  Without ``multi_line`` every line is a record, which saves a pass over
    exports that have no such fields.
    """
    spec = SOURCES_BY_NAME[name]
    path = source_path(data_dir, name, "csv")
    check_sources_exist(spark, data_dir, [name], "csv")
    text = spark.read.option("header", True).option("escape", '"').csv(path)
    if multi_line:
        fields = ", ".join(f"`{name}` string" for name in text.columns)
        text = csv_records(spark, path).select(F.from_csv("record", fields, {"escape": '"'}).alias("row")).select("row.*")
    missing = [field.name for field in spec.schema.fields if field.name not in text.columns]
    if missing:
        raise ValueError(f"source '{name}' lacks columns: {', '.join(missing)} ({path})")
    cols = []
    for field in spec.schema.fields:
        raw = F.col(f"`{field.name}`")
        value = F.when(raw.isin(*MISSING_TOKENS), F.lit(None)).otherwise(raw)
        if isinstance(field.dataType, T.IntegralType):
            value = F.regexp_replace(value, r"\.0*\z", "")
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return text.select(*cols)

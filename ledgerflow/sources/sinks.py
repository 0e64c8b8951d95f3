"""Stored tables that change all at once.

New contents are written to folders of their own, and a small state file that
lists the folders of every table is written last.  Readers follow the latest
state file, so a run that fails, or is stopped, leaves every table as it was,
and several tables never show a mixture of old and new.  Earlier states stay
readable until someone removes their files.

A table with a ``period`` column is partitioned by it: a query for one period
reads only that period's files, and a change rewrites only the periods it
touches, while the files of all others stay in place.
"""

from __future__ import annotations

import json
import uuid
from hashlib import sha256
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerflow.sources.readers import hadoop_path

PERIOD = "period"


def carried(df: DataFrame) -> list[str]:
    """The partition column, for steps that derive one stored table from another."""
    return [PERIOD] if PERIOD in df.columns else []


def _state_files(spark: SparkSession, root: str) -> list[str]:
    fs, folder = hadoop_path(spark, f"{root}/_states")
    return sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".json")) if fs.exists(folder) else []


def _read_state(spark: SparkSession, root: str, file: str) -> dict:
    fs, path = hadoop_path(spark, f"{root}/_states/{file}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class Draft:
    """The tables of one folder with changes that only this draft sees until it is published."""

    def __init__(self, spark: SparkSession, root: str, state: str | None = None):
        """Start from the state in force, or from the latest one named ``state``; an unknown name raises ``KeyError``."""
        self.spark, self.root = spark, root.rstrip("/")
        files = _state_files(spark, self.root)
        self.number = int(files[-1].removesuffix(".json")) if files else 0
        found = (_read_state(spark, self.root, file) for file in reversed(files))
        start = next((s for s in found if state in (None, s["name"])), None)
        if start is None and state is not None:
            raise KeyError(f"no state '{state}' in {self.root}")
        self.tables = start["tables"] if start else {}
        self.begun_with = dict(self.tables)

    def read(self, table: str) -> DataFrame:
        """The rows of a table; a partitioned one has its ``period`` as the last column."""
        if table not in self.tables:
            raise FileNotFoundError(f"no table '{table}' in {self.root}")
        return self._read(table, self.tables[table]["parts"])

    def read_new(self, table: str) -> DataFrame:
        """Only the rows that this draft has written."""
        before = self.begun_with.get(table, {"parts": []})["parts"]
        return self._read(table, [part for part in self.tables[table]["parts"] if part not in before])

    def _read(self, table: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"])
        parts = [f"{self.root}/{table}/{part}" for part in parts]
        if not parts:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(StructType([*schema.fields]).add("load", StringType())).option("basePath", f"{self.root}/{table}").parquet(*parts)
        return found.select(*schema.fieldNames())

    def files_of(self, *tables: str) -> str:
        """A short name for the files of some tables.  Files never change, so under the same name the tables hold the same rows."""
        files = [sorted(self.tables[table]["parts"]) if table in self.tables else None for table in tables]
        return sha256(json.dumps(files).encode()).hexdigest()[:16]

    def _store(self, table: str, df: DataFrame, keep: list[str]) -> None:
        load = f"load=v{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{load}"
        df = df.select(*[c for c in df.columns if c != PERIOD], *carried(df))
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(PERIOD) if carried(df) else writer).parquet(path)
        parts = [load]
        if carried(df):
            fs, folder = hadoop_path(self.spark, path)
            parts = sorted(f"{load}/{f.getPath().getName()}" for f in fs.listStatus(folder) if f.getPath().getName().startswith(f"{PERIOD}="))
        self.tables[table] = {"schema": df.schema.jsonValue(), "parts": keep + parts}

    def write(self, frames: dict[str, DataFrame], periods: dict[str, list[int]] | None = None, max_parallel: int = 4) -> None:
        """Replace tables, or only the given ``periods`` of them; an empty list adds rows and replaces none.

        Independent tables are written side by side.  The first failure is
        raised after the other writes have ended.
        """
        def kept(table: str) -> list[str]:
            if periods is None or table not in periods or table not in self.tables:
                return []
            gone = tuple(f"/{PERIOD}={p}" for p in periods[table])
            return [part for part in self.tables[table]["parts"] if not part.endswith(gone)]

        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
            for done in [pool.submit(self._store, table, df, kept(table)) for table, df in frames.items()]:
                done.result()

    def publish(self, name: str = "", only: list[str] | None = None) -> None:
        """Put the draft in force, or only some of its tables; ``name`` is for finding the state again."""
        tables = self.tables if only is None else Draft(self.spark, self.root).tables | {t: self.tables[t] for t in only}
        fs, made = hadoop_path(self.spark, f"{self.root}/_states/.{uuid.uuid4().hex}")
        _, target = hadoop_path(self.spark, f"{self.root}/_states/{self.number + 1:08d}.json")
        stream = fs.create(made)
        stream.write(bytearray(json.dumps({"name": name, "tables": tables}), "utf-8"))
        stream.close()
        if fs.exists(target) or not fs.rename(made, target):
            raise RuntimeError(f"another run has changed the tables in {self.root} since this one began")
        self.number += 1


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Replace the named tables in ``root``, all at once."""
    draft = Draft(next(iter(tables.values())).sparkSession, root)
    draft.write(tables)
    draft.publish()


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table as it was written, without its partition column."""
    return Draft(spark, root).read(table).drop(PERIOD)


def by_period(df: DataFrame) -> DataFrame:
    """Bring the rows of a period together before they are written, a large period in several files."""
    return df.hint("rebalance", F.col(PERIOD))

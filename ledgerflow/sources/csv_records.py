"""CSV records with line breaks inside quotes, read by many tasks.

A line break ends a record only if an even number of quotes precedes it in the
file.  Files are read line by line in splits.  A first pass counts the lines
with an odd number of quotes per split, which tells each split whether it begins
inside a field.  Each task then puts the records of its split together where
they are; only records that reach over the end of a split are joined across
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FOUND = pa.schema([("record", pa.string()), ("header", pa.bool_()), ("file", pa.string()), ("start", pa.int64()), ("number", pa.int64())])


class _Split:
    """The lines of one split, taken batch by batch."""

    def __init__(self, file: str, start: int, odd_before: int):
        self.file, self.start, self.odd_before = file, start, odd_before
        self.rest = pa.array([], pa.string())  # lines of a record whose end has not come yet
        self.header = start == 0  # whether the next record is the first of the file

    def records(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        lines = pa.concat_arrays([self.rest, lines.cast(pa.string())])
        odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64) % 2
        before = self.odd_before + np.cumsum(odd) - odd
        begins = np.flatnonzero(before % 2 == 0)
        if not len(begins):
            self.rest = lines
            return
        if begins[0] > 0:
            yield self._piece(lines[:begins[0]])
        after = int(before[-1] + odd[-1])
        if after % 2:
            ends, self.rest, self.odd_before = begins, lines[begins[-1]:], int(before[begins[-1]])
        else:
            ends, self.rest, self.odd_before = np.append(begins, len(lines)), lines[:0], after
        if len(ends) > 1:
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines), "\n")[int(self.header):]
            self.header = False
            yield pa.RecordBatch.from_arrays([whole, *(pa.nulls(len(whole), kind) for kind in _FOUND.types[1:])], schema=_FOUND)

    def unfinished(self) -> Iterator[pa.RecordBatch]:
        if len(self.rest):
            yield self._piece(self.rest)

    def _piece(self, lines: pa.Array) -> pa.RecordBatch:
        """A part of a record that other splits have parts of; half the number of odd lines before it names the record."""
        return pa.RecordBatch.from_pylist([{"record": "\n".join(lines.to_pylist()), "header": self.header, "file": self.file, "start": self.start,
                                            "number": self.odd_before // 2}], schema=_FOUND)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each split, without the first of a file, and the pieces of those that reach over its ends."""
    split = None
    for batch in batches:
        files, starts = batch["file"], batch["start"].to_numpy()
        other = (starts[1:] != starts[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(other) + 1), len(starts)]
        for begin, end in zip(edges[:-1], edges[1:]):
            if begin == end:
                continue
            file, start = files[begin].as_py(), int(starts[begin])
            if split is None or (split.file, split.start) != (file, start):
                if split is not None:
                    yield from split.unfinished()
                if not batch["open"][begin].is_valid:
                    raise RuntimeError(f"{file} was cut into other splits after its quotes were counted; read it again")
                split = _Split(file, start, batch["open"][begin].as_py())
            yield from split.records(batch["line"][begin:end])
    if split is not None:
        yield from split.unfinished()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every record below ``path`` but the first of each file, its header, and blank lines.

    Quotes inside a field must be doubled, as is usual.  Records end with a line
    feed, with or without a carriage return before it.
    """
    line = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), line.alias("line"))
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"')))) % 2 == 1
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start").agg(F.count_if(odd).alias("odd")).withColumn("open", F.coalesce(F.sum("odd").over(earlier), F.lit(0)))

    def found(some: DataFrame, how: str) -> DataFrame:
        """What the given splits hold; their table has a row per split, so it is small."""
        return lines.join(F.broadcast(some.select("file", "start", "open")), ["file", "start"], how).mapInArrow(
            _records, "record string, header boolean, file string, start long, number long")

    whole = found(splits, "left").where(F.col("file").isNull()).select("record")
    # Few splits begin or end inside a field; without any, nothing is read again.
    longer = found(splits.where("open % 2 = 1 or (open + odd) % 2 = 1"), "inner").where(F.col("file").isNotNull()).groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("start", "record"))).alias("pieces"), F.bool_or("header").alias("header")).where(~F.col("header")).select(
        F.array_join("pieces.record", "\n").alias("record"))
    return whole.union(longer).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where(F.trim("record") != "")

"""Near-copies among embeddings, found exactly by an epsilon grid order join.

Two unit vectors whose cosine reaches the threshold lie within a distance
``epsilon`` of each other, and so do their projections on any axes.  The vectors
are sorted by their grid cells of that size on the leading principal axes, and
the sequence is cut into blocks.  The join starts with the whole sequence
against itself and splits both intervals step by step; a pair of intervals whose
bounding boxes are further apart than ``epsilon`` is dropped with all it holds.
Only the blocks that remain meet, and within them only runs of rows that are
near each other.

Equal vectors enter the join once, and a pair of blocks reports one row per
vector, not one per link, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.session import new_work_dir

LEAST_COSINE = 0.98
# The axes are fitted to this many vectors.  They decide how much is skipped, never what is found.
SAMPLE_ROWS = 4096
AXES = 6
BLOCK_ROWS, RUN_ROWS = 1024, 64
# Rows of the sorted sequence in one task, where the session's shuffle partitions would hold more.
TASK_ROWS = 1 << 16
# An interval splits into so many at each step.
FAN_OUT = 16
# Added to distances, against rounding.
SLACK = 1e-9

_BOUNDS = ["label", *(f"axis{i}" for i in range(AXES))]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as unit rows, the shorter ones ended by zeros; zero vectors stay zero."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(lengths.max(initial=0), 1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    for size in (np.abs(rows).max(1), None):  # the largest component first, so that squares neither overflow nor vanish
        size = np.sqrt((rows * rows).sum(1)) if size is None else size
        rows /= np.where(size > 0, size, 1)[:, None]
    return rows + 0.0


def principal_axes(vectors: pa.Array) -> np.ndarray:
    """The directions in which the vectors differ most, as orthonormal columns."""
    rows = _matrix(vectors)
    rows -= rows.mean(0)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :AXES]


def _placed(axes: np.ndarray, epsilon: float):
    """Per vector: a digest that equal vectors of one label share, its unit vector and its grid cell."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"])
            use = rows.any(1)
            width = min(rows.shape[1], len(axes))
            cells = np.floor(rows[:, :width] @ axes[:width] / epsilon).astype(np.int32)
            names, units = [], []
            for label, row, whole in zip(batch["label"].to_pylist(), rows, use):
                unit = np.trim_zeros(row, "b").tobytes() if whole else None
                units.append(unit)
                names.append(blake2b(unit, digest_size=16, salt=label.to_bytes(8, "little", signed=True)).digest() if whole else None)
            ends = pa.array(np.arange(len(rows) + 1) * cells.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array(names, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(cells.ravel())),
                 pa.array(units, pa.binary())], names=["id", "label", "name", "cell", "unit"])

    return place


def _units(values: list[bytes]) -> np.ndarray:
    rows = np.zeros((len(values), max(map(len, values)) // 8))
    for row, value in zip(rows, values):
        row[:len(value) // 8] = np.frombuffer(value)
    return rows


def _bounds(labels: np.ndarray, units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each row's label and coordinates on the axes, between which boxes are drawn."""
    width = min(units.shape[1], len(axes))
    found = np.zeros((len(units), len(_BOUNDS)))
    found[:, 1:axes.shape[1] + 1] = units[:, :width] @ axes[:width]
    found[:, 0] = labels
    return found


def _packed(axes: np.ndarray):
    """Cut a task's part of the sorted sequence into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(begin, BLOCK_ROWS)
                labels = some["label"].to_numpy()
                units = _units(some["unit"].to_pylist())
                at = _bounds(labels, units, axes)
                columns = [[part], [place], [b"".join(some["name"].to_pylist())], [labels.astype("<i8").tobytes()],
                           [some["copies"].to_numpy().astype("<i8").tobytes()], [units.tobytes()], *([x] for x in at.min(0)), *([x] for x in at.max(0))]
                yield pa.RecordBatch.from_pydict(dict(zip(_BLOCK.names, columns)), schema=_BLOCK)
                place += 1

    return pack


_BLOCK = pa.schema([("part", pa.int64()), ("place", pa.int64()), *((name, pa.binary()) for name in ("names", "labels", "copies", "units")),
                    *((f"{end}_{name}", pa.float64()) for end in ("low", "high") for name in _BOUNDS)])
_BLOCK_SQL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary' if f.type == pa.binary() else 'double'}" for f in _BLOCK)


def _near(epsilon: float) -> str:
    """SQL: the boxes x and y share labels and are no further apart than ``epsilon``."""
    gaps = [f"power(greatest(0D, x.low_{a} - y.high_{a}, y.low_{a} - x.high_{a}), 2)" for a in _BOUNDS[1:]]
    return f"x.low_label <= y.high_label AND y.low_label <= x.high_label AND {' + '.join(gaps)} <= {epsilon ** 2 + SLACK}D"


def block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """(a, b), a <= b: the numbered ``blocks`` that may hold near vectors, found by splitting intervals of the sequence."""
    ends = [F.min(f"low_{n}").alias(f"low_{n}") for n in _BOUNDS] + [F.max(f"high_{n}").alias(f"high_{n}") for n in _BOUNDS]
    last = blocks.agg(F.max("block")).first()[0]
    height = 0
    while last is not None and FAN_OUT ** height <= last:
        height += 1
    pairs = blocks.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in range(height - 1, -1, -1):
        node = F.floor(F.col("block") / FAN_OUT ** level).cast("long")
        nodes = blocks.groupBy(node.alias("node")).agg(*ends).withColumn("parent", F.floor(F.col("node") / FAN_OUT).cast("long"))
        pairs = (pairs.join(nodes.alias("x"), F.expr("a = x.parent")).join(nodes.alias("y"), F.expr(f"b = y.parent AND x.node <= y.node AND {_near(epsilon)}"))
                 .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    return pairs


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that each of ``n`` numbers reaches by the links a - b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            return root
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, low)
        while (root[root] != root).any():
            root = root[root]


def _run_boxes(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(at), RUN_ROWS)
    return np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)


def links_between(x: dict, y: dict | None, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of linked rows in two blocks, or within ``x`` alone, each link once."""
    inside, y = y is None, x if y is None else y
    (low_x, high_x), (low_y, high_y) = (_run_boxes(_bounds(z["labels"], z["units"], axes)) for z in (x, y))
    gap = np.maximum(np.maximum(low_x[:, None] - high_y, low_y - high_x[:, None]), 0)
    near = (gap[..., 0] == 0) & ((gap[..., 1:] ** 2).sum(-1) <= 2 - 2 * least + SLACK)
    width = min(x["units"].shape[1], y["units"].shape[1])
    found = [(np.zeros(0, np.int64),) * 2]
    for i, j in np.argwhere(np.triu(near) if inside else near) * RUN_ROWS:
        cosine = x["units"][i:i + RUN_ROWS, :width] @ y["units"][j:j + RUN_ROWS, :width].T
        hit = (cosine >= least) & (x["labels"][i:i + RUN_ROWS, None] == y["labels"][j:j + RUN_ROWS])
        a, b = np.nonzero(np.triu(hit, 1) if inside and i == j else hit)
        found.append((a + i, b + j))
    return tuple(np.concatenate(side) for side in zip(*found))


def _compared(axes: np.ndarray, least: float):
    """Per pair of blocks and linked vector: its name, how many vectors it links with, and the first that its links reach."""
    def block(row: dict, side: str) -> dict:
        labels = np.frombuffer(row[f"{side}_labels"], "<i8")
        return {"names": np.frombuffer(row[f"{side}_names"], "V16"), "labels": labels, "copies": np.frombuffer(row[f"{side}_copies"], "<i8"),
                "units": np.frombuffer(row[f"{side}_units"]).reshape(len(labels), -1)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                x, y = block(row, "x"), block(row, "y")
                inside = row["a"] == row["b"]
                i, j = links_between(x, None if inside else y, axes, least)
                names, copies = x["names"], x["copies"]
                if not inside:
                    j = j + len(names)
                    names, copies = np.concatenate([names, y["names"]]), np.concatenate([copies, y["copies"]])
                others = np.bincount(i, copies[j], len(names)) + np.bincount(j, copies[i], len(names))
                linked = np.flatnonzero(others)
                first = _roots(i, j, len(names))[linked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n.tobytes() for n in names[linked]], pa.binary()), pa.array([n.tobytes() for n in names[first]], pa.binary()),
                     pa.array(others[linked].astype(np.int64))], names=["a", "b", "others"])

    return compare


def near_copies(table: DataFrame, id_col: str, vector_col: str, label_col: str, least: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two vectors link if their labels, whole numbers, are equal and their cosine
    is at least ``least`` (above 0).  ``n_links`` counts the other rows a row
    links with, ``component_id`` is the smallest id that links reach, and the
    row with that id is kept.  A row links with nothing if its label or vector
    is null, if the vector is zero or empty, or if it holds a null or non-finite
    component.  Shorter vectors count as ended by zeros.  Repeated rows are
    copies of each other.
    """
    spark, folder = table.sparkSession, new_work_dir(table.sparkSession, "embedding-copies")
    epsilon = float(np.sqrt(2 - 2 * least))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.col("label").isNotNull() & F.coalesce(~bad, F.lit(False))
    sample = rows.where(whole).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    axes = principal_axes(sample) if len(sample) else np.zeros((1, 1))
    placed = stored(rows.where(whole).mapInArrow(_placed(axes, epsilon), "id long, label long, name binary, cell array<int>, unit binary"), "placed")

    different = placed.where("name IS NOT NULL").groupBy("name").agg(
        F.first("label").alias("label"), F.first("cell").alias("cell"), F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("id").alias("least"))
    different = stored(different, "different")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-different.count() // TASK_ROWS))
    order = ["label", "cell", "name"]
    blocks = stored(different.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_packed(axes), _BLOCK_SQL), "blocks")
    # Blocks are numbered along the sequence, with room for as many in every part.
    room = (blocks.agg(F.max("place")).first()[0] or 0) + 1
    blocks = blocks.withColumn("block", F.col("part") * room + F.col("place"))

    pairs = stored(block_pairs(blocks, epsilon), "pairs")
    content = ["names", "labels", "copies", "units"]
    x, y = (blocks.select(F.col("block").alias(end), *(F.col(c).alias(f"{side}_{c}") for c in content)) for side, end in (("x", "a"), ("y", "b")))
    links = stored(pairs.join(x, "a").join(y, "b").mapInArrow(_compared(axes, least), "a binary, b binary, others long"), "links")

    reached = components(links.select("a", "b"), f"{folder}/components")
    counted = links.groupBy(F.col("a").alias("name")).agg(F.sum("others").alias("others"))
    classes = (different.select("name", "copies", "least").join(reached.withColumnRenamed("node", "name"), "name", "left").join(counted, "name", "left")
               .select("name", "least", F.coalesce("component", "name").alias("component"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    classes = stored(classes, "classes")
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(smallest, "component").select("name", "n_links", "component_id")
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")]
    linked = placed.where("name IS NOT NULL").select("id", "name").join(named, "name").select("id", "n_links", "component_id")
    out = linked.union(placed.where("name IS NULL").select("id", *alone)).union(rows.where(~whole).select("id", *alone))
    return out.withColumn("kept", F.col("id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all embeddings of one label that are nearly the same."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_copies(table, "vec_id", "embedding", "label").withColumnRenamed("id", "vec_id")

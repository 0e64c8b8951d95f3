"""Exact Jaccard self-join of documents on word shingles, for sets of all sizes.

Small sets are light: each enumerates its subsets that are large enough to be
the overlap with a partner, and sets that share a subset are linked.  Larger
sets are heavy: they meet in the inverted lists of their shingles.  The
boundary is where enumerating subsets gets dearer than scanning lists.

Heavy sets are compared in three steps, none of which lists all pairs of a group:

1. By hash order, each set enters the lists of its first shingles.  A set with a
   partner must share several of them, so most sets drop out here.
2. The sets left enter lists by their rarest shingles.  In each list all members
   are compared with the most typical one.
3. Only members of a list that are not yet connected are compared with each other.

A shingle may occur in a large part of all documents.  So the members of a list
are never gathered in one task: what is known of a whole list is aggregated, combined
before the shuffle, stored, and joined to the members, a join that adaptive execution splits.

Sets are named by a 64-bit hash of their shingles, so n different sets are
mixed up with a probability of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import mixed, slices, utf8, word_hashes
from ledgerflow.llm.components import components
from ledgerflow.session import new_work_dir

WORDS = 5
PERCENT = 80
# A set shares at least this part of its shingles, in per cent, within its first lists.
SHARED_PERCENT = 6
# Rows that one list entry costs over all steps, in rows of an enumerated subset.
LIST_COST = 5

_STEPS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _ceil(a: int, b: int) -> int:
    return -(-a // b)


def least_overlap(size: int, percent: int) -> int:
    """The smallest overlap of a set with any partner."""
    return _ceil(percent * size, 100)


def light_boundary(percent: int) -> int:
    """The largest size for which enumerating subsets costs no more than list entries."""
    size = 1
    while True:
        n = size + 1
        dropped = n - least_overlap(n, percent)
        if sum(comb(n, d) for d in range(dropped + 1)) > LIST_COST * (dropped + 1 + _needed(n)):
            return size
        size = n


def _needed(size: int) -> int:
    return max(1, _ceil(SHARED_PERCENT * size, 100))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending hashes; with fewer words, the whole sequence is one."""
    data, offsets = utf8(texts)
    hashes, begin = word_hashes(data, offsets)
    last = max(len(hashes) - words + 1, 0)
    grams = np.zeros(last, np.uint64)
    for i in range(words):
        grams += hashes[i:i + last] * _STEPS[i]
    grams = mixed(grams)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if b - a >= words:
            yield np.unique(grams[a:b - words + 1])
        elif b > a:
            yield mixed(np.array([(hashes[a:b] * _STEPS[:b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield hashes[:0]


def _name(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _subsets(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and sizes of the subsets that can be the overlap with a partner."""
    spread = mixed(shingles)
    total, n = spread.sum(), len(shingles)
    sums, sizes = [], []
    for dropped in range(n - least_overlap(n, percent) + 1):
        for out in combinations(range(n), dropped):
            sums.append(total - spread[list(out)].sum() + np.uint64((n - dropped) * 0x10001))
            sizes.append(n - dropped)
    return mixed(np.array(sums, np.uint64)), np.array(sizes, np.int32)


def _signatures(words: int, percent: int):
    """Per document: the name and size of its set, and the keys of its subsets and lists.

    ``overlaps`` holds the size of a key's subset, or 0 for an inverted list.
    Copies of a set within one batch leave their keys out.
    """
    light = light_boundary(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, names, sizes, all_keys, all_overlaps = set(), [], [], [], []
            for texts in slices(batch["text"]):
                for shingles in shingle_sets(texts, words):
                    n, name = len(shingles), _name(shingles)
                    keys, overlaps = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
                    if n and name not in seen:
                        seen.add(name)
                        if n <= light:
                            subset_keys, subset_sizes = _subsets(shingles, percent)
                            keys.append(subset_keys)
                            overlaps.append(subset_sizes)
                        if n >= least_overlap(light + 1, percent):
                            first = shingles[:n - least_overlap(n, percent) + _needed(n)]
                            keys.append(first)
                            overlaps.append(np.zeros(len(first), np.int32))
                    names.append(name)
                    sizes.append(n)
                    all_keys.append(np.concatenate(keys).view(np.int64))
                    all_overlaps.append(np.concatenate(overlaps))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(k) for k in all_keys])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *all_keys]))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *all_overlaps])))],
                names=["doc_id", "name", "size", "keys", "overlaps"])

    return sign


def _whole_sets(words: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets = list(shingle_sets(texts, words))
                ends = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_name(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))], names=["name", "shingles"])

    return whole


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a finished step and let the driver drop the shuffle files of those before it."""
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.parquet(path)


def _required(percent: int, a: str, b: str) -> str:
    """SQL for the overlap that two sets of given sizes need."""
    return f"ceil({percent} * ({a} + {b}) / {100 + percent}D - 1e-9)"


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose Jaccard similarity reaches the threshold."""
    left = sets.select(F.col("name").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("name").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _heavy_links(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links that connect all heavy sets with a chain of similar sets between them."""
    # Positions by rarity; shingles of one set only come first and meet nobody.
    token = sets.select("name", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("key"))
    often = _stored(token.groupBy("key").agg(F.count("*").alias("often")).where("often > 1"), f"{folder}/often")
    shared = token.join(often, "key")
    of_set = Window.partitionBy("name")
    placed = (shared.withColumn("alone", F.col("size") - F.count("*").over(of_set))
              .withColumn("place", F.col("alone") + F.row_number().over(of_set.orderBy("often", "key")) - 1)
              .where(f"place <= size - ceil({percent} * size / 100D - 1e-9)"))
    lists = _stored(placed.select("key", "name", "size", "alone", "place"), f"{folder}/lists")

    typical = lists.groupBy("key").agg(F.min(F.struct("alone", "name", "size", "place")).alias("hub"))
    need = _required(percent, "size", "hub.size")
    stars = (lists.join(_stored(typical, f"{folder}/typical"), "key")
             .where(f"name <> hub.name AND place + {need} <= size AND hub.place + {need} <= hub.size")
             .select(F.greatest("name", "hub.name").alias("a"), F.least("name", "hub.name").alias("b")).distinct())
    first = _stored(_linked(stars, sets, percent), f"{folder}/first")

    known = components(first, f"{folder}/connected")
    label = _stored(lists.join(known, lists["name"] == known["node"], "left").select(
        "key", "name", "size", "place", F.coalesce("component", "name").alias("part")), f"{folder}/labelled")
    open_keys = label.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("key")
    left = _stored(label.join(open_keys, "key"), f"{folder}/open")
    x, y = left.alias("x"), left.alias("y")
    need = _required(percent, "x.size", "y.size")
    rest = (x.join(y, F.expr(f"x.key = y.key AND x.name > y.name AND x.part <> y.part "
                             f"AND x.place + {need} <= x.size AND y.place + {need} <= y.size"))
            .select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct())
    rest = _stored(rest, f"{folder}/rest").join(_stored(stars, f"{folder}/stars"), ["a", "b"], "left_anti")
    return first.union(_linked(rest, sets, percent))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document.

    Two documents link if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100; the component is the smallest id
    that links reach.  A text without words, or null, has an empty set and
    links with nothing.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard-join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = _stored(texts.mapInArrow(_signatures(words, percent),
                                      "doc_id long, name long, size long, keys array<long>, overlaps array<int>"), f"{folder}/signed")

    entry = signed.select("name", "size", F.explode(F.arrays_zip("keys", "overlaps")).alias("e")).select(
        F.col("e.keys").alias("key"), F.col("e.overlaps").alias("overlap"), "name", "size")
    group = ["key", "overlap"]
    several = _stored(entry.groupBy(*group).agg(F.min("name").alias("first"), F.max("name").alias("last"))
                      .where("first <> last").select(*group), f"{folder}/several")
    met = _stored(entry.join(several, group), f"{folder}/met")
    # Whoever links in a subset's group also links with its smallest set.
    subsets = met.where("overlap > 0")
    hubs = _stored(subsets.groupBy(*group).agg(F.min(F.struct("size", "name")).alias("hub")), f"{folder}/hubs")
    light = subsets.join(hubs, group).where(f"name <> hub.name AND 100 * overlap >= {percent} * (size + hub.size - overlap)").select(
        F.col("name").alias("a"), F.col("hub.name").alias("b"))

    partner = f"ceil({percent} * size / 100D - 1e-9)"
    alive = (met.where("overlap = 0").groupBy("name", "size").agg(F.count("*").alias("lists"))
             .where(f"lists >= greatest(1, ceil({SHARED_PERCENT} * {partner} / 100D - 1e-9))").select("name"))
    chosen = signed.groupBy("name").agg(F.min("doc_id").alias("doc_id")).join(alive, "name").select("doc_id")
    sets = _stored(texts.join(_stored(chosen.distinct(), f"{folder}/chosen"), "doc_id").select("text")
                   .mapInArrow(_whole_sets(words), "name long, shingles array<long>").where("size(shingles) > 0")
                   .dropDuplicates(["name"]), f"{folder}/sets")

    links = light.union(_heavy_links(sets, percent, folder))
    reached = _stored(components(_stored(links, f"{folder}/links"), f"{folder}/components"), f"{folder}/reached")
    labelled = _stored(signed.select("doc_id", "name", "size").join(reached, F.col("name") == F.col("node"), "left").select(
        "doc_id", "size", F.coalesce("component", "name").alias("part")), f"{folder}/parts")
    smallest = _stored(labelled.groupBy("part").agg(F.min("doc_id").alias("component_id")), f"{folder}/smallest")
    return labelled.join(smallest, "part").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)

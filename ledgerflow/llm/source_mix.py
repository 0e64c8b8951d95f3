"""Mixing sources to target weights, for documents that may belong to several sources.

Documents are aggregated by the set of sources they belong to.  A min-cost
flow routes the words of each set to the quotas of its sources; every further
repetition of a set costs more than the one before, so no data repeats while
unused data could fill the quota.  Documents are then taken in a seeded random
order until the flow of their set is used up.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import word_counter
from ledgerflow.session import new_work_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
SEED = 17


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """The words that the mix takes from each source.

    Sources in code point order, null last, have the weights in turn and
    share ``share`` times all words.  No target is above ``max_copies`` times
    its source's size; the excess is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, targets = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > max_copies * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in names if s in free}
        for s in sorted(full, key=names.index):
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        free -= full
    return targets


def route(capacity: dict[str, int], members: dict[str, list], quotas: dict, max_copies: int = MAX_COPIES) -> dict[str, int]:
    """Words to take from each membership set, by min-cost flow.

    ``members`` lists the sources of each set.  The k-th use of a set's words
    costs k.  Cheapest paths are augmented until no quota can get more.  The
    graph has one node per set and source, never per document.
    """
    graph: dict = defaultdict(dict)  # node -> node -> arcs [room, cost]
    arcs = []

    def arc(a, b, room: int, cost: int) -> None:
        i = len(arcs)
        arcs.extend([[b, room, cost], [a, 0, -cost]])
        graph[a].setdefault(b, []).append(i)
        graph[b].setdefault(a, []).append(i + 1)

    for key in sorted(capacity):
        for copy in range(1, max_copies + 1):
            arc("from", ("set", key), capacity[key], copy)
        for source in members[key]:
            arc(("set", key), ("source", source), capacity[key] * max_copies, 0)
    for source, quota in quotas.items():
        arc(("source", source), "to", round(quota), 0)

    while True:
        cost, came, queue, waiting = {"from": 0}, {}, deque(["from"]), {"from"}
        while queue:
            a = queue.popleft()
            waiting.discard(a)
            for i in (i for out in graph[a].values() for i in out):
                b, room, price = arcs[i]
                if room > 0 and cost[a] + price < cost.get(b, math.inf):
                    cost[b], came[b] = cost[a] + price, i
                    if b not in waiting:
                        waiting.add(b)
                        queue.append(b)
        if "to" not in came:
            break
        path, node = [], "to"
        while node != "from":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    return {key: sum(arcs[i ^ 1][1] for i in graph["from"].get(("set", key), [])) for key in capacity}


def membership(sources: Column) -> Column:
    """A text key of an array of source names: sorted, without repeats; null names count as a source of their own."""
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def mix(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", weights=WEIGHTS,
        share: float = SHARE, max_copies: int = MAX_COPIES, seed: int = SEED) -> tuple[DataFrame, dict, dict]:
    """How often the mix takes each document: (doc_id, members, size, copies), and the sizes and targets of the sources.

    ``sources`` is an array of the names of a document's sources.  A document
    of several sources counts toward the size of each.  Size is the number of
    words; a null text has none and is never taken.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'source-mix')}/sizes"
    docs.select(F.col(id_col).alias("doc_id"), membership(sources).alias("members"),
                word_counter()(F.col(text_col)).alias("size")).write.parquet(path)
    sized = spark.read.parquet(path)

    # Documents fall into random buckets, so that the running sum over a set
    # never needs all its documents in one place.
    buckets = 1 << max(4, math.ceil(math.log2(sized.count() + 1) / 2))
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.withColumn("place", order).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    held = dealt.groupBy("members", "bucket").agg(F.sum("size").alias("words"))
    capacity = {r.members: r.words for r in held.groupBy("members").agg(F.sum("words").alias("words")).collect()}
    sizes: dict = defaultdict(int)
    members = {key: json.loads(key) for key in capacity}
    for key, words in capacity.items():
        for source in members[key]:
            sizes[source] += words
    targets = source_targets(sizes, weights, share, max_copies)
    taken = route(capacity, members, targets, max_copies)

    # A local Arrow table has a known size, by which the planner decides on broadcasting.
    plan = spark.createDataFrame(pa.table({
        "members": pa.array(capacity, pa.string()),
        "whole": pa.array([taken[key] // max(words, 1) for key, words in capacity.items()], pa.int64()),
        "part": pa.array([taken[key] % max(words, 1) for key, words in capacity.items()], pa.int64())}))
    before = held.select("members", "bucket", (F.sum("words").over(
        Window.partitionBy("members").orderBy("bucket")) - F.col("words")).alias("before"))
    running = F.sum("size").over(Window.partitionBy("members", "bucket").orderBy("place", "doc_id")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("before") + F.col("running") - F.col("size") / 2
    copies = (dealt.withColumn("running", running).join(before, ["members", "bucket"]).join(plan, "members")
              .select("doc_id", "members", "size", (F.col("whole") + (middle < F.col("part")).cast("long")).alias("copies")))
    return copies.withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0)), dict(sizes), targets


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    copies, sizes, targets = mix(docs, F.array("source"))
    of_source = spark.createDataFrame(pa.table({
        "source": pa.array(sizes, pa.string()), "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array([targets[s] for s in sizes], pa.float64())})).withColumn("members", membership(F.array("source")))
    return copies.join(of_source, "members").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

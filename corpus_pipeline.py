"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; the result is stored before the next stage reads it, so a failed run
repeats one stage at most.  The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pair, exact_dedup, jaccard_join, language_id, source_mix
from ledgerflow.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, null and empty ones included, and those whose language is ambiguous."""
    model = language_id.fit(docs)
    if not model.languages:  # without labels to learn from, no language can be judged
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"), model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select("_row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, and one row of it if it was delivered more than once.

    Null and empty texts are equal, so one of them stays.
    """
    key = ["doc_id", "_digest"]
    dropped = exact_dedup.duplicate_groups(docs).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("_digest"))
    digests = docs.withColumn("_digest", F.sha2(exact_dedup.squeezed(F.col("text")), 256))
    return digests.join(dropped, key, "left_anti").dropDuplicates(key).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones; null and empty texts are similar to none."""
    dropped = jaccard_join.similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight: documents left out go, repeated ones come twice.

    A null source is one of its own; null and empty texts count no words.
    """
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text")))  # an id may have several texts
    copies = source_mix.mix(rows, F.array("source"), "_row")[0].where("copies > 0").select(F.col("doc_id").alias("_row"), F.col("copies").alias("_times"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back; all are null for a null text."""
    tokens = byte_pair.encode_and_decode(docs.select("doc_id", "source", "lang", "text"), byte_pair.read_ranks())
    return tokens.select("doc_id", "source", "lang", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                         (F.col("decoded") == F.encode("text", "UTF-8")).alias("lossless"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the stored token ids."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for turn, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{turn}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

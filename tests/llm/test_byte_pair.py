"""Encoding equals the tiktoken library's, and decoding gives the bytes back."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pair


@pytest.fixture(scope="module")
def ranks():
    return byte_pair.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


# Made-up texts with unusual spacing, scripts and lengths.
ODD = ["", " ", "   ", "a", " a", "a ", "a  b", "\n\n a\t b \n", "it's we'll 'tis", "x" * 5000, "ab" * 3000, "日本語のテキスト。" * 300,
       "12 345  6789", "a b  c", "\x1c \x1c\x85 \x85a", "é́ ñ", "😀😀 👩‍👩‍👧", "<|endoftext|> hi", "\r\n \r\n", "a \x00 b", "ß" * 700]


def test_matches_library_on_odd_texts(ranks, library):
    codec = byte_pair.Codec(ranks)
    random.seed(5)
    letters = [chr(c) for c in [*range(9, 14), *range(28, 128), 133, 160, 0xE9, 0x301, 0x416, 0x4E2D, 0x2003, 0x1F600, 0xFB01, 0x2167]]
    texts = ODD + ["".join(random.choices(letters + [" "] * 30, k=random.randint(1, 300))) for _ in range(400)]
    texts += ["".join(random.choices("aeinorst", k=2000))]
    packed = codec.encode(texts)
    for text, ids in zip(texts, packed):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text[:50])
    assert codec.decode(packed) == [t.encode() for t in texts]


def test_splits_like_library_on_every_character(ranks, library):
    """Character classes of the split pattern agree for all of Unicode."""
    split = byte_pair.Codec(ranks).split.findall
    for c in (chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000):
        text = f"a{c}1"
        assert library.encode_ordinary(text) == [t for p in split(text) for t in library._encode_single_piece(p)], repr(c)


def test_dataframe_columns(spark, ranks):
    rows = [(1, "hello world", "kept"), (2, None, "x"), (3, "", None), (3, "hello world", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = byte_pair.decode_ids(byte_pair.encode_text(docs, ranks), ranks)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(out.collect(), key=str) == sorted(byte_pair.encode_and_decode(docs, ranks).collect(), key=str)
    got = [(r.doc_id, None if r.decoded is None else bytes(r.decoded).decode()) for r in out.collect()]
    assert sorted(got, key=str) == [(1, "hello world"), (2, None), (3, ""), (3, "hello world")]
    assert byte_pair.encode_text(docs.limit(0), ranks).count() == 0


def test_job_digests(spark, sf0001, library):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: r for r in byte_pair.encoded_documents(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_texts_without_spaces_are_not_kept_for_good(monkeypatch):
    monkeypatch.setattr(byte_pair, "CACHED_BYTES", 1 << 16)
    codec = byte_pair.Codec(byte_pair.read_ranks())
    rng = random.Random(2)
    for _ in range(30):
        texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1000)) for _ in range(10)]
        assert [d.decode() for d in codec.decode(codec.encode(texts))] == texts
        assert codec.held == sum(2 * len(c) + len(i) for cache in (codec.first, codec.after_space) for c, i in cache.items()) < 1 << 18


def test_a_task_leaves_no_database_or_words_in_its_process(spark, ranks):
    docs = spark.range(0, 400, 1, 4).select("id", F.concat(F.lit("some text number "), "id").alias("text"))
    assert byte_pair.encode_and_decode(docs, ranks).where(F.col("decoded") == F.encode("text", "UTF-8")).count() == 400

    def held(batches):
        for _ in batches:
            found = byte_pair.Codec._own.values()
            yield pa.RecordBatch.from_pydict({"codecs": [len(found)], "held": [sum(len(c.after_space) + (c.db is not None) for c in found)]})

    # The same worker processes run the next tasks.
    rows = spark.range(0, 4, 1, 4).mapInArrow(held, "codecs long, held long").collect()
    assert any(r.codecs for r in rows) and not any(r.held for r in rows)

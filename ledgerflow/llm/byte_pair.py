"""Byte-level BPE encoding and decoding.

A text is cut into words by the split pattern.  The distinct words of a batch
become rows of (word, position, token), and a recursive DuckDB query joins
neighbouring tokens to the merge table, contracting each word's leftmost pair
of lowest rank until no pair of the word is in the table.  Decoding joins
token rows to the vocabulary and concatenates their bytes in position order.

Token ids are stored as packed little-endian unsigned 32-bit integers, the
form that training loaders map into memory.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import binary_array, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Distinct words whose ids a worker process remembers between batches.
CACHED_WORDS = 400_000
CACHED_BYTES = 32 << 20
# Words that one recursive query contracts; it bounds the query's memory.
QUERY_WORDS = 16_384
# Words of more bytes contract all pairs of the lowest rank in one step.
LONG_WORD = 48

# A row's key k is its word and, in the last bits, its position; with it are its
# token and the next token.  The pair at b.k contracts into the row after it, and
# positions stay dense.
_SHORT = """
WITH RECURSIVE step(i, k, t, n) AS (
  SELECT 0, k, t, lead(t) OVER (PARTITION BY k >> 6 ORDER BY k) FROM start
  UNION ALL
  SELECT i + 1, s.k - (s.k > b.k)::INT,
         CASE WHEN s.k = b.k + 1 THEN b.t ELSE s.t END,
         CASE WHEN s.k = b.k - 1 THEN b.t ELSE s.n END
  FROM step s JOIN (
    SELECT w, (w << 6) | (first_pair & 63) k, first_pair >> 6 t
    FROM (SELECT s.k >> 6 w, min((m.merged << 6) | (s.k & 63)) first_pair
          FROM step s JOIN merges m ON m.a = s.t AND m.b = s.n GROUP BY 1)
  ) b ON b.w = s.k >> 6
  WHERE s.k <> b.k
)
SELECT s.k, s.t FROM step s
JOIN (SELECT k >> 6 w, max(i) i FROM step GROUP BY 1) l ON l.w = s.k >> 6 AND l.i = s.i
ORDER BY s.k
"""

# For long words: the lowest rank of a word contracts at every second place of
# each run of such pairs.  That equals contracting them one by one from the
# left, unless the merged token can grow into a token of lower rank; then only
# the leftmost pair contracts.
_LONG = """
WITH RECURSIVE step(i, w, p, t) AS (
  SELECT 0, k >> 32, k & 4294967295, t FROM start
  UNION ALL
  SELECT i + 1, w, row_number() OVER (PARTITION BY w ORDER BY p), CASE WHEN take THEN best ELSE t END
  FROM (
    SELECT *, lag(take, 1, false) OVER (PARTITION BY w ORDER BY p) gone
    FROM (
      SELECT *, hit AND (CASE WHEN best IN (SELECT t FROM early) THEN nth = 1
                              ELSE row_number() OVER (PARTITION BY w, hit, p - nth ORDER BY p) % 2 = 1 END) take
      FROM (
        SELECT *, row_number() OVER (PARTITION BY w, hit ORDER BY p) nth
        FROM (
          SELECT *, coalesce(merged = best, false) hit
          FROM (
            SELECT s.*, m.merged, min(m.merged) OVER (PARTITION BY s.w) best
            FROM (SELECT *, lead(t) OVER (PARTITION BY w ORDER BY p) n FROM step) s
            LEFT JOIN merges m ON m.a = s.t AND m.b = s.n
          ) WHERE best IS NOT NULL
        )
      )
    )
  ) WHERE NOT gone
)
SELECT (s.w << 32) | s.p k, s.t FROM step s
JOIN (SELECT w, max(i) i FROM step GROUP BY 1) l ON l.w = s.w AND l.i = s.i
ORDER BY 1
"""

# The subquery puts the tokens in order; one thread keeps it.
_DECODE = """
SELECT d, string_agg(s, '') s
FROM (SELECT d, p, s FROM tokens JOIN vocabulary USING (t) ORDER BY p)
GROUP BY d
"""


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file: one base64 token and its rank per line.

    ``path`` is the file, or the folder that holds ``byte_bpe_multi_50k.tiktoken``;
    by default that folder is the environment variable ``TOKENIZER_DIR``.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANKS_FILE) if os.path.isdir(path) else path, "rb") as f:
        return f.read()


class Codec:
    """Encodes and decodes with one vocabulary; one per worker process."""

    _own: dict[int, Codec] = {}

    @classmethod
    def of(cls, content: bytes) -> Codec:
        key = hash(content)
        if key not in cls._own:
            cls._own = {key: cls(content)}
        return cls._own[key]

    def __init__(self, content: bytes):
        pairs = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.split = regex.compile(SPLIT_PATTERN)
        self.tables: dict[str, pa.Table] = {}
        self.ready: set = set()
        self.db = None
        self._forget()

    def _forget(self) -> None:
        self.first: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.held = 0  # bytes of the remembered chunks and their ids

    def release(self) -> None:
        """Free the database and the remembered chunks; the worker process may run other steps next.

        The next call of ``encode`` or ``decode`` opens the database again.
        """
        self._forget()
        if self.db is not None:
            self.db.close()
            self.db = None
        pa.default_memory_pool().release_unused()

    def _once(self, prepare) -> None:
        """Most workers only encode or only decode, so tables are made on first use."""
        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
            for name in self.tables:
                self._create(name)
        if prepare not in self.ready:
            self.ready.add(prepare)
            prepare()

    def _for_encoding(self) -> None:
        self.of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        merges, early = [], set()
        self.adjacent = np.zeros(65536, bool)  # byte pairs that some token holds side by side
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                self.adjacent[token[i - 1] << 8 | token[i]] = True
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    merges.append((left, right, rank))
                    early |= {part for part in (left, right) if part > rank}
        a, b, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._store("merges", a=np.ascontiguousarray(a), b=np.ascontiguousarray(b), merged=np.ascontiguousarray(merged))
        self._store("early", t=np.array(sorted(early), np.int32))

    def _for_decoding(self) -> None:
        self._store("vocabulary", t=np.array(list(self.ranks.values()), np.int32),
                    s=[token.decode("latin-1") for token in self.ranks])

    def _store(self, name: str, **columns) -> None:
        self.tables[name] = pa.table(columns)
        self._create(name)

    def _create(self, name: str) -> None:
        self.db.register("given", self.tables[name])
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _contract(self, long: bool, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word, by the recursive query."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        # No merge reaches over two bytes that no token holds side by side, so
        # the parts between such places are contracted on their own.
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.adjacent[data[:-1].astype(np.int32) << 8 | data[1:]]
        cut[ends[:-1]] = True
        part = np.cumsum(cut) - 1
        at = np.flatnonzero(cut)
        bits, kind, query = (32, np.int64, _LONG) if long else (6, np.int32, _SHORT)
        keys = ((part << bits) | (np.arange(len(data)) - at[part])).astype(kind)
        self.db.register("start", pa.table({"k": keys, "t": self.of_byte[data]}))
        out = self.db.sql(query).to_arrow_table()
        self.db.unregister("start")
        ids = out["t"].to_numpy().astype("<u4")
        counts = np.bincount(out["k"].to_numpy() >> bits, minlength=len(at))
        upto = np.concatenate([[0], np.cumsum(counts)])
        last = np.append(part[ends[:-1]], len(at))
        ends_at = (upto[last] * 4).tolist()
        packed, begin, found = ids.tobytes(), 0, []
        for end in ends_at:
            found.append(packed[begin:end])
            begin = end
        return found

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        ids: dict[str, bytes] = {}
        short, long = [], []
        for word in words:
            data = word.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                ids[word] = rank.to_bytes(4, "little")
            else:
                (short if len(data) <= LONG_WORD else long).append((word, data))
        for is_long, part in ((False, short), (True, long)):
            for begin in range(0, len(part), QUERY_WORDS):
                some = part[begin:begin + QUERY_WORDS]
                ids.update(zip((w for w, _ in some), self._contract(is_long, [d for _, d in some])))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text.

        Every space before a visible character starts a new word of the split
        pattern, so texts are first cut there, and only chunks not seen
        before go through the pattern.
        """
        self._once(self._for_encoding)
        if len(self.first) + len(self.after_space) > CACHED_WORDS or self.held > CACHED_BYTES:
            self._forget()
        cut = []
        for text in texts:
            chunks = text.split(" ") if not _SPACE_RUN.search(text) else _BEFORE_WORD.split(text)
            cut.append(chunks)
        new_first = {c[0] for c in cut} - self.first.keys()
        new_after = set().union(*(c[1:] for c in cut)) - self.after_space.keys()
        split = self.split.findall
        chunks = [(self.first, c, split(c)) for c in new_first] + [(self.after_space, c, split(" " + c)) for c in new_after]
        ids = self._encode_words({word for _, _, words in chunks for word in words})
        for cache, chunk, words in chunks:
            cache[chunk] = found = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])
            self.held += 2 * len(chunk) + len(found)
        after = self.after_space.__getitem__
        return [self.first[c[0]] + b"".join(map(after, c[1:])) for c in cut]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed ids stand for."""
        self._once(self._for_decoding)
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
        counts = np.fromiter((len(p) // 4 for p in packed), np.int64, len(packed))
        self.db.register("tokens", pa.table({
            "d": np.repeat(np.arange(len(packed)), counts), "p": np.arange(len(ids)), "t": ids}))
        out = self.db.sql(_DECODE).to_arrow_table()
        self.db.unregister("tokens")
        texts = [b""] * len(packed)
        for d, s in zip(out["d"].to_pylist(), out["s"].to_pylist()):
            texts[d] = s.encode("latin-1")
        return texts


_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r" (?=\S)")


def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The values of all batches in order, a slice at a time, so that no result of a whole batch is held."""
    for batch in batches:
        yield from slices(batch)


def encoder(spark: SparkSession, ranks: bytes):
    """A column function: text to packed token ids; null text gives null."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec.of(shared.value)
        for texts in pieces(batches):
            values = texts.to_pylist()
            found = iter(codec.encode([v for v in values if v is not None]))
            yield binary_array([None if v is None else next(found) for v in values])
        codec.release()

    return encode


def decoder(spark: SparkSession, ranks: bytes):
    """A column function: packed token ids to the bytes of the text; null gives null."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec.of(shared.value)
        for packed in pieces(batches):
            values = packed.to_pylist()
            found = iter(codec.decode([v for v in values if v is not None]))
            yield binary_array([None if v is None else next(found) for v in values])
        codec.release()

    return decode


def encode_text(docs: DataFrame, ranks: bytes, text: str | Column = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of ``text`` in column ``ids``.

    A null text gives null ids, an empty one empty ids.  A column that
    already has the name ``ids`` is replaced.
    """
    return docs.withColumn(ids, encoder(docs.sparkSession, ranks)(F.col(text) if isinstance(text, str) else text))


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the UTF-8 bytes that ``ids`` stand for in column ``decoded``."""
    return docs.withColumn(decoded, decoder(docs.sparkSession, ranks)(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encode_text`` and ``decode_ids`` in one pass, with one worker process per task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec.of(shared.value)
        for texts in pieces(batches):
            values = texts.to_pylist()
            found = codec.encode([v for v in values if v is not None])
            pairs = iter(zip(found, codec.decode(found)))
            both = [(None, None) if value is None else next(pairs) for value in values]
            yield pa.StructArray.from_arrays([binary_array([ids for ids, _ in both]), binary_array([back for _, back in both])], ["ids", "decoded"])
        codec.release()

    coded = docs.withColumn("_coded", code(text))
    return coded.withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the digest of its decoded text.

    A null text counts as empty.
    """
    ranks = read_ranks()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Byte-level BPE encoding and decoding with DuckDB queries inside each partition.

A text is split by a pattern, and every distinct piece is encoded once per
worker: a recursive query over (piece, position, token) rows joins adjacent
tokens with the merge table and contracts the leftmost pair of lowest rank
until no pair merges.  Decoding joins the tokens with the vocabulary and
concatenates their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.batches import text_slices

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts of common characters, for which the faster module has the same classes.
COMMON_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
UNCOMMON = re.compile("[\x1c-\x1f\x85²³¹¼½¾ɐ-\U0010ffff]")
#: Encoded pieces that a worker keeps for its next texts; beyond that only those stay that the next texts have.
KEPT_PIECES = 150_000
#: Pieces that one query encodes, and bytes of text that are split at once: several workers share an executor's memory.
#: Each query has a fixed cost, so the new pieces of one such stretch of text should mostly fit into one.
QUERY_PIECES = 20_000
SPLIT_BYTES = 1 << 19
#: Longer pieces would need a round of the query for each contraction; they contract the same
#: pairs in the same order from a queue, in memory that grows with the piece alone.
LONG_PIECE = 64

#: Words whose tokens no longer merge are handed on as ``done`` once, and leave the following rounds.
_ENCODE = """
WITH RECURSIVE state AS (
  SELECT word, pos, token, false AS done FROM pieces
  UNION ALL
  SELECT s.word, s.pos, CASE WHEN s.pos = b.at THEN b.merged ELSE s.token END AS token, b.word IS NULL AS done
  FROM state s LEFT JOIN (
    SELECT word, min(merged) AS merged, arg_min(pos, (merged << 32) + pos) AS at,
           arg_min(after, (merged << 32) + pos) AS gone
    FROM (SELECT word, pos, token, lead(token) OVER w AS following, lead(pos) OVER w AS after
          FROM state WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos))
    JOIN merges ON first = token AND second = following GROUP BY word) b USING (word)
  WHERE NOT s.done AND s.pos IS DISTINCT FROM b.gone
)
SELECT string_agg(token, ',' ORDER BY pos) AS ids, string_agg(letters, '' ORDER BY pos) AS letters
FROM state JOIN vocabulary USING (token) WHERE done GROUP BY word ORDER BY word"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def contract(tokens: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """Contract the leftmost pair of lowest rank until no pair merges."""
    size = len(tokens)
    tokens, after, before = list(tokens), list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < size:
            merged = merges.get((tokens[at], tokens[after[at]]))
            if merged is not None:
                heappush(waiting, merged << 32 | at)

    for at in range(size):
        offer(at)
    while waiting:
        merged, at = divmod(heappop(waiting), 1 << 32)
        if tokens[at] < 0 or after[at] >= size or merges.get((tokens[at], tokens[after[at]])) != merged:
            continue  # one of the two has merged with another since
        gone = after[at]
        tokens[at], tokens[gone], after[at] = merged, -1, after[gone]
        if after[at] < size:
            before[after[at]] = at
        offer(before[at])
        offer(at)
    return [t for t in tokens if t >= 0]


class ByteBPE:
    """Encoder and decoder of one worker; its DuckDB tables live in memory."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        first, second, merged = np.array(merges, np.int64).reshape(-1, 3).T
        tables = {
            "merges": {"first": first.astype(np.int32), "second": second.astype(np.int32), "merged": merged},
            # Bytes travel as the 256 first characters, so that tokens cut inside a character join as text.
            "vocabulary": {"token": np.array(list(ranks.values()), np.int32),
                           "letters": [t.decode("latin-1") for t in ranks]}}
        self.base = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        for name, columns in tables.items():
            self.base.register("given", pa.table(columns))
            self.base.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.merges = {(a, b): m for a, b, m in merges}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, tuple[str, bytes]] = {}

    def _encode(self, pieces: list[str]) -> None:
        raw = [p.encode() for p in pieces]
        data = np.frombuffer(b"".join(raw), np.uint8)
        self.base.register("pieces", pa.table({
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), np.fromiter(map(len, raw), np.int64, len(raw))),
            "pos": np.arange(len(data), dtype=np.int32), "token": self.byte_tokens[data]}))
        found = self.base.sql(_ENCODE).to_arrow_table()
        letters = [x.encode("latin-1") for x in found.column("letters").to_pylist()]
        self.known.update(zip(pieces, zip(found.column("ids").to_pylist(), letters)))

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.known) > KEPT_PIECES:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        new = [p for p in pieces if p not in self.known]
        short = [p for p in new if len(p) <= LONG_PIECE]
        for start in range(0, len(short), QUERY_PIECES):
            self._encode(short[start:start + QUERY_PIECES])
        for piece in new:
            if len(piece) > LONG_PIECE:
                ids = contract(self.byte_tokens[np.frombuffer(piece.encode(), np.uint8)].tolist(), self.merges)
                self.known[piece] = ",".join(map(str, ids)), b"".join([self.bytes_of[i] for i in ids])

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """The comma-joined ids of each text, and the bytes that they decode to."""
        split = [(SPLIT if UNCOMMON.search(t) else COMMON_SPLIT).findall(t) for t in texts]
        self.learn(set().union(*split))
        for pieces in split:
            coded = [self.known[p] for p in pieces]
            yield ",".join([c[0] for c in coded]), b"".join([c[1] for c in coded])


_workers: dict[str, ByteBPE] = {}


def _worker(name: str, vocabulary: bytes) -> ByteBPE:
    """The encoder of this Python process; a reused worker keeps what it has encoded."""
    if name not in _workers:
        lines = map(bytes.split, vocabulary.splitlines())
        _workers.clear()
        _workers[name] = ByteBPE({base64.b64decode(token): int(rank) for token, rank in lines})
    return _workers[name]


def encode_documents(documents: DataFrame, path: str, keep: bool = False) -> DataFrame:
    """Encode and decode each text of (doc_id, text); NULL is an empty text without tokens.

    Returns doc_id, n_tokens, the hash of the comma-joined ids and the hash of
    the decoded bytes; with ``keep`` also the ids themselves and the decoded text.
    Repeated rows are encoded alike, and other columns are left out.
    """
    with open(path, "rb") as file:
        vocabulary = file.read()
    name = hashlib.sha256(vocabulary).hexdigest()
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = _worker(name, shared.value)
        for batch in text_slices(batches, "text", SPLIT_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts, ids, hashes, decoded_hashes, decoded = [], [], [], [], []
            for joined, data in worker.encode_texts(texts):
                counts.append(joined.count(",") + 1 if joined else 0)
                hashes.append(hashlib.sha256(joined.encode()).hexdigest())
                decoded_hashes.append(hashlib.sha256(data).hexdigest())
                if keep:
                    ids.append(np.fromstring(joined, np.int32, sep=","))
                    decoded.append(data.decode())
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(hashes), "decoded_sha256": pa.array(decoded_hashes)}
            if keep:
                columns |= {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>, decoded string" * keep)


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and hashes of every document under the multilingual vocabulary in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

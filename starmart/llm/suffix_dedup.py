"""Removal of repeated text with suffix arrays built by the difference-cover algorithm.

A byte goes if it lies in a 50-byte string that also starts in a document with
a smaller id.  Equal strings must meet to be sorted together, so each string is
dealt out by the smallest hash of its 20-byte runs, and neighbouring strings
with the same smallest hash travel as one segment.  Segments whose hash occurs
in one document only stay behind.

Each task sorts the suffixes of its segments: the triples at two of three
positions get names, the names are sorted by recursion, the remaining suffixes
are ordered by their first byte and the next rank and merged in.  Neighbours
in that order with equal 50-byte prefixes are the repeated strings.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.batches import TextBatch, mix, pack_sorted, text_slices, unpack_sorted
from starmart.session import shared_dir

LENGTH = 50
RUN = 20
#: Bits of the map of repeated hashes that every task gets: 16 MB for any input.  If a very
#: large corpus fills it, more segments travel than need to; the result is the same.
MAP_BITS = 27
#: Low bits that hashes lose when they are compared for the map; a chance match only makes a segment travel.
DROPPED_BITS = 24
#: Segment bytes that are sorted at once, and text bytes gathered before they are handed on.
SORTED_BYTES = 1 << 18
GATHERED_BYTES = 24 << 20
LAST = np.iinfo(np.int64).max


def _segments(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, end of the last string and smallest run hash of each segment."""
    size = len(texts.data)
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - RUN + 1)
    low = texts.hashes(at, at + RUN)
    for gap in (1, 2, 4, 8, LENGTH - RUN + 1 - 16):
        low = np.minimum(low[gap:], low[:len(low) - gap])
    fits = np.ones(len(low) + 1, bool)
    reach = texts.bounds[1:, None] - np.arange(1, LENGTH)
    fits[np.clip(reach[reach >= 0], 0, len(low))] = False
    fits[-1] = False
    new = np.ones(len(low) + 1, bool)
    new[1:-1] = (low[1:] != low[:-1]) | (fits[1:-1] != fits[:-2])
    new[np.minimum(texts.bounds, len(low))] = True
    cuts = np.flatnonzero(new)
    keep = fits[cuts[:-1]]
    return cuts[:-1][keep], cuts[1:][keep] + LENGTH - 1, low[cuts[:-1][keep]]


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _slots(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two map bits of each hash, both in the same stretch of ``width`` bits."""
    first = _slot(keys)
    second = mix(keys >> np.uint64(DROPPED_BITS)) % np.uint64(width)
    return first, first // width * width + second.astype(np.int64)


def _map_width(parts: int) -> int:
    """Map bits that each of ``parts`` tasks fills, in whole bytes."""
    return -(-(1 << MAP_BITS) // (8 * parts)) * 8


def _repeated_hashes(documents: DataFrame, parts: int) -> np.ndarray:
    """The packed map of hashes that segments of several documents have."""
    width = _map_width(parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(text_slices(batches, "text"), [None]):
            if batch is not None:
                texts = TextBatch(batch.column("text"))
                starts, _, keys = _segments(texts)
                row = texts.row_of(starts)
                order = np.lexsort((keys, row))
                keys, row = keys[order], row[order]
                held.append(keys[np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[:len(keys)]])
                size += len(texts.data)
            if held and (batch is None or size >= GATHERED_BYTES):
                keys = np.sort(np.concatenate(held))
                cuts = np.searchsorted(_slot(keys), np.arange(parts + 1) * width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.array([pack_sorted(keys[a:b], DROPPED_BITS) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["part", "keys"])
                held, size = [], 0

    def repeated(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([unpack_sorted(k.as_py(), DROPPED_BITS) for k in table.column("keys")]))
        part = table.column("part")[0].as_py()
        flags = np.zeros(width, bool)
        for slot in _slots(keys[1:][keys[1:] == keys[:-1]], width):
            flags[slot - part * width] = True
        return pa.table({"part": [part], "flags": [np.packbits(flags).tobytes()]})

    found = (documents.select("text").mapInArrow(gather, "part long, keys binary")
             .groupBy("part").applyInArrow(repeated, "part long, flags binary").toArrow().to_pydict())
    flags = np.zeros(parts * width // 8, np.uint8)
    for part, own in zip(found["part"], found["flags"]):
        flags[part * width // 8:(part + 1) * width // 8] = np.frombuffer(own, np.uint8)
    return flags


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Numbers from 1 that sort like the keys."""
    order = np.argsort(keys)
    new = np.ones(len(keys), np.int64)
    new[1:] = keys[order][1:] != keys[order][:-1]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new)
    return names


def _joined(*columns: np.ndarray) -> np.ndarray:
    """Keys that sort like the tuples of the columns; wide columns are numbered first to fit 63 bits."""
    bits = [int(c.max()).bit_length() if len(c) else 0 for c in columns]
    keys = columns[0]
    for i, column in enumerate(columns[1:], 1):
        if sum(bits[:i + 1]) > 63:
            keys = _numbered(keys)
            bits[:i] = [len(keys).bit_length()] + [0] * (i - 1)
        keys = (keys << bits[i]) | column
    return keys


def suffix_ranks(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The rank of each suffix of ``text`` (numbers from 1), sorted by ``length`` items at least."""
    size = len(text)
    if size < 3:
        order = sorted(range(size), key=lambda i: tuple(text[i:]))
        return np.argsort(order)
    s = np.concatenate([text, np.zeros(5, text.dtype)]).astype(np.int64)
    one, two, rest = np.arange(1, size + 1, 3), np.arange(2, size + 1, 3), np.arange(0, size, 3)
    sample = np.concatenate([one, two])
    names = _numbered(_joined(s[sample], s[sample + 1], s[sample + 2]))
    if length > 3 and names.max() < len(names):
        names = suffix_ranks(np.concatenate([names[:len(one)], [0], names[len(one):]]), -(-length // 3))
        names = np.delete(names, len(one))
    order = np.argsort(names)
    rank = np.zeros(size + 5, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    # A remaining suffix compares with a sampled one by the items up to the next position that has a rank.
    merged = sample[order]
    ones, twos = merged[merged % 3 == 1], merged[merged % 3 == 2]
    by_one = _joined(s[:size + 2], rank[1:size + 3])
    by_two = _joined(s[:size + 2], s[1:size + 3], rank[2:size + 4])
    rest = rest[np.argsort(by_one[rest])]
    before = np.searchsorted(by_one[ones], by_one[rest]) + np.searchsorted(by_two[twos], by_two[rest])
    place = np.maximum.accumulate(before) + np.arange(len(rest))
    everything = np.empty(len(merged) + len(rest), np.int64)
    taken = np.zeros(len(everything), bool)
    taken[place] = True
    everything[place], everything[~taken] = rest, merged
    everything = everything[everything < size]
    out = np.empty(size, np.int64)
    out[everything] = np.arange(size)
    return out


def _first_owners(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each position of the concatenated segments, the smallest owner of a segment with its 50-byte string."""
    size = len(data)
    order = np.empty(size, np.int64)
    order[suffix_ranks(data.astype(np.int64) + 1)] = np.arange(size)
    padded = np.append(data, np.zeros(LENGTH + 8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[:size + LENGTH].copy().view(np.uint64).ravel()
    differs = np.zeros(size, bool)
    differs[0] = True
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        column = words[order + offset]
        differs[1:] |= column[1:] != column[:-1]
    whole = np.full(size, LAST)
    whole[_spread(starts, ends - starts - LENGTH + 1)] = np.repeat(owner, ends - starts - LENGTH + 1)
    first = np.flatnonzero(differs)
    lowest = np.minimum.reduceat(whole[order], first)
    out = np.empty(size, np.int64)
    out[order] = np.repeat(lowest, np.diff(np.append(first, size)))
    return out


def _carry(documents: DataFrame, flags: np.ndarray, parts: int) -> DataFrame:
    """Segments with a repeated hash, dealt to ``parts`` by hash and packed."""
    shared = documents.sparkSession.sparkContext.broadcast(flags)
    width = _map_width(parts)
    names = ("keys", "uids", "owners", "starts", "lengths", "data")

    def packed(held: dict[int, list[tuple[bytes, ...]]]) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(level=3).compress
        columns = zip(*([pack(b"".join(pieces)) for pieces in zip(*held[p])] for p in held))
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
                                          ["part", *names])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, held, size = shared.value, defaultdict(list), 0
        for batch in text_slices(batches, "text"):
            texts = TextBatch(batch.column("text"))
            starts, ends, keys = _segments(texts)
            keep = np.ones(len(keys), bool)
            for slot in _slots(keys, width):
                keep &= (repeated[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
            starts, ends, keys = starts[keep], ends[keep], keys[keep]
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts, ends, keys, part = starts[order], ends[order], keys[order], part[order]
            row = texts.row_of(starts)
            uid, owner = (batch.column(c).to_numpy() for c in ("uid", "owner"))
            cuts = np.searchsorted(part, np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            # Half a hash is enough to sort equal ones together.
            columns = ((keys >> np.uint64(32)).astype(np.uint32), uid[row], owner[row], starts - texts.bounds[row],
                       (ends - starts).astype(np.int32))
            for p in used.tolist():
                own = slice(cuts[p], cuts[p + 1])
                held[p].append((*(values[own].tobytes() for values in columns),
                                texts.data[_spread(starts[own], ends[own] - starts[own])].tobytes()))
            size += int((ends - starts).sum())
            if size >= GATHERED_BYTES:
                yield packed(held)
                held, size = defaultdict(list), 0
        if held:
            yield packed(held)

    return documents.mapInArrow(gather, "part long, keys binary, uids binary, owners binary, starts binary, "
                                        "lengths binary, data binary")


def _covered(table: pa.Table, buckets: int) -> pa.Table:
    """Spans to remove from each document, found in the segments of one part, packed by bucket."""
    unpack = zstandard.ZstdDecompressor().decompress
    read = lambda name, kind: np.frombuffer(b"".join(map(unpack, table.column(name).to_pylist())), kind)
    keys, uids, owners, places = read("keys", np.uint32), read("uids", np.int64), read("owners", np.int64), read("starts", np.int64)
    lengths, data = read("lengths", np.int32).astype(np.int64), read("data", np.uint8)
    begins = np.cumsum(lengths) - lengths
    texts = TextBatch(pa.array([b""], pa.large_binary()))
    content = np.empty(len(keys), np.uint64)
    step = 1 << 14
    for i in range(0, len(keys), step):
        own = slice(i, i + step)
        texts.data, texts._prefix = data[begins[i]:begins[own][-1] + lengths[own][-1]], None
        content[own] = texts.hashes(begins[own] - begins[i], begins[own] - begins[i] + lengths[own]) + lengths[own].astype(np.uint64)
    order = np.lexsort((owners, content, keys))
    # A segment whose hash no other one has came by a chance match in the map.
    alone = np.append(True, keys[order][1:] != keys[order][:-1])[:len(order)]
    order = order[~(alone & np.append(alone[1:], True)[:len(order)])]
    new = np.append(True, (keys[order][1:] != keys[order][:-1]) | (content[order][1:] != content[order][:-1]))[:len(order)]
    heads = order[new]
    kind = np.cumsum(new) - 1
    # Different segments are sorted in runs of about SORTED_BYTES that never part segments of one hash.
    total = np.cumsum(lengths[heads])
    group = np.flatnonzero(np.append(True, keys[heads][1:] != keys[heads][:-1]))[:len(heads)]
    cuts = group[np.append(True, np.diff(total[group] // SORTED_BYTES) > 0)[:len(group)]]
    spans = []
    bounds = np.searchsorted(kind, np.append(cuts, len(heads)))
    for a, b, first, last in zip(cuts, np.append(cuts[1:], len(heads)), bounds, bounds[1:]):
        own = heads[a:b]
        if last - first < 2:
            continue
        ends = np.cumsum(lengths[own])
        lowest = _first_owners(data[_spread(begins[own], lengths[own])], ends - lengths[own], ends, owners[own])
        for i in range(first, last, step):
            rows = order[i:min(i + step, last)]
            count = lengths[rows] - LENGTH + 1
            at = (ends - lengths[own])[kind[i:min(i + step, last)] - a]
            hit = lowest[_spread(at, count)] < np.repeat(owners[rows], count)
            row = np.repeat(np.arange(len(rows)), count)
            edge = np.ones(len(hit) + 1, bool)
            edge[1:-1] = (hit[1:] != hit[:-1]) | (row[1:] != row[:-1])
            edge = np.flatnonzero(edge)
            keep = hit[edge[:-1]]
            from_, to = edge[:-1][keep], edge[1:][keep]
            offset = from_ - (np.cumsum(count) - count)[row[from_]]
            start = places[rows][row[from_]] + offset
            spans.append(np.stack([uids[rows][row[from_]], start, start + to - from_ + LENGTH - 1]))
    spans = np.concatenate(spans, 1) if spans else np.zeros((3, 0), np.int64)
    bucket = spans[0] % buckets
    order = np.argsort(bucket, kind="stable")
    spans, cuts = spans[:, order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({"bucket": pa.array(used, pa.int64()),
                     "spans": pa.array([spans[:, cuts[b]:cuts[b + 1]].T.tobytes() for b in used], pa.binary())})


def _cut(documents: pa.Table, found: pa.Table) -> pa.Table:
    """Remove the spans from the documents of one bucket."""
    spans = np.frombuffer(b"".join(found.column("spans").to_pylist()), np.int64).reshape(-1, 3)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    uids = documents.column("uid").to_numpy()
    first, last = np.searchsorted(spans[:, 0], uids), np.searchsorted(spans[:, 0], uids, side="right")
    rows = []
    for text, a, b in zip(documents.column("text"), first.tolist(), last.tolist()):
        text = (text.as_py() or "").encode()
        kept, at, runs, end = [], 0, 0, -1
        for _, start, stop in spans[a:b].tolist():
            if start > end:
                kept.append(text[at:start])
                runs += 1
            end = max(end, stop)
            at = end
        kept.append(text[at:])
        kept = b"".join(kept)
        rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
    kept = documents.drop_columns(["text", "uid", "bucket"])
    for name, values in zip(("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), zip(*rows)):
        kept = kept.append_column(name, pa.array(values))
    return kept


def remove_repeats(documents: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Each row of (doc_id, text) without the strings of 50 bytes that a smaller doc_id has too.

    Returns doc_id, the columns named in ``others``, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and the ``kept`` bytes, which may end inside a character.  A
    NULL text is empty.  Rows with equal ids do not remove each other's text,
    and a NULL id counts as larger than all others.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("uid"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST) - 1)).alias("owner"))
    flags = _repeated_hashes(documents, parts)
    spans = (_carry(rows.select("uid", "owner", "text"), flags, parts).groupBy("part")
             .applyInArrow(lambda table: _covered(table, parts), "bucket long, spans binary"))
    texts = documents.select("doc_id", *others, "text", F.xxhash64("doc_id", "text").alias("uid")).select(
        "*", F.pmod("uid", F.lit(parts)).alias("bucket"))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return result.empty_table()
        return _cut(left, right).cast(result)

    kinds = [(c, documents.schema[c].dataType) for c in ("doc_id", *others)]
    result = pa.schema([*((c, to_arrow_type(kind)) for c, kind in kinds), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
    fields = ", ".join(f"`{c}` {kind.simpleString()}" for c, kind in kinds)
    return texts.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(
        cut, f"{fields}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document in the ``documents`` table, by size and hash."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")

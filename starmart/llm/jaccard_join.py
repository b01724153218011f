"""Similarity join of documents by the Jaccard index of their word shingles, with parity sketches.

A document's shingles are dealt by hash to the cells of a sketch, and each
cell keeps the XOR of its shingle hashes.  A shingle that only one of two
documents has changes one cell, so the number of differing cells never
exceeds the number of differing shingles.  Sketches of one size band have more
cells than similar documents can differ in: similar documents agree in some
cell, and joining on single cells finds them.  A second sketch of single parity
bits rules out most candidates, again because its Hamming distance never
exceeds the number of differing shingles; the rest are verified on their whole
shingle sets.

Cells that many documents share are not expanded into pairs.  Their members
are compared with one of them, which joins groups of copies.  Similar
documents agree in more cells than one, so each may leave out as many of its
most common cells as it has to spare, and still meets its partners in another;
only members that are not joined yet are compared in the common cells that stay.
Documents with equal shingle sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.llm.batches import WHITE_SPACE, TextBatch, mix, pack_sorted, run_hashes, text_slices, unpack_sorted
from starmart.operators.graph import component_roots
from starmart.session import shared_dir

SHINGLE_WORDS = 5
#: Sets up to this size are joined on their first shingles in hash order instead of cells,
#: of which small sets would leave many empty.
SMALL_SET = 40
#: First shingles of a small set beyond those that must hold one of each partner's.
SMALL_SPARE = 8
#: A cell with more nodes is common; rarer ones are expanded into pairs.
RARE = 6
#: Text bytes whose cells a task gathers before it hands them on.
GATHERED_BYTES = 16 << 20
FLAG_BITS = 22
#: Fewest bits of the sketch that rules out candidates before their sets are read; larger sets have
#: a power of two that is at least their size.
SKETCH_BITS = 1024
#: Low bits that shingle hashes lose when whole sets are compared; 48 bits stay.
DROPPED_BITS = 16


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle, empty ones none."""
    texts = TextBatch(column).lower()
    starts, ends = texts.spans(~WHITE_SPACE[texts.data])
    words = texts.hashes(starts, ends)
    runs = run_hashes(words, SHINGLE_WORDS)
    bounds = np.searchsorted(starts, texts.bounds)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(runs[first:last - SHINGLE_WORDS + 1])
        else:
            yield run_hashes(words[first:last], last - first)[:1] if last > first else runs[:0]


def _node(shingles: np.ndarray) -> np.int64:
    """An identifier that equal shingle sets share."""
    return (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)


def _most_differing(size: int) -> int:
    """In how many shingles two similar sets of at most ``size`` can differ: a fifth of their union."""
    return 2 * size // 9


def _spare(differing: int) -> int:
    """Cells beyond those that can differ; so many may be common or empty without loss."""
    return 2 + differing // 4


def _cell_groups(size: int) -> tuple[int, list[int]]:
    """How many first shingles, and which sketches by size band, find the partners of a set of ``size``."""
    first = min(size, size - -(-4 * size // 5) + 1 + SMALL_SPARE) if size * 4 <= SMALL_SET * 5 else 0
    band = int(size - 1).bit_length()
    return first, [] if size <= SMALL_SET else [band, band + 1] if 5 * size > 4 << band else [band]


def _places(shingles: np.ndarray, band: int) -> np.ndarray:
    """The cell of each shingle in the sketch of a size band; sorted like the shingles."""
    differing = _most_differing(1 << band)
    cells = differing + 1 + _spare(differing)
    return (((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)).astype(np.int64)


def sketch_cells(shingles: np.ndarray) -> np.ndarray:
    """The join keys of one set: its filled sketch cells for each size band that it can have partners in.

    The lowest bit of a key tells which of the set's (at most two) groups of cells it belongs to.
    """
    first, bands = _cell_groups(len(shingles))
    keys = [mix(shingles[:first]) | np.uint64(1)]
    for band in bands:
        places = _places(shingles, band)
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        cells = np.bitwise_xor.reduceat(mix(shingles), starts)
        keys.append(mix(cells + mix((places[starts] + (band << 40)).astype(np.uint64))) & ~np.uint64(1) | np.uint64(band & 1))
    return np.concatenate(keys)


def spare_cells(shingles: np.ndarray) -> tuple[int, int]:
    """How many cells of each group, by the lowest bit of their keys, a set can leave out and still meet its partners."""
    size, spare = len(shingles), [0, 0]
    first, bands = _cell_groups(size)
    if first:
        spare[1] = first - (size - -(-4 * size // 5) + 1)
    for band in bands:
        places = _places(shingles, band)
        filled = 1 + np.count_nonzero(places[1:] != places[:-1])
        largest = min(5 * size // 4, 1 << band)  # of the set's partners in this band
        spare[band & 1] = max(0, filled - (size + largest) // 9 - 1)
    return spare[0], spare[1]


def parity_bits(shingles: np.ndarray) -> bytes:
    """Of each bit's shingles, whether their number is odd."""
    bits = max(SKETCH_BITS, 1 << max(0, len(shingles) - 1).bit_length())
    places = (mix(shingles) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes()


def parity_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """In how many parity bits each pair of sketches differs; the longer one is folded to the other's size."""
    widths = np.stack([pc.binary_length(side).to_numpy(zero_copy_only=False) for side in (left, right)], 1)
    distances = np.zeros(len(left), np.int64)
    for pair in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == pair).all(1))
        bits = [np.frombuffer(b"".join(side.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1)
                for side in (left, right)]
        while bits[0].shape[1] != bits[1].shape[1]:
            longer = int(bits[1].shape[1] > bits[0].shape[1])
            half = bits[longer].shape[1] // 2
            bits[longer] = bits[longer][:, :half] ^ bits[longer][:, half:]
        distances[rows] = np.bitwise_count(bits[0] ^ bits[1]).sum(1, dtype=np.int64)
    return distances


def document_nodes(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node, sketch, spare_even, spare_odd) of every row of (doc_id, text)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            size, node, sketch, even, odd = zip(*((len(s), int(_node(s)), parity_bits(s), *spare_cells(s))
                                                  for s in shingle_sets(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(sketch),
                 pa.array(even, pa.int32()), pa.array(odd, pa.int32())],
                ["doc_id", "n_shingles", "node", "sketch", "spare_even", "spare_odd"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, n_shingles long, node long, sketch binary, spare_even int, spare_odd int")


def _cells(documents: DataFrame, parts: int) -> DataFrame:
    """Packed (key, node) arrays of all cells, dealt to ``parts`` by the upper half of the key; the lower half travels."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, size = [], [], 0

        def packed() -> pa.RecordBatch:
            key, node = np.concatenate(keys), np.concatenate(nodes)
            part = (((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
            order = np.lexsort((node, part))
            key, node, part = key[order].astype(np.uint32), node[order], part[order]
            cuts = np.searchsorted(part, np.arange(parts + 1))
            rows = []
            for p in range(parts):
                own = slice(cuts[p], cuts[p + 1])
                names, counts = np.unique(node[own], return_counts=True)
                rows.append((p, key[own].tobytes(), names.tobytes(), counts.astype(np.int32).tobytes()))
            return pa.RecordBatch.from_pydict(dict(zip(("part", "keys", "nodes", "counts"), map(list, zip(*rows)))))

        for batch in text_slices(batches, "text"):
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles):
                    keys.append(sketch_cells(shingles))
                    nodes.append(np.full(len(keys[-1]), _node(shingles)))
            size += batch.column("text").nbytes
            if size >= GATHERED_BYTES and keys:
                yield packed()
                keys, nodes, size = [], [], 0
        if keys:
            yield packed()

    return documents.select("text").mapInArrow(gather, "part long, keys binary, nodes binary, counts binary")


def _match_cells(cells: pa.Table) -> pa.Table:
    """Pairs of nodes from rare cells and from the stars of common ones, and who is in which common cell of what size."""
    read = lambda name, kind: np.frombuffer(b"".join(cells.column(name).to_pylist()), kind)
    keys, nodes = read("keys", np.uint32), np.repeat(read("nodes", np.int64), read("counts", np.int32))
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = keys[1:] == keys[:-1]
    shared = again[1:] | again[:-1]
    keys, nodes = keys[shared], nodes[shared]
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    once = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))[:len(keys)]
    keys, nodes = keys[once], nodes[once]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
    count = np.diff(np.append(first, len(keys)))
    common = np.repeat(count > RARE, count)
    pairs = []
    for gap in range(1, RARE):
        same = np.flatnonzero((keys[gap:] == keys[:-gap]) & ~common[gap:])
        pairs.append(np.stack([nodes[same], nodes[same + gap]]))
    # The centre of a common cell is its node of lowest rank in an order that differs from cell to cell.
    rank = mix(nodes.view(np.uint64) ^ mix(keys.astype(np.uint64)))
    where = np.flatnonzero(common)
    by_rank = where[np.lexsort((rank[where], keys[where]))]
    starts = np.flatnonzero(np.append(True, keys[by_rank][1:] != keys[by_rank][:-1]))[:len(by_rank)]
    centre = np.repeat(nodes[by_rank[starts]], np.diff(np.append(starts, len(by_rank))))
    pairs.append(np.stack([np.minimum(centre, nodes[by_rank]), np.maximum(centre, nodes[by_rank])]))
    found = np.unique(np.concatenate(pairs, 1), axis=1)
    found = found[:, found[0] != found[1]]
    members = np.stack([cells.column("part")[0].as_py() << 32 | keys[where].astype(np.int64), nodes[where]])
    both = np.concatenate([found, members], 1)
    shares = np.concatenate([np.zeros(found.shape[1], np.int64), np.repeat(count, count)[where]])
    return pa.table({"a": both[0], "b": both[1], "members": shares})


def _sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the wanted nodes, once each.

    The scan keeps sets by a bitmap of node hashes, whose size is fixed, so no
    text is shuffled; the few sets that it keeps beyond those wanted do no harm.
    """
    flags = np.zeros(1 << FLAG_BITS, bool)
    marks = wanted.select((F.col("node").bitwiseAND((1 << FLAG_BITS) - 1)).alias("flag")).distinct().toArrow()
    flags[marks.column("flag").to_numpy()] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flagged, seen = np.unpackbits(shared.value).view(bool), set()
        for batch in text_slices(batches, "text"):
            rows = []
            for shingles in shingle_sets(batch.column("text")):
                node = int(_node(shingles))
                if flagged[node & ((1 << FLAG_BITS) - 1)] and len(shingles) and node not in seen:
                    seen.add(node)
                    rows.append((node, pack_sorted(shingles, DROPPED_BITS)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["node", "shingles"])

    return documents.select("text").mapInArrow(keep, "node long, shingles binary").dropDuplicates(["node"])


def _plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and parity bits allow a similarity of 80 %."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in ("m", "n")]
            distance = parity_distances(batch.column("s"), batch.column("t"))
            fits = 9 * distance <= sizes[0] + sizes[1]
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    left = sketches.select(F.col("node").alias("a"), F.col("n_shingles").alias("m"), F.col("sketch").alias("s"))
    right = sketches.select(F.col("node").alias("b"), F.col("n_shingles").alias("n"), F.col("sketch").alias("t"))
    return (pairs.join(left, "a").join(right, "b").where("5 * least(m, n) >= 4 * greatest(m, n)")
            .select("a", "b", "m", "n", "s", "t").mapInArrow(near, "a long, b long"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets share at least 80 % of their union."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                left, right = unpack_sorted(left, DROPPED_BITS), unpack_sorted(right, DROPPED_BITS)
                if min(len(left), len(right)) * 5 < max(len(left), len(right)) * 4:
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([left, right]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= 80 * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def _near_members(members: pa.Table) -> pa.Table:
    """The pairs that share a cell but no component, and whose sizes and parity bits allow a similarity of 80 %.

    Only these leave the task; members of one cell are compared one with the rest, so memory grows with their number alone.
    """
    cell, node, size, root = (members.column(c).to_numpy() for c in ("cell", "node", "n_shingles", "root"))
    order = np.lexsort((size, cell))
    cell, node, size, root = cell[order], node[order], size[order], root[order]
    sketches = members.column("sketch").take(pa.array(order))
    cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
    pairs = [np.zeros((2, 0), np.int64)]
    for first, last in zip(cuts.tolist(), cuts[1:].tolist()):
        bits = [np.frombuffer(s, np.uint64) for s in sketches[first:last].to_pylist()]
        width = min(map(len, bits))
        bits = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width)) for b in bits])
        own, ends = slice(first, last), np.searchsorted(size[first:last], 5 * size[first:last] // 4, side="right")
        nodes, sizes, roots = node[own], size[own], root[own]
        for i, end in enumerate(ends.tolist()):
            rest = i + 1 + np.flatnonzero(roots[i + 1:end] != roots[i])
            distance = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
            near = nodes[rest[9 * distance <= sizes[rest] + sizes[i]]]
            pairs.append(np.stack([np.minimum(near, nodes[i]), np.maximum(near, nodes[i])]))
    a, b = np.unique(np.concatenate(pairs, 1), axis=1)
    return pa.table({"a": a, "b": b})


def _across(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose nodes are not in one component yet."""
    for side in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("component").alias(f"{side}_root")), side, "left")
    return pairs.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")


def link_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of (doc_id, text).

    Two documents link when their sets of five-word shingles share at least
    80 % of their union; ``component_id`` is the smallest doc_id that links
    reach.  Texts without words link with nothing; repeated rows are kept and
    share a component; a NULL doc_id never names a component if there is another.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = document_nodes(documents).checkpoint()
    matched = (_cells(documents, parts).groupBy("part").applyInArrow(_match_cells, "a long, b long, members long")
               .checkpoint())
    sketches = nodes.dropDuplicates(["node"])
    pairs = _plausible(matched.where("members = 0").select("a", "b").distinct(), sketches).checkpoint()

    sets = _sets_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("node"))).checkpoint()
    # One pair for each node first: most others then lie within a component and need no check.
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = _verified(nearest, sets).checkpoint()
    links = links.unionByName(_verified(_across(pairs.exceptAll(nearest), component_roots(links, "a", "b")), sets)).checkpoint()
    roots = component_roots(links, "a", "b")

    # Members of common cells that are in different components are compared, unless they meet in a rarer cell.
    odd = F.col("cell") % 2
    by_size = Window.partitionBy("node", odd).orderBy(F.desc("members"), "cell")
    rooted = (matched.where("members > 0").select(F.col("a").alias("cell"), F.col("b").alias("node"), "members")
              .withColumn("place", F.row_number().over(by_size))
              .join(sketches.select("node", "n_shingles", "spare_even", "spare_odd"), "node")
              .where(F.col("place") > F.when(odd == 1, F.col("spare_odd")).otherwise(F.col("spare_even")))
              .join(roots, "node", "left").select("cell", "node", "n_shingles", F.coalesce("component", "node").alias("root")))
    mixed = rooted.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("cell")
    left_over = (rooted.join(mixed, "cell").join(sketches.select("node", "sketch"), "node")
                 .groupBy(F.pmod("cell", F.lit(8 * parts))).applyInArrow(_near_members, "a long, b long").distinct())
    left_over = _plausible(left_over, sketches).checkpoint()
    more = _sets_of(documents, left_over.select(F.explode(F.array("a", "b")).alias("node")))
    links = links.unionByName(_verified(left_over, more))

    roots = component_roots(links, "a", "b")
    grouped = nodes.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("component", "node")).checkpoint()
    names = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document in the ``documents`` table."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

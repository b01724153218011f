"""Hard negatives for contrastive training: cover trees over norm-augmented vectors.

A hard negative of an anchor and one of its positives has another label, yet
scores nearly as high as the positive.  Scores are inner products, for which no
triangle inequality holds.  One more coordinate brings all candidates to the
same norm; then distance and inner product order them alike, and the covering
radius of a tree node bounds the scores of everything below it.

Each task builds trees of the candidates that it reads, so nothing is shuffled
by vector.  Blocks of anchors meet every tree: the search goes down the nodes
with the best bounds first, skips nodes whose bounds lie outside the wanted
windows of scores, and computes exact scores in the leaves.  What a task found
in one tree tightens the bounds in the next.  The first search finds each
anchor's positives, the second the negatives within their windows.

Rows without id or label take no part, nor do those whose vector is NULL or
empty or has a NULL, NaN or infinite entry; vectors of different lengths are
never compared.  Repeated candidates count as often as they occur; a repeated
anchor is searched for once.  Other columns are ignored.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.vectors import pack_vectors, unpack_vectors
from starmart.session import shared_dir

#: An entry x counts as floor(STEPS * x), so that scores are exact integers.
STEPS = 256
POSITIVES = 5
NEGATIVES = 10
#: Negatives score between these percentages of their positive.
WINDOW = (30, 90)
TREE_ROWS = 16_384
#: Nodes with more candidates are split, into as many children as leave each so many on average, or ``CHILDREN``.
LEAF_ROWS = 512
CHILDREN = 16
ANCHORS_IN_BLOCK = 2_048


@dataclass
class CoverTree:
    """Candidates in leaf order, and nodes that each cover a run of them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float  # of every augmented vector
    centres: np.ndarray
    radii: np.ndarray
    runs: list[tuple[int, int]]
    children: list[list[int]]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> "CoverTree":
        squares = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        points = np.column_stack([vectors.astype(float), np.sqrt(squares.max() - squares)])
        order, at = np.arange(len(ids)), 0
        centres, radii, runs, children = [], [], [], []

        def add(first: int, last: int, centre: int) -> int:
            away = np.linalg.norm(points[order[first:last]] - points[centre], axis=1)
            centres.append(centre)
            radii.append(away.max())
            runs.append((first, last))
            children.append([])
            return len(centres) - 1

        add(0, len(ids), 0)
        while at < len(centres):
            first, last = runs[at]
            if last - first > LEAF_ROWS and radii[at] > 0:
                members = order[first:last]
                nearest = np.linalg.norm(points[members] - points[centres[at]], axis=1)
                owner, picked = np.zeros(len(members), np.int64), [centres[at]]
                # The next centre is a member that no other covers within half the radius.
                while nearest.max() > radii[at] / 2 and len(picked) < min(CHILDREN, 1 + len(members) // LEAF_ROWS):
                    picked.append(members[(nearest > radii[at] / 2).argmax()])
                    away = np.linalg.norm(points[members] - points[picked[-1]], axis=1)
                    owner[away < nearest] = len(picked) - 1
                    nearest = np.minimum(nearest, away)
                order[first:last] = members[np.argsort(owner, kind="stable")]
                ends = first + np.cumsum(np.bincount(owner, minlength=len(picked)))
                children[at] = [add(a, b, c) for a, b, c in zip([first, *ends[:-1].tolist()], ends.tolist(), picked) if b > a]
            at += 1
        small = np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
        return cls(ids[order], labels[order], vectors[order].astype(small), float(np.sqrt(squares.max())),
                   vectors[centres].astype(small), np.array(radii), runs, children)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each query can have in each node."""
        scores = queries @ self.centres.T.astype(float)
        length = np.linalg.norm(queries, axis=1)[:, None]
        total = length**2 + self.norm**2
        away = np.sqrt(np.maximum(total - 2 * scores, 0))
        low = np.maximum(scores - length * self.radii, (total - (away + self.radii) ** 2) / 2)
        high = np.minimum(scores + length * self.radii, (total - np.maximum(away - self.radii, 0) ** 2) / 2)
        slack = 0.01 + 1e-9 * total  # rounding never hides a score
        return low - slack, high + slack


class Best:
    """The ``count`` best candidates of one anchor in each of its windows of scores."""

    def __init__(self, windows: list[tuple[int, int]], count: int):
        self.count = count
        self.tops = np.array([high for _, high in windows], float)
        self.floors = np.array([low for low, _ in windows], float)
        self.found = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)

    def open_to(self, low: float, high: float) -> bool:
        """Whether scores between the two can change a window."""
        return bool(((high >= self.floors) & (low <= self.tops)).any())

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.floors[:, None]) & (scores <= self.tops[:, None])
        for k in np.flatnonzero(inside.any(1)).tolist():
            held, names = (np.concatenate(pair) for pair in zip(self.found[k], (scores[inside[k]], ids[inside[k]])))
            order = np.lexsort((names, -held))[:self.count]
            self.found[k] = held[order], names[order]
            if len(order) == self.count:
                self.floors[k] = held[order[-1]]  # ties still count: their id may be smaller


def search(tree: CoverTree, query: np.ndarray, label: int, same: bool, low: list[float], high: list[float], best: Best) -> None:
    """Put the tree's candidates with the same label, or with another one, into ``best``."""
    top = float(best.tops.max())
    heap = [(-min(high[0], top), 0)]
    while heap and -heap[0][0] >= best.floors.min():
        _, node = heappop(heap)
        if not best.open_to(low[node], high[node]):
            continue
        for child in tree.children[node]:
            if best.open_to(low[child], high[child]):
                heappush(heap, (-min(high[child], top), child))
        if not tree.children[node]:
            run = slice(*tree.runs[node])
            wanted = (tree.labels[run] == label) == same
            best.add((tree.vectors[run] @ query)[wanted], tree.ids[run][wanted])


# -- Spark -------------------------------------------------------------------------------------
def build_trees(candidates: DataFrame) -> DataFrame:
    """Trees of up to ``TREE_ROWS`` candidates (id, label, vector) each, built where the rows are read."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}

        def tree(size: int) -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting.pop(size))
            built = CoverTree.build(rows["id"].to_numpy(), rows["label"].to_numpy(), unpack_vectors(rows["vector"].to_pylist(), size))
            return pa.record_batch([pa.array([size], pa.int32()), pa.array([pickle.dumps(built)], pa.binary())], ["size", "tree"])

        for batch in batches:
            sizes = np.array([len(v) // 8 for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                for start in range(0, rows.num_rows, TREE_ROWS):
                    waiting.setdefault(size, []).append(rows.slice(start, TREE_ROWS))
                    if sum(b.num_rows for b in waiting[size]) >= TREE_ROWS:
                        yield tree(size)
        for size in list(waiting):
            yield tree(size)

    return candidates.select("id", "label", "vector").mapInArrow(build, "size int, tree binary")


def search_trees(trees: DataFrame, anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """Every task's best candidates for each anchor and window: number, place of the window, score, id.

    ``anchors`` has number, label, vector and an array of windows (low, high)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, size = batch.column("block")[row].as_py(), batch.column("size")[row].as_py()
                if block not in blocks:
                    asked = batch.column("anchors")[row].as_py()
                    blocks[block] = asked, [Best([(w["low"], w["high"]) for w in a["windows"]], count) for a in asked]
                fit = [(a, best) for a, best in zip(*blocks[block]) if len(a["vector"]) == 8 * size and len(best.tops)]
                if not fit:
                    continue
                tree = pickle.loads(batch.column("tree")[row].as_py())
                tree.vectors = tree.vectors.astype(float)
                queries = unpack_vectors([a["vector"] for a, _ in fit], size).astype(float)
                for start in range(0, len(fit), 256):
                    low, high = tree.bounds(queries[start:start + 256])
                    for k, (anchor, best) in enumerate(fit[start:start + 256]):
                        search(tree, queries[start + k], anchor["label"], same, low[k].tolist(), high[k].tolist(), best)
        for asked, found in blocks.values():
            rows = [(a["number"], place, scores, ids) for a, best in zip(asked, found) for place, (scores, ids) in enumerate(best.found)]
            sizes = [len(r[3]) for r in rows]
            if sum(sizes):
                yield pa.record_batch([
                    pa.array(np.repeat([r[0] for r in rows], sizes)), pa.array(np.repeat([r[1] for r in rows], sizes).astype(np.int32)),
                    pa.array(np.concatenate([r[2] for r in rows]).astype(np.int64)), pa.array(np.concatenate([r[3] for r in rows]))],
                    ["number", "place", "score", "id"])

    blocks = anchors.groupBy(F.floor(F.col("number") / ANCHORS_IN_BLOCK).alias("block")).agg(
        F.collect_list(F.struct("number", "label", "vector", "windows")).alias("anchors"))
    return trees.crossJoin(blocks).mapInArrow(run, "number long, place int, score long, id long")


def _first(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each anchor and window, with their ``rank``."""
    order = Window.partitionBy("number", "place").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """The best ``negatives`` of each anchor and each of its best ``positives``, within the window of scores.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  Higher scores
    come first, then smaller ids.  A positive with a negative score has no window."""
    spark = embeddings.sparkSession
    folder = f"{shared_dir(spark)}/negatives-{uuid.uuid4().hex}"
    pack = F.arrow_udf(lambda column: pack_vectors(column, STEPS), "binary")
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                             pack(F.col(vector)).alias("vector"), is_anchor.alias("is_anchor")).where("id is not null and label is not null and vector is not null")
    build_trees(rows).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    anchors = rows.where("is_anchor").select("id", "label", "vector").distinct().withColumn("number", F.monotonically_increasing_id())
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    every = F.array(F.struct(F.lit(-2**62).alias("low"), F.lit(2**62).alias("high")))
    # An anchor finds itself too, unless others score higher: ask for one more, and leave out one row that is the anchor.
    found = _first(search_trees(trees, anchors.withColumn("windows", every), True, positives + 1), positives + 1)
    own = F.arrow_udf(lambda column: pa.array([int((unpack_vectors([v], len(v) // 8) ** 2).sum()) for v in column.to_pylist()], pa.int64()), "long")
    marked = found.join(anchors.select("number", F.col("id").alias("anchor_id"), own("vector").alias("own")), "number")
    itself = F.min(F.when((F.col("id") == F.col("anchor_id")) & (F.col("score") == F.col("own")), F.col("rank"))).over(Window.partitionBy("number"))
    others = (marked.withColumn("itself", F.coalesce(itself, F.lit(positives + 1))).where("rank <> itself")
              .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")))
    low, high = window
    # In whole numbers: 100 * score lies between low and high times the positive's score.
    bounds = F.transform("positives", lambda p: F.struct(
        F.ceil(p["score"] * low / 100).alias("low"), F.floor(p["score"] * high / 100).alias("high")))
    anchors.join(others, "number").withColumn("windows", bounds).write.parquet(f"{folder}/windows")
    asked = spark.read.parquet(f"{folder}/windows")
    chosen = _first(search_trees(trees, asked, False, negatives), negatives)
    positive = F.element_at("positives", F.col("place") + 1)
    return chosen.join(asked.select("number", F.col("id").alias("anchor_id"), "positives"), "number").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))

"""Whitening of embeddings: principal components by spectral divide and conquer.

The executors reduce the vectors to their mean and covariance, which has one
row per dimension however many vectors there are.  Its eigenvectors come from
QDWH: the polar factor of the covariance, shifted to a point inside its
spectrum, projects onto the eigenvectors above the shift; the projector's
column spaces split the matrix into two smaller ones, and so on down to single
components.  The whitening matrix then goes to every executor.

Vectors are quantised to integers before anything else, and repeated vectors
count once in the mean and covariance.  Sums of integers are exact, so
components don't depend on how Spark deals out the rows.

Rows are left out if their vector is NULL or empty, has a NULL, NaN or
infinite entry, or hasn't the number of entries that most distinct
vectors have (ties: the larger).  Repeated rows are returned as often as they occur, a NULL id stays
NULL, and other columns are ignored.  An empty table, and one whose vectors are
all equal, gives no rows: no component has any variance.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.vectors import pack_vectors, unpack_vectors
from starmart.session import shared_dir

#: An entry c counts as the integer floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
EPS = np.finfo(float).eps
#: Vectors in one matrix product.
ROWS = 8192


# -- the spectral decomposition ------------------------------------------------------------
def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley iterations with QR steps."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = max(EPS, 1 / np.linalg.norm(np.linalg.inv(x))) if np.linalg.cond(x) < 1 / EPS else EPS
    for _ in range(50):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        moved, x = np.linalg.norm(after - x), after
        if moved < np.cbrt(EPS) and 1 - low < 1e-12:
            break
    return x


def _column_space(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthogonal basis whose first ``rank`` columns span the projector's range, the others its null space."""
    start = np.random.default_rng(7).standard_normal((len(projector), len(projector)))
    mixed = np.hstack([projector @ start[:, :rank], start[:, rank:] - projector @ start[:, rank:]])
    basis, _ = np.linalg.qr(mixed)
    mixed = np.hstack([projector @ basis[:, :rank], basis[:, rank:] - projector @ basis[:, rank:]])
    return np.linalg.qr(mixed)[0]


def _split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """A basis that parts ``a`` into two invariant subspaces, and the size of the upper one."""
    diagonal = np.diag(a)
    for shift in (np.median(diagonal), diagonal.mean(), (diagonal.max() + diagonal.min()) / 2, diagonal.mean() * (1 + 1e-9)):
        shifted = a - shift * np.eye(len(a))
        if not np.linalg.norm(shifted):
            continue
        projector = (polar_factor(shifted) + np.eye(len(a))) / 2
        rank = round(float(np.trace(projector)))
        if 0 < rank < len(a):
            basis = _column_space(projector, rank)
            if np.abs(basis[:, :rank].T @ a @ basis[:, rank:]).max() <= 1e-11 * np.linalg.norm(a):
                return basis, rank
    raise np.linalg.LinAlgError("no shift parts the spectrum")


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    values, vectors = np.zeros(len(a)), np.zeros_like(a)
    scale = np.linalg.norm(a)
    todo = [(a, np.eye(len(a)), 0)]
    while todo:
        part, basis, at = todo.pop()
        size = len(part)
        if np.linalg.norm(part - np.diag(np.diag(part))) <= size * EPS * scale:  # one component, or equal ones
            values[at:at + size], vectors[:, at:at + size] = np.diag(part), basis
            continue
        turn, rank = _split(part)
        for columns, start in ((turn[:, :rank], at), (turn[:, rank:], at + rank)):
            inner = columns.T @ part @ columns
            todo.append(((inner + inner.T) / 2, basis @ columns, start))
    vectors, _ = np.linalg.qr(vectors)  # the many small turns leave rounding errors
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# -- sums over the vectors --------------------------------------------------------------------
def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            yield piece, unpack_vectors(piece.column("vector").to_pylist(), size)


def _moments(vectors: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the changed vectors.  Each task sends one row, and a few tasks add them up."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, found in _blocks(batches, size):
            rows = change(found)
            total = total + np.vstack([rows.sum(0), rows.T @ rows])
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.frombuffer(t) for batch in batches for t in batch.column(0).to_pylist()]
        if totals:
            yield pa.record_batch([pa.array([np.sum(totals, 0).tobytes()], pa.binary())], ["total"])

    parts = vectors.select("vector").mapInArrow(of_task, "total binary").repartition(8).mapInArrow(add, "total binary").collect()
    total = np.sum([np.frombuffer(p.total) for p in parts], 0)
    width = int((np.sqrt(4 * len(total) + 1) - 1) / 2 + 0.5)  # (width + 1) rows of width numbers
    total = total.reshape(width + 1, width)
    return total[0], total[1:]


@dataclass
class Whitening:
    """A fitted transform: ``n`` distinct vectors, their ``sums`` by dimension, and a column of ``turn`` per component."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centre = np.round(self.sums / self.n)
        return (vectors - centre - (self.sums - self.n * centre) / self.n) @ self.turn


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the transform from distinct packed vectors; None if no component has any variance."""
    n = vectors.count()
    if not n:
        return None
    first = unpack_vectors([bytes(vectors.first().vector)], size)[0].astype(float)
    near, _ = _moments(vectors, size, lambda rows: rows - first)
    sums = near + n * first
    centre = np.round(sums / n)
    rest, products = _moments(vectors, size, lambda rows: rows - centre)
    covariance = products / n - np.outer(rest / n, rest / n)
    values, axes = spectral_components(covariance)
    used = int((values[:components] > size * EPS * max(values[0], 0)).sum())
    if not used:
        return None
    found = Whitening(n, sums, axes[:, :used] / np.sqrt(values[:used]), values[:used] / np.trace(covariance), 0.0)
    mean, squares = _moments(vectors, size, found.apply)
    found.identity_error = float(np.abs(squares / n - np.outer(mean / n, mean / n) - np.eye(used)).max())
    return found


def whiten(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: ``key``, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the number of distinct vectors; ``deviation`` is the exact sum of (n * x - S)^2 over the
    dimensions x of a vector with the sums S, as decimal(38,0)."""
    spark = embeddings.sparkSession
    kind = embeddings.schema[key].dataType
    pack = F.arrow_udf(lambda column: pack_vectors(column, STEPS, OFFSET), "binary")
    folder = f"{shared_dir(spark)}/whitening-{uuid.uuid4().hex}"
    # Written once: three passes read the distinct vectors.
    (embeddings.select(pack(F.col(vector)).alias("vector")).where("vector is not null").distinct()
     .withColumn("size", (F.length("vector") / 8).cast("int")).write.parquet(folder))
    distinct = spark.read.parquet(folder)
    common = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    fitted = fit_whitening(distinct.where(F.col("size") == size), size, components) if size else None
    result = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], result).select(F.lit(None).cast(kind).alias(key), "*")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = fitted.turn.shape[1]
        for batch, found in _blocks(batches, size):
            rows = len(found)
            apart = found * fitted.n - fitted.sums.astype(np.int64)
            exact = object if np.abs(apart).max(initial=0) ** 2.0 * size >= 2**62 else np.int64
            deviation = (apart.astype(exact) ** 2).sum(1)
            yield pa.record_batch([
                batch.column("key").take(pa.array(np.repeat(np.arange(rows), used))),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), rows)), pa.array(np.full(rows * used, fitted.n)),
                pa.array([str(d) for d in np.repeat(deviation, used)]), pa.array(fitted.apply(found).ravel()),
                pa.array(np.tile(fitted.explained, rows)), pa.array(np.full(rows * used, fitted.identity_error)),
            ], ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    packed = embeddings.select(F.col(key).alias("key"), pack(F.col(vector)).alias("vector"))
    usable = packed.where(F.length("vector") == 8 * size)
    rows = usable.mapInArrow(project, f"key {kind.simpleString()}, " + result.replace("decimal(38,0)", "string"))
    return rows.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")).withColumnRenamed("key", key)


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first components of all vectors in ``embeddings``.

    ``deviation`` is a long here, and NULL where it is beyond one."""
    rows = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))

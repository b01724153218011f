"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if at least one of its sentences is.  Each sentence gets
a probability from a logistic model over its words and word beginnings; the
document's score joins them by noisy-or, ``1 - product(1 - p)``.  The weights
are learned from document labels alone, so the same model also points at the
sentences that made a document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.batches import TextBatch, text_slices
from starmart.session import shared_dir

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
#: Lengths in bytes of the word beginnings that are features beside the word itself.
BEGINNINGS = (4, 5, 6)
FEATURE_BITS = 20
#: Largest number of labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 2000
#: A feature must stand in so many sample documents, and in one of 200.
LEAST_DOCUMENTS = 3
#: How many standard deviations its share of toxic documents must be off the average.
LEAST_SURPRISE = 2.0
ROUNDS = 150
#: Pull of the weights towards zero.
DECAY = 0.1
TOXIC_FROM = 0.3


@dataclass
class ToxicityModel:
    """Weights by hashed feature, and the score that a sentence starts from."""

    weights: np.ndarray
    bias: float


def _sentences(column: pa.Array) -> tuple[TextBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word, the first word of each sentence, and the sentence's row."""
    texts = TextBatch(column).lower()
    starts, ends = texts.spans(WORD_BYTES[texts.data])
    features = [texts.hashes(starts, ends), *(texts.hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n)
                                             for n in BEGINNINGS)]
    features = np.stack(features, 1) >> np.uint64(64 - FEATURE_BITS)
    row = texts.row_of(starts)
    closed = np.cumsum(SENTENCE_ENDS[texts.data])[starts] if len(starts) else starts
    first = np.ones(len(starts), bool)
    first[1:] = (closed[1:] != closed[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(first)
    return texts, features.astype(np.int64), first, row[first]


def _log_clean(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that a sentence with this logit is clean."""
    return -np.logaddexp(0.0, scores)


def _log_toxic(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that a sentence with this logit is toxic."""
    return -np.logaddexp(0.0, -scores)


def _sentence_features(sample: DataFrame) -> DataFrame:
    """toxic, and the features of each document of (text, toxic) by sentence."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            _, features, first, row = _sentences(batch.column("text"))
            ends = np.append(first, len(features)) * features.shape[1]
            sentences = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features.ravel().astype(np.int32)))
            by_row = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.ListArray.from_arrays(pa.array(by_row, pa.int32()), sentences)],
                                  ["toxic", "sentences"])

    return sample.select("text", "toxic").mapInArrow(read, "toxic int, sentences array<array<int>>")


def _telling_features(documents: DataFrame, docs: int, share: float) -> np.ndarray:
    """Features whose documents are toxic more often or less often than others, by number."""
    spread, surprise = F.col("spread"), F.col("among_toxic") - F.col("spread") * share
    counts = documents.select("toxic", F.explode(F.array_distinct(F.flatten("sentences"))).alias("feature")).groupBy("feature").agg(
        F.count("*").alias("spread"), F.sum("toxic").alias("among_toxic"))
    telling = surprise * surprise >= LEAST_SURPRISE**2 * share * (1 - share) * spread
    found = counts.where(telling & (spread >= max(LEAST_DOCUMENTS, docs // 200))).select("feature").toArrow()
    return np.sort(found.column("feature").to_numpy())


def fit(documents: pa.Table, used: np.ndarray, sizes: dict[int, int]) -> ToxicityModel:
    """Fit the sentence model to document labels.

    ``documents`` has toxic and the ``used`` features of each sentence;
    ``sizes`` has the number of labels of each class, by which it weighs."""
    toxic = documents.column("toxic").to_numpy() == 1
    nested = documents.column("sentences").combine_chunks()
    if not toxic.any():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -40.0)
    sentences = nested.flatten()
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), nested.value_lengths().to_numpy())
    sentence = np.repeat(np.arange(len(row), dtype=np.int32), sentences.value_lengths().to_numpy())
    number = np.searchsorted(used, sentences.flatten().to_numpy()).astype(np.int32)
    weight = np.where(toxic, max(1.0, sizes[1] / max(1, toxic.sum())), max(1.0, sizes[0] / max(1, (~toxic).sum())))
    w = np.zeros(len(used) + 1)
    w[-1] = -5.0
    mean, square = np.zeros(len(w)), np.zeros(len(w))
    for k in range(1, ROUNDS + 1 if len(row) else 0):
        logits = np.bincount(sentence, w[number], minlength=len(row)) + w[-1]
        clean = np.exp(np.bincount(row, _log_clean(logits), minlength=len(toxic)))
        share = np.where(toxic, clean / np.maximum(1 - clean, 1e-6), -1.0) * weight
        slope = share[row] * np.exp(_log_toxic(logits))
        step = np.append(np.bincount(number, slope[sentence], minlength=len(used)) - DECAY * w[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * step, 0.99 * square + 0.01 * step * step
        w += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 0.1)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Labels that are NULL or belong to no document are ignored, and repeated
    labels count once.  Each class weighs as much as it does among all labels.
    Without toxic labels every document scores 0, or nearly.  Executors read the
    texts; only the numbers of telling features reach the driver.
    """
    shared_dir(documents.sparkSession)
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic")).distinct()
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    first = lambda kind: labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    chosen = F.broadcast(first(0).unionAll(first(1)))  # twice per_class rows at most
    sample = _sentence_features(documents.select("doc_id", "text").join(chosen, "doc_id")).checkpoint()
    found = sample.agg(F.count("*").alias("docs"), F.avg("toxic").alias("share")).first()
    used = _telling_features(sample, found["docs"], found["share"] or 0.0)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nested = batch.column("sentences")
            sentences = nested.flatten()
            features = sentences.flatten().to_numpy()
            place = np.minimum(np.searchsorted(used, features), max(len(used) - 1, 0))
            kept = used[place] == features if len(used) else np.zeros(len(features), bool)
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sentences.value_lengths().to_numpy())])]
            rows = np.concatenate([[0], np.cumsum(nested.value_lengths().to_numpy())])
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features[kept]))
            yield pa.record_batch([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(rows, pa.int32()), left)], ["toxic", "sentences"])

    return fit(sample.mapInArrow(keep, sample.schema).toArrow(), used, sizes)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` from 0 to 1 for each row of (doc_id, text); texts without words score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in text_slices(batches, "text"):
            _, features, first, row = _sentences(batch.column("text"))
            clean = np.zeros(batch.num_rows)
            if len(first):
                logits = np.add.reduceat(weights[features].sum(1, dtype=float), first) + bias
                clean = np.bincount(row, _log_clean(logits), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(-np.expm1(clean))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def toxic_sentences(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The offending sentences: (doc_id, sentence, score) of each one at or over ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in text_slices(batches, "text"):
            texts, features, first, row = _sentences(batch.column("text"))
            original = TextBatch(batch.column("text")).data
            starts, _ = texts.spans(WORD_BYTES[texts.data])
            if not len(first):
                continue
            scores = np.exp(_log_toxic(np.add.reduceat(weights[features].sum(1, dtype=float), first) + bias))
            hit = np.flatnonzero(scores >= threshold)
            ends = np.append(starts[first[1:]], len(original))
            ends = np.minimum(ends, texts.bounds[row + 1])
            found = [original[starts[first[i]]:ends[i]].tobytes().decode("utf-8", "replace").strip() for i in hit]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[hit])), pa.array(found, pa.string()), pa.array(scores[hit])],
                ["doc_id", "sentence", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(locate, f"doc_id {kind}, sentence string, score double")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones.

    Rows whose ``crc32(doc_id) % 4`` is 2 are held out: their labels are never read.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))

"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three letters
by rank.  A document's own most frequent n-grams are compared with each
profile: every n-gram adds the difference of its two ranks (its out-of-place
distance), or a full penalty if the profile lacks it.  The nearest profile
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.llm.batches import TextBatch, text_slices

PROFILE_SIZE = 400
#: Largest number of labelled documents per language that its profile is counted on.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, 0 for anything but letters."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x33480):
        if (c := chr(code)).isalpha():
            low = c.lower()
            table[code] = ord(low if len(low) == 1 else c) & 0xFFFF or 1
    return table


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram code and count of every distinct n-gram of each text, and which rows have letters."""
    texts = TextBatch(column)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    per_row = texts.per_row((texts.data & 0xC0) != 0x80)
    row = np.repeat(np.arange(texts.rows, dtype=np.uint64), per_row)
    letters = _letters()[points]
    lettered = np.bincount(row[letters > 0].astype(np.int64), minlength=texts.rows) > 0
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (row[1:] != row[:-1])
    letters, row = letters[keep], row[keep] << np.uint64(48)
    keys, grams = [], letters
    for n in range(3):
        same = row[n:] == row[:len(row) - n] if n else slice(None)
        keys.append((row[:len(grams)] | grams)[same])
        grams = (grams[:-1] << np.uint64(16)) | letters[n + 1:]
    keys = np.sort(np.concatenate(keys))
    keys = keys[(keys & np.uint64(0xFFFFFFFFFFFF)) > 0]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(0xFFFFFFFFFFFF), counts, lettered


def _ranked(row: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each row's most frequent n-grams, and their ranks; ties go by n-gram code."""
    top = np.uint64((1 << 24) - 1)
    order = np.sort((row.astype(np.uint64) << np.uint64(48))
                    | ((top - np.minimum(counts.astype(np.uint64), top)) << np.uint64(24))
                    | np.arange(len(row), dtype=np.uint64))
    at = (order & top).astype(np.int64)
    start = np.searchsorted(row, row[at])
    rank = np.arange(len(row)) - start
    return at[rank < PROFILE_SIZE], rank[rank < PROFILE_SIZE]


def learn_profiles(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, dict[int, int]]:
    """N-gram ranks by language, from at most ``per_language`` documents each of (doc_id, text, lang)."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = documents.where("lang is not null and text is not null")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    sample = labelled.select("doc_id", "text", "lang").join(chosen, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, grams, counts, _ = _grams(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(row)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, dict[int, int]] = {}
    for r in ranked.collect():
        profiles.setdefault(r["lang"], {})[r["gram"]] = r["place"] - 1
    return profiles


def identify_language(documents: DataFrame, profiles: dict[str, dict[int, int]]) -> DataFrame:
    """(doc_id, lang_pred, score) of each row of (doc_id, text).

    ``score`` is how much nearer the best profile is than the second, from 0
    to 1.  NULL texts and texts without a letter are ``und`` with score 0, and
    so is every text if there is no profile.
    """
    names = sorted(profiles)
    known = np.array(sorted({g for p in profiles.values() for g in p}), np.uint64)
    ranks = np.full((len(names), len(known) + 1), PROFILE_SIZE)
    for i, name in enumerate(names):
        for gram, place in profiles[name].items():
            ranks[i, np.searchsorted(known, np.uint64(gram))] = place
    penalty = ranks == PROFILE_SIZE

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, grams, counts, lettered = _grams(batch.column("text"))
            at, rank = _ranked(row, counts)
            row, grams = row[at], grams[at]
            place = np.searchsorted(known, grams)
            place[(place == len(known)) | (known[np.minimum(place, len(known) - 1)] != grams)] = len(known)
            distance = np.stack([np.bincount(row, np.where(penalty[i, place], PROFILE_SIZE, abs(ranks[i, place] - rank)),
                                             minlength=batch.num_rows) for i in range(len(names))], 1)
            best = distance.argmin(1)
            near = np.sort(distance, 1)
            score = 1 - near[:, 0] / np.maximum(near[:, 1], 1) if len(names) > 1 else np.ones(len(best))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]),
                 pa.array(np.where(lettered, score, 0.0))], ["doc_id", "lang_pred", "score"])

    if not names:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compare, f"doc_id {kind}, lang_pred string, score double")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those whose ``crc32(doc_id) % 5`` is not 0."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    profiles = learn_profiles(documents.where(~held_out))
    return identify_language(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document becomes a vector of transformed statistics.  For every
(language, source) group the minimum-covariance-determinant estimate of
centre and scatter is found by concentration steps: the half of the group
closest to the current estimate gives the next one.  Each estimate leans on
that of the group's language, and that one on the whole corpus, the more so the
fewer documents there are, so small sources are judged too.  Documents whose
Mahalanobis distance from their group exceeds a chi-square limit are
rejected.  A step is one partially aggregated pass over a small table of
statistics, so a group of any size is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.batches import WHITE_SPACE, TextBatch, mix, run_hashes, text_slices
from starmart.session import shared_dir

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Transformed statistics; each is close to bell-shaped for running text.
FEATURES = ("word_length", "symbol_share", "repeated_lines", "repeated_words")
#: Smallest standard deviation taken for each feature, so that a statistic which is
#: constant in the central half of a group does not reject every other value.
LEAST_SPREAD = (0.06, 0.06, 0.12, 0.12)
STEPS = 6
#: Weight, in documents, of the language's estimate in that of a source, and of the corpus's in a language's.
PARENT_WEIGHT = 25
#: Added to the least variance of the corpus, over its number of documents: a few texts tell little about others.
FEW_TEXTS = 10
#: Squared distance beyond which a document is an outlier.  The scatter is that of a group's
#: central half, about 2.1 times smaller than the whole group's, so bell-shaped statistics of
#: four dimensions exceed it with a probability of about 1e-4.
MAX_DISTANCE = 48.0

_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The word, symbol, line and repetition counts of each text."""
    texts = TextBatch(column)
    data, rows = texts.data, texts.rows
    in_word = ~WHITE_SPACE[data]
    starts, ends = texts.spans(in_word)
    word_row = texts.row_of(starts)

    lines, line_ends = texts.spans(data != 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(ends, lines, side="right")
    lines, line_ends = lines[filled], line_ends[filled]
    line_row = texts.row_of(lines)
    keys = texts.hashes(lines, line_ends) ^ mix(line_row.astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True

    covered = np.zeros(len(starts) + 1, np.int64)
    windows = run_hashes(texts.hashes(starts, ends), REPEAT_WINDOW)
    inside = np.flatnonzero(word_row[:len(windows)] == word_row[len(word_row) - len(windows):])
    windows = windows[inside] ^ mix(word_row[inside].astype(np.uint64) + np.uint64(1))
    twice = inside[_repeated(windows)]
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + REPEAT_WINDOW, -1)
    covered = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": np.bincount(word_row, minlength=rows),
        "word_chars": texts.per_row(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[~first], minlength=rows),
        "n_repeat_words": np.bincount(word_row[covered], minlength=rows),
    }


def with_statistics(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """``documents`` with the counts of :func:`text_statistics`, and without its text unless asked for."""
    kept = [c for c in documents.columns if with_text or c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(v.astype(np.int64)) for v in counts.values())],
                [*kept, *counts])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name in kept)
    return documents.mapInArrow(measure, f"{fields}, {_STATISTICS}")


def _features() -> list:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words), F.log1p(F.col("n_symbols") / words),
            F.log1p(F.col("n_dup_lines").cast("double")), F.sqrt(F.col("n_repeat_words") / words)]


def _estimates(groups: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Centre ``c`` and scatter ``v`` of each group from its count, sums and product sums.

    With centre ``pc`` and scatter ``pv`` of a parent, both are drawn towards
    these.  The scatter also comes factored, as L D L' with columns ``l`` and ``d``.
    """
    size, n, col = len(FEATURES), F.col("n"), F.col
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = {f"c{i}": col(f"s{i}") / n for i in range(size)}
    found |= {f"v{i}{j}": col(f"p{i}{j}") / n - found[f"c{i}"] * found[f"c{j}"] for i, j in pairs}
    if "pc0" in groups.columns:
        own = n / (n + PARENT_WEIGHT)
        found = {name: own * value + (1 - own) * col("p" + name) for name, value in found.items()}
    else:
        found |= {f"v{i}{i}": found[f"v{i}{i}"] + LEAST_SPREAD[i] ** 2 * FEW_TEXTS / n for i in range(size)}
    rows = groups.select(*(f"g_{k}" for k in keys), *(value.alias(name) for name, value in found.items()))
    for j in range(size):
        known = range(j)
        rows = rows.withColumn(f"d{j}", sum((-col(f"l{j}{k}") * col(f"l{j}{k}") * col(f"d{k}") for k in known),
                                            col(f"v{j}{j}") + LEAST_SPREAD[j] ** 2))
        for i in range(j + 1, size):
            rest = sum((-col(f"l{i}{k}") * col(f"l{j}{k}") * col(f"d{k}") for k in known), col(f"v{i}{j}"))
            rows = rows.withColumn(f"l{i}{j}", rest / col(f"d{j}"))
    return rows


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's features from its group's centre."""
    free: list[Column] = []
    for i in range(len(FEATURES)):
        free.append(sum((-F.col(f"l{i}{k}") * free[k] for k in range(i)), F.col(f"f{i}") - F.col(f"c{i}")))
    terms = [part * part / F.col(f"d{i}") for i, part in enumerate(free)]
    return sum(terms[1:], terms[0])


def _with_features(statistics: DataFrame) -> DataFrame:
    return statistics.select("*", *(f.alias(f"f{i}") for i, f in enumerate(_features())))


def _same(keys: tuple[str, ...], left: str, right: str) -> Column:
    """Whether the columns of both prefixes name one group; NULL equals NULL."""
    same = F.lit(True)
    for key in keys:
        same &= F.col(left + key).eqNullSafe(F.col(right + key))
    return same


def _concentrate(usable: DataFrame, keys: tuple[str, ...], parents: DataFrame | None) -> DataFrame:
    """The estimate of each group by ``keys``, from ``parents``, which have one key less."""
    size = len(FEATURES)
    sums = [F.count("*").alias("n"), *(F.sum(f"f{i}").alias(f"s{i}") for i in range(size)),
            *(F.sum(F.col(f"f{i}") * F.col(f"f{j}")).alias(f"p{i}{j}") for i in range(size) for j in range(i + 1))]

    def estimate(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(*(F.col(k).alias(f"g_{k}") for k in keys)).agg(*sums).where("n > 0")
        if parents:
            above = parents.select(*(F.col(f"g_{k}").alias(f"p_{k}") for k in keys[:-1]),
                                   *(F.col(c).alias("p" + c) for c in parents.columns if c[0] in "cv"))
            groups = groups.join(F.broadcast(above), _same(keys[:-1], "g_", "p_"))
        return _estimates(groups, keys).checkpoint()

    found, by = (parents, keys[:-1]) if parents else (estimate(usable), keys)
    for _ in range(STEPS):
        # Languages are few; sources may be too many to send to every executor.
        near = found if "source" in by else F.broadcast(found)
        scored = usable.join(near, _same(by, "", "g_")).withColumn("distance", _distance()).drop(*found.columns)
        middle = scored.groupBy(*(F.col(k).alias(f"m_{k}") for k in keys)).agg(
            F.percentile_approx("distance", 0.5, 1000).alias("middle"))
        middle = middle if "source" in keys else F.broadcast(middle)
        found, by = estimate(scored.join(middle, _same(keys, "", "m_")).where("distance <= middle")), keys
    return found


def estimate_groups(statistics: DataFrame) -> DataFrame:
    """Robust centre and scatter of each (lang, source) group that has usable documents.

    NULL languages and sources form groups of their own.
    """
    shared_dir(statistics.sparkSession)
    usable = (_with_features(statistics).where(f"n_words >= {MIN_WORDS}")
              .select("lang", "source", *(f"f{i}" for i in range(len(FEATURES)))).checkpoint())
    found = None
    for keys in ((), ("lang",), ("lang", "source")):
        found = _concentrate(usable, keys, found)
    return found


def _judged(statistics: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``distance`` (NULL in groups of short texts only), ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (_with_features(statistics).join(groups, _same(("lang", "source"), "", "g_"), "left")
            .withColumn("distance", _distance()).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of each document of (doc_id, text, lang, source).

    ``base_failed``: fewer than 20 words, or over 30 % of the words stand in
    eight-word runs that the text repeats.  ``kept``: not ``base_failed``,
    and no outlier of its group.  A NULL or empty text has no words and
    fails; repeated rows are judged alike; an empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    statistics = with_statistics(documents.select("doc_id", "text", "lang", "source")).checkpoint()
    return _judged(statistics, estimate_groups(statistics)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of (doc_id, text, lang, source) that :func:`judge_quality` keeps.

    The texts are read twice, so that they need not be shuffled to meet their verdicts.
    """
    columns = ["doc_id", "text", "lang", "source"]
    documents = documents.select(*columns)
    groups = estimate_groups(with_statistics(documents))
    return _judged(with_statistics(documents, with_text=True), groups).where("kept").select(*columns)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict of every document in the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Benchmark decontamination by winnowing, in DataFrame functions only.

Texts are compared as word sequences.  Of every window of ten words only the
smallest hash of its five-word runs is kept as a fingerprint, so two texts
that share ten consecutive words always share a fingerprint.  Fingerprints
of documents and benchmark items are joined, and each hit is extended to the
windows around it, which must equal a benchmark window word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WINDOW_WORDS = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Documents are first tested against the benchmark's fingerprints modulo this number,
#: which bounds the broadcast set at a few megabytes for a benchmark of any size.
RESIDUES = 1 << 18


def _words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _fingerprints(texts: DataFrame, length: int) -> DataFrame:
    """Explode ``words`` into runs of windows (``length`` words each) with the same smallest hash.

    Adds ``run``: its fingerprint, the first window and the window after the last.
    """
    run = (length + 1) // 2
    per_window = length - run + 1
    hashes = F.transform(F.sequence(F.lit(1), F.size("words") - run + 1),
                         lambda i: F.xxhash64(*(F.get("words", i + (k - 1)) for k in range(run))))
    lowest = F.transform(F.sequence(F.lit(1), F.size("hashes") - per_window + 1),
                         lambda i: F.array_min(F.slice("hashes", i, per_window)))
    starts = F.filter(F.sequence(F.lit(0), F.size("lowest") - 1),
                      lambda i: (i == 0) | (F.get("lowest", i) != F.get("lowest", i - 1)))
    runs = F.transform("starts", lambda i, n: F.struct(
        F.get("lowest", i).alias("fingerprint"), i.alias("first"),
        F.coalesce(F.get("starts", n + 1), F.size("lowest")).alias("after")))
    return (texts.where(F.size("words") >= length)
            .withColumn("hashes", hashes).withColumn("lowest", lowest).withColumn("starts", starts)
            .select(*texts.columns, F.explode(runs).alias("run")))


def _windows(length: int) -> Column:
    """Text of each window in ``words``, with its place."""
    return F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda i: F.struct((i - 1).alias("place"), F.array_join(F.slice("words", i, length), " ").alias("window"))))


def find_windows(documents: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, length, item_ids) of each document window that equals a window of an item.

    Both tables have ``words``; an item window of ``length`` words lists all items that hold it.
    """
    item_windows = (items.select("item_id", _windows(length).alias("w"))
                    .groupBy(F.col("w.window").alias("window")).agg(F.collect_set("item_id").alias("item_ids")))
    fingerprints = _fingerprints(items, length).select("run.fingerprint").distinct()
    residues = fingerprints.select(F.pmod("fingerprint", F.lit(RESIDUES)).alias("residue")).distinct()
    runs = (_fingerprints(documents, length)
            .join(F.broadcast(residues), F.pmod("run.fingerprint", F.lit(RESIDUES)) == F.col("residue"), "left_semi")
            .select("doc_id", "run", F.slice("words", F.col("run.first") + 1,
                                             F.col("run.after") - F.col("run.first") + length - 1).alias("words")))
    hits = runs.join(fingerprints, F.col("run.fingerprint") == F.col("fingerprint"), "left_semi")
    return (hits.select("doc_id", F.col("run.first").alias("from"), _windows(length).alias("w"))
            .select("doc_id", (F.col("from") + F.col("w.place")).alias("first"), F.col("w.window").alias("window"))
            .join(item_windows, "window").select("doc_id", "first", F.lit(length).alias("length"), "item_ids"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark overlap of each document of (doc_id, text) with items of (item_id, text).

    Returns every document with ``n_words``, ``n_hit`` (words inside an
    occurrence of a benchmark window), ``n_items`` and ``items_sha256`` (of the
    sorted, comma-joined item ids) and ``contaminated``.  Items of fewer than
    ten words are one window; items and documents without words match nothing.
    Each row is judged by its own text, also if its id is NULL or another row's.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))  # rows with the same id and text match alike
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    short = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW_WORDS).distinct().collect()]
    texts = documents.select(row.alias("doc_id"), _words(F.col("text")).alias("words"))
    found = find_windows(texts, items.where(F.size("words") >= WINDOW_WORDS), WINDOW_WORDS)
    for length in sorted(short):
        found = found.unionByName(find_windows(texts, items.where(F.size("words") == length), length))
    places = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("length") - 1))
    hit = (found.select("doc_id", "item_ids", places.alias("place"))
           .groupBy("doc_id", "place").agg(F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
           .groupBy("doc_id").agg(F.count("*").alias("n_hit"),
                                  F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    ids = F.coalesce(F.col("item_ids"), F.array().cast(found.schema["item_ids"].dataType))
    return (documents.select("doc_id", row.alias("row"), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
            .join(hit.withColumnRenamed("doc_id", "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.sort_array(ids.cast("array<string>")), ","), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The overlap of every document with the ``benchmark`` table."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

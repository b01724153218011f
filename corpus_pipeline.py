"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, documents, folder of the source tables) and returns
the documents that it leaves; the last one returns their tokens.  ``run``
writes every stage's result in the shared folder before the next one reads it,
so a lost executor costs no more than a part of one stage.

Rows with a NULL or repeated id are documents like all others, and a NULL or
empty text fails the quality rules.  The documents that a stage gets must be a
stored table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import byte_bpe, decontamination, jaccard_join, quality_rules, suffix_dedup
from starmart.session import shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(rows: DataFrame) -> DataFrame:
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_poor_quality(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that fail the quality rules or are outliers of their language and source."""
    return _documents(quality_rules.keep_good(documents))


def _numbered(documents: DataFrame) -> DataFrame:
    """Rows with a number of their own as ``doc_id``, and their id as ``given_id``.

    Stages that compare documents decide by this number, so NULL and repeated
    ids make no difference.  Numbers follow the order of the stored table, which
    every read of it shares."""
    return documents.withColumnRenamed("doc_id", "given_id").withColumn("doc_id", F.monotonically_increasing_id())


def _without(numbered: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose number isn't among the unwanted, with the id that they were given."""
    return (numbered.join(unwanted.select("doc_id"), "doc_id", "left_anti")
            .drop("doc_id").withColumnRenamed("given_id", "doc_id").select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first in the stored table, of each group of near duplicates."""
    rows = _numbered(documents)
    return _without(rows, jaccard_join.link_documents(rows).where("doc_id <> component_id"))


def cut_repeated_text(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one in the table has; characters cut in two go whole."""
    rest = suffix_dedup.remove_repeats(_numbered(documents), others=("given_id", "lang", "source"))
    text = F.pandas_udf(lambda kept: kept.map(lambda b: bytes(b).decode("utf-8", "ignore")), "string")
    return _documents(rest.select(F.col("given_id").alias("doc_id"), text("kept").alias("text"), "lang", "source"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that share ten words in a row with the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _numbered(documents)
    return _without(rows, decontamination.find_contamination(rows, benchmark).where("contaminated"))


def encode(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    return byte_bpe.encode_documents(documents, path, keep=True).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents

"""Document fingerprints that stay comparable between very unequal documents: threshold-scaled sketches.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its length grows with the document and the same shingle is kept in
every document or in none.  The share of a fingerprint that another one has
therefore estimates how much of the document the other contains, whatever
their lengths, and the union of fingerprints is the fingerprint of the texts
together.  Short texts would keep few hashes or none; a fingerprint goes on to
its smallest ``LEAST`` hashes then, and is compared up to the largest of them.

NULL, empty and blank texts have an empty fingerprint.  Repeated rows have
equal fingerprints.  Other columns of the input stay as they are, whatever
their names, except those that a result replaces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from starmart.llm.batches import text_slices
from starmart.llm.jaccard_join import shingle_sets

#: One shingle hash in so many is kept.
SCALE = 8
#: Hashes are 63-bit numbers; those below this limit are kept.
KEPT_BELOW = 2**63 // SCALE
#: Hashes that every fingerprint has, if its text has so many shingles.
LEAST = 32

SKETCH = T.StructType().add("n_shingles", T.LongType()).add("hashes", T.ArrayType(T.LongType()))


@F.arrow_udf(SKETCH)
def sketch(text: pa.Array) -> pa.Array:
    """Each text's number of distinct shingles (five words, A-Z lower-cased) and its kept hashes in ascending order."""
    sizes, kept = [], []
    for piece in text_slices(iter([pa.record_batch([text], ["text"])]), "text"):
        for shingles in shingle_sets(piece.column("text")):
            hashes = (shingles >> np.uint64(1)).view(np.int64)
            sizes.append(len(hashes))
            kept.append(hashes[:max(LEAST, int(np.searchsorted(hashes, KEPT_BELOW)))])
    ends = np.cumsum([0, *map(len, kept)])
    hashes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), hashes], ["n_shingles", "hashes"])


def fingerprint(found: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, the smallest first; empty for a text without words."""
    return F.array_join(F.transform(found["hashes"], F.hex), " ")


def _complete_to(found: Column) -> Column:
    """The largest number up to which a sketch has every hash of its text."""
    hashes = found["hashes"]
    return F.when(F.size(hashes) == found["n_shingles"], F.lit(2**63 - 1)).otherwise(
        F.greatest(F.lit(KEPT_BELOW - 1), F.element_at(hashes, -1)))


def containment(one: Column, other: Column) -> Column:
    """How much of the document with fewer shingles the other contains, from 0 to 1, by their sketches.

    Two texts without words are alike (1); a text without words and one with words are not (0)."""
    limit = F.least(_complete_to(one), _complete_to(other))
    a, b = (F.filter(found["hashes"], lambda h: h <= limit) for found in (one, other))
    fewer = F.least(F.size(a), F.size(b))
    both_empty = (one["n_shingles"] == 0) & (other["n_shingles"] == 0)
    return F.when(both_empty, 1.0).when(fewer == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / fewer)


def add_fingerprints(documents: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``documents`` with a sketch for each text column; ``texts`` names the new column of each."""
    return documents.withColumns({name: sketch(F.col(column)) for column, name in texts.items()})


def merge_fingerprints(sketched: DataFrame, found: str, keys: list[str]) -> DataFrame:
    """The fingerprints of whole collections, such as sources: one row per ``keys`` and kept ``hash``.

    Only hashes that every text of a collection would have kept are merged."""
    rows = sketched.select(*keys, F.explode(F.col(found)["hashes"]).alias("hash"))
    return rows.where(F.col("hash") < KEPT_BELOW).distinct()


def contained_share(sketched: DataFrame, found: str, merged: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``contained``: how much of each document a merged fingerprint has.

    Documents without a hash below the limit have no row: they are too short to tell."""
    wanted = sketched.select(key, F.explode(F.col(found)["hashes"]).alias("hash")).where(F.col("hash") < KEPT_BELOW)
    known = merged.select("hash").distinct().withColumn("known", F.lit(1))
    return wanted.join(known, "hash", "left").groupBy(key).agg((F.count("known") / F.count("hash")).alias("contained"))

"""Fixity audit of WARC replicas with Merkle trees over offset ranges.

Each record is hashed.  The records of an offset range, in order, hash into a
node, ranges join into wider ranges, and one root stands for a file.  Replicas
are compared root by root; only below differing nodes are the narrower ranges
compared, down to the records that are damaged, missing or surplus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.session import shared_dir

#: Bytes of the narrowest range, and how many ranges join into the next wider one.
RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(url: Column, record_id: Column, body: Column) -> Column:
    """A WARC/1.1 resource record as bytes; NULL parts are empty."""
    payload = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nWARC-Record-ID: <urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")),
                    F.lit(">\r\nContent-Length: "), F.length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), payload, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, digest) of records with ``data``; a NULL record counts as empty."""
    return records.select("file", "offset", F.sha2(F.coalesce("data", F.lit(b"")), 256).alias("digest"))


def _nodes(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Tree levels from the narrowest ranges to the roots: (file, range, digest)."""
    def joined(rows: DataFrame, width: int) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
        text = F.concat_ws("\n", F.transform(ordered, lambda x: F.concat_ws(" ", x["place"], x["digest"])))
        return rows.groupBy("file", F.floor(F.col("place") / width).alias("range")).agg(F.sha2(text, 256).alias("digest"))

    levels = [joined(leaves.withColumnRenamed("offset", "place"), RANGE_BYTES)]
    for _ in range(depth):
        levels.append(joined(levels[-1].withColumnRenamed("range", "place"), FANOUT))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    pairs = left.alias("l").join(right.alias("r"), same[0] & same[1], "full_outer")
    return pairs.where(~F.col("l.digest").eqNullSafe(F.col("r.digest"))).select(
        *(F.coalesce(f"l.{k}", f"r.{k}").alias(k) for k in keys),
        F.col("l.digest").alias("expected"), F.col("r.digest").alias("found"))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of (file, offset, digest) in which ``replica`` differs from ``original``.

    Returns file, offset, both digests and ``damage``: ``changed``, ``missing``
    or ``surplus``.  Rows without file or offset are ignored, and several
    records at one offset are taken together.  Equal or empty replicas give no rows.
    """
    shared_dir(original.sparkSession)

    def by_offset(records: DataFrame) -> DataFrame:
        digests = F.sort_array(F.collect_list("digest"))
        return (records.where("file is not null and offset is not null").groupBy("file", "offset")
                .agg(F.array_join(digests, " ").alias("digest")).checkpoint())

    left, right = by_offset(original), by_offset(replica)
    last = left.unionByName(right).agg(F.max("offset")).first()[0] or 0
    depth = 0
    while RANGE_BYTES * FANOUT**depth <= last:
        depth += 1
    left_nodes, right_nodes = _nodes(left, depth), _nodes(right, depth)
    suspects = _differing(left_nodes[-1], right_nodes[-1], ["file", "range"]).select("file", "range").checkpoint()
    for level in range(depth - 1, -1, -1):
        parents = suspects.withColumnRenamed("range", "parent")
        below = [nodes[level].withColumn("parent", F.floor(F.col("range") / FANOUT)).join(parents, ["file", "parent"], "left_semi")
                 for nodes in (left_nodes, right_nodes)]
        suspects = _differing(*below, ["file", "range"]).select("file", "range").checkpoint()
    records = [leaves.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "range"], "left_semi")
               for leaves in (left, right)]
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "surplus").otherwise("changed")
    return _differing(*records, ["file", "offset"]).withColumn("damage", damage)

"""Generic data-quality checks and profiles, usable on any DataFrame.

Each check is one pass over its table: per-column conditions become
``count_if`` / ``min(when(...))`` aggregates of a single ``agg`` and are
turned into rows afterwards, instead of one job per column.  Key checks
aggregate partially before the shuffle, so a key held by many rows costs one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rows_from_struct_list(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row holding several structs into one row per struct."""
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_counts(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column, zeros included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(c).cast("bigint").alias("null_rows")) for c in columns]
    return _rows_from_struct_list(agg, structs)


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULL rows, blank rows (empty or only spaces, strings only)
    and the missing share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(F.col(f.name)) == "").alias(f"b_{f.name}"))
    agg = df.agg(*aggs)
    structs = []
    for f in df.schema.fields:
        blank = F.col(f"b_{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0)
        share = F.when(F.col("_rows") > 0, (F.col(f"n_{f.name}") + blank) / F.col("_rows"))
        structs.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                F.col("_rows").cast("bigint").alias("rows"),
                                F.col(f"n_{f.name}").cast("bigint").alias("null_rows"),
                                blank.cast("bigint").alias("blank_rows"),
                                share.cast("double").alias("missing_share")))
    return _rows_from_struct_list(agg, structs)


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rows, distinct_rows, surplus): NULLs equal, strings compared exactly."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.lit(table_name).alias("table_name"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows")) \
        .withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def key_multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
    """How often a key repeats: rows with a key, distinct keys, keys held by
    more than one row, surplus rows and the most rows for one key."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(name).alias("key_column"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("max_rows_per_key")) \
        .select("key_column", "rows", "distinct_keys", "repeated_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"), "max_rows_per_key")


def duplicate_keys(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by more than one row: rows and distinct full rows.

    Keys with a NULL part are not reported.  Two-level aggregation (per
    full row, then per key) keeps a hot key to one row per task."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    per_row = present.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
        F.col("rows").cast("bigint"), "distinct_rows")


def orphans(child: DataFrame, child_col: str | Column, parent: DataFrame, parent_col: str,
            relation: str) -> DataFrame:
    """Child values with no parent row: (relation, key_value, child_rows).

    NULL references are not orphans.  The child is reduced to distinct
    values with counts before the anti join."""
    c = F.col(child_col) if isinstance(child_col, str) else child_col
    counts = (child.select(c.alias("_k")).where(F.col("_k").isNotNull())
              .groupBy("_k").agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(F.col(parent_col).alias("_k"))
    return (counts.join(keys, "_k", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("key_value"),
                    "child_rows"))


def length_violations(df: DataFrame, table_name: str, limits: dict[str, int],
                      fixed: dict[str, int] | None = None) -> DataFrame:
    """Values longer than their limit ('too_long') or shorter than a fixed
    length ('wrong_length'): (table_name, column_name, rule, offending_rows,
    example), example being the smallest offending value.  Length counts
    characters; NULL breaks nothing."""
    fixed = fixed or {}
    checks: list[tuple[str, str, Column]] = []
    for c, n in limits.items():
        checks.append((c, "too_long", F.length(F.col(c)) > n))
    for c, n in fixed.items():
        checks.append((c, "wrong_length", F.length(F.col(c)) < n))
    aggs = []
    for i, (c, _, cond) in enumerate(checks):
        aggs += [F.count_if(cond).alias(f"_n{i}"), F.min(F.when(cond, F.col(c))).alias(f"_e{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(rule).alias("rule"), F.col(f"_n{i}").cast("bigint").alias("offending_rows"),
                        F.col(f"_e{i}").alias("example"))
               for i, (c, rule, _) in enumerate(checks)]
    return _rows_from_struct_list(agg, structs).where(F.col("offending_rows") > 0)

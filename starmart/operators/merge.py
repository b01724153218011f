"""Dimension and snapshot maintenance without MERGE: join-based upserts.

``merge_into`` is the one building block: a single full outer join of the
current table with the new source rows on the merge keys (NULL-safe, so a
NULL key part matches itself instead of being re-inserted on every run).
Matched rows take the source values of the update columns only; target rows
absent from the source stay as they are; source rows absent from the target
are inserted, with new surrogate keys above the current maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_surrogate_keys, max_key


class DuplicateKeyError(ValueError):
    """Raised when the merge source holds a business key more than once."""


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (NULL parts compared as equal)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise DuplicateKeyError, with a few examples, if ``keys`` repeat in ``df``."""
    dup = duplicate_keys(df, keys).limit(5).collect()
    if dup:
        sample = ", ".join("|".join(str(r[k]) for k in keys) for r in dup)
        raise DuplicateKeyError(f"{what}: key ({', '.join(keys)}) repeats, e.g. {sample}")


def _null_safe_on(left: str, right: str, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}")) for k in keys])


def merge_into(target: DataFrame | None, source: DataFrame, on: list[str],
               update_cols: list[str], key_col: str | None = None,
               key_order: list[str] | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the whole new table.

    * matched rows: ``update_cols`` from the source (NULLs too), every other
      column, the surrogate key included, from the target;
    * target rows with no source row: unchanged;
    * source rows with no target row: inserted; if ``key_col`` is given they
      get new keys above the target's maximum, numbered in ``key_order``.

    ``source`` must be unique on ``on``; the caller checks it.
    """
    if columns is None:
        columns = target.columns if target is not None else (
            ([key_col] if key_col else []) + [c for c in source.columns if c != key_col])
    src_cols = [c for c in source.columns if c != key_col]
    if target is None:
        new_rows = source.select(*src_cols)
        existing = None
        start = 0
    else:
        t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns],
                          F.lit(True).alias("_t_present"))
        s = source.select(*[F.col(c).alias(f"_s_{c}") for c in src_cols],
                          F.lit(True).alias("_s_present"))
        joined = t.join(s, _null_safe_on("_t_", "_s_", on), "full_outer")
        t_here = F.col("_t_present").isNotNull()
        s_here = F.col("_s_present").isNotNull()

        def pick(c: str) -> Column:
            if c == key_col:
                return F.col(f"_t_{c}")
            if c not in src_cols:
                return F.col(f"_t_{c}")
            if c in update_cols:
                return F.when(s_here, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
            return F.when(t_here, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}"))

        # Materialised once: the existing rows, the count of new rows and their
        # numbering all read it, instead of each re-running the full outer join.
        merged = joined.select(*[pick(c).alias(c) for c in columns],
                               t_here.alias("_matched")).checkpoint(eager=True)
        existing = merged.where("_matched").drop("_matched")
        new_rows = merged.where(~F.col("_matched")).drop("_matched")
        if key_col:
            new_rows = new_rows.drop(key_col)
        start = max_key(target, key_col) if key_col else 0
    if key_col:
        new_rows = assign_surrogate_keys(new_rows, key_col, key_order or on, start_after=start)
    new_rows = new_rows.select(*columns)
    return new_rows if existing is None else existing.unionByName(new_rows)


def insert_if_new(target: DataFrame | None, values: DataFrame, key_col: str,
                  value_col: str, seed_rows: DataFrame | None = None) -> DataFrame:
    """Append values not yet in the dimension; never update or delete.

    ``seed_rows`` (such as the unknown member) start an empty dimension."""
    # key assignment materialises the new values once, so the source is scanned once
    distinct = values.select(value_col).distinct()
    # A new dimension starts numbering at 1 (seed rows such as the unknown
    # member carry keys below 1), so no job is needed to find its largest key.
    start = 0 if target is None else max_key(target, key_col)
    if target is None:
        target = seed_rows
    if target is None:
        return assign_surrogate_keys(distinct, key_col, [value_col]).select(key_col, value_col)
    fresh = distinct.join(target.select(value_col), value_col, "left_anti")
    keyed = assign_surrogate_keys(fresh, key_col, [value_col], start_after=start)
    return target.select(key_col, value_col).unionByName(keyed.select(key_col, value_col))

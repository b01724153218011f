"""Counts of intervals that are open on each day, without joining intervals with days.

Each interval becomes a +1 on its first day and a -1 on the day after its
last.  These are summed per day and then along the calendar, so an interval of
years costs as much as one of a day, and what is sorted has a row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_open_counts(df: DataFrame, spans: dict[str, tuple[Column, Column]], first: Column, last: Column,
                      day: str = "day") -> DataFrame:
    """For every day from the smallest ``first`` to the largest ``last``: the intervals of each span open on it.

    A span is (start, end): open from the start date until the day before the
    end date, for ever if the end is NULL, and never if it has no start or
    ends on or before it."""
    events = []
    for name, (start, end) in spans.items():
        real = start.isNotNull() & (end.isNull() | (end > start))
        events += [F.when(real, F.struct(start.alias(day), F.lit(name).alias("span"), F.lit(1).alias("step"))),
                   F.when(real & end.isNotNull(), F.struct(end.alias(day), F.lit(name).alias("span"), F.lit(-1).alias("step")))]
    steps = (df.select(F.explode(F.array_compact(F.array(*events))).alias("e")).select("e.*").groupBy(day)
             .agg(*[F.sum(F.when(F.col("span") == name, F.col("step"))).alias(name) for name in spans]))
    calendar = df.agg(F.min(first).alias("a"), F.max(last).alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias(day))
    so_far = Window.orderBy(day)  # one row per day of the calendar
    return calendar.join(steps, day, "left").select(
        day, *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in spans])

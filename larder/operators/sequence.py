"""Order rows within groups, even when one group is huge.

A window over whole groups sends every row of a group to one task; a click stream
where one crawler session holds a tenth of all rows would put that tenth on a single
executor.  Here a group is cut into slots of its order, such as the hours of a
session's events, and windows only see the rows of one slot.  What must pass from slot
to slot is one small row for each: how many rows it has, or its first and last one.
Those rows come from map-side aggregates.

A slot must never decrease in the given order.  Rows that are equal in every order
column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def hour_slot(ts: str) -> Column:
    """The clock hour of a zone-less timestamp, as hours since 1970."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def number_within(df: DataFrame, group: str, order: list, slot: Column, out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` value (null is a group) in ``order``."""
    rows = df.withColumn("_slot", slot)
    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "_slot").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_slot").alias("_at"),
                      F.sum("_rows").over(earlier).alias("_before"))
              .where("_before > 0"))
    local = F.row_number().over(Window.partitionBy(group, "_slot").orderBy(*order))
    return (rows.withColumn("_local", local)
            .join(before, F.col(group).eqNullSafe(F.col("_group")) & F.col("_slot").eqNullSafe(F.col("_at")), "left")
            .select(*df.columns, (F.col("_local") + F.coalesce("_before", F.lit(0))).alias(out)))


def steps_within(df: DataFrame, group: str, order: list[str], slot: Column, value: str) -> DataFrame:
    """``group, previous, next``: the ``value`` of every row of a group but its first, after the one before."""
    rows = df.select(group, slot.alias("_slot"), *order, value)
    inside = rows.select(group, F.lag(value).over(Window.partitionBy(group, "_slot").orderBy(*order)).alias("previous"),
                         F.col(value).alias("next"),
                         F.row_number().over(Window.partitionBy(group, "_slot").orderBy(*order)).alias("_n"))
    row = F.struct(*order, value)
    ends = rows.groupBy(group, "_slot").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    last = F.lag("last").over(Window.partitionBy(group).orderBy("_slot"))
    between = ends.select(group, last.alias("_last"), F.col(f"first.{value}").alias("next")).where("_last is not null")
    return inside.where("_n > 1").drop("_n").unionByName(
        between.select(group, F.col(f"_last.{value}").alias("previous"), "next"))


def latest_within(df: DataFrame, group: str, order: list[str], slot: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: of each row and those before it in its group, the last ``value`` that is not null."""
    rows = df.withColumn("_slot", slot)
    so_far = Window.partitionBy(group, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "_slot")
              .agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value))).alias("_last"))
              .select(F.col(group).alias("_group"), F.col("_slot").alias("_at"),
                      F.last(F.col(f"_last.{value}"), True).over(earlier).alias("_before"))
              .where("_before is not null"))
    return (rows.withColumn("_found", F.last(value, True).over(so_far))
            .join(before, F.col(group).eqNullSafe(F.col("_group")) & F.col("_slot").eqNullSafe(F.col("_at")), "left")
            .select(*df.columns, F.coalesce("_found", "_before").alias(out)))


def nearest_within(df: DataFrame, group: str, order: list[str], slot: Column, value: str) -> DataFrame:
    """Add ``before`` and ``after``: the nearest ``value`` that is not null up to and from each row of its group.

    Rows whose group is null belong to none and find nothing.
    """
    rows = df.withColumn("_slot", slot)
    inside = Window.partitionBy(group, "_slot").orderBy(*order)
    slots = Window.partitionBy(group).orderBy("_slot")
    # Only the ends of a slot's values are seen from other slots.
    row = F.when(F.col(value).isNotNull(), F.struct(*order, value))
    ends = (rows.where(F.col(group).isNotNull()).groupBy(group, "_slot").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
            .select(group, "_slot",
                    F.last(F.col(f"_last.{value}"), True).over(slots.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
                    F.first(F.col(f"_first.{value}"), True).over(slots.rowsBetween(1, Window.unboundedFollowing)).alias("_later")))
    near = rows.withColumns({
        "_before": F.last(value, True).over(inside.rowsBetween(Window.unboundedPreceding, 0)),
        "_after": F.first(value, True).over(inside.rowsBetween(0, Window.unboundedFollowing))})
    known = F.col(group).isNotNull()
    return near.join(ends, [group, "_slot"], "left").select(
        *df.columns, F.when(known, F.coalesce("_before", "_earlier")).alias("before"),
        F.when(known, F.coalesce("_after", "_later")).alias("after"))

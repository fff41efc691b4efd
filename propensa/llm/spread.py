"""Numbering and joining large tables without a task that gets a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.text_rows import saved

# Keys with so large a share of the rows are looked up by broadcast; there are at most 1 / FREQUENT_SHARE of them.
FREQUENT_SHARE = 1 / 1000


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``i``, their place in their ``group`` (never null) from 0, and ``n``, the group's number of rows.

    All rows are sorted together, so a large group is spread over many tasks;
    what each task holds of a group is then counted.
    """
    line = saved(rows.orderBy(group, *order).withColumn("at", F.monotonically_increasing_id()), "in_order")
    line = line.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = line.groupBy(group, "part").agg(F.count("*").alias("size"), F.min("at").alias("start")).select(
        group, "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("start")).alias("shift"),
        F.sum("size").over(Window.partitionBy(group)).alias("n"))
    return line.join(pieces, [group, "part"]).withColumn("i", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` (a written table) with ``table``, which has each ``key`` once.

    The rows of ``table`` for frequent keys are sent to every task, so no
    task gets all rows of such a key.
    """
    least = rows.count() * FREQUENT_SHARE
    frequent = F.broadcast(rows.groupBy(key).count().filter(F.col("count") >= least).select(key))
    many = rows.join(frequent, key, "left_semi").join(F.broadcast(table.join(frequent, key, "left_semi")), key, "left")
    return many.unionByName(rows.join(frequent, key, "left_anti").join(table, key, "left"))

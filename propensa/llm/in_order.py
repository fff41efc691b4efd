"""Documents dealt to tasks in ascending order, each task with the first document of the next one."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dealt_in_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` by ranges of ``doc_id``, ordered inside each partition.

    ``part`` numbers the ranges, as many as the session has shuffle partitions;
    each range is a partition.  Rows are ordered by (doc_id
    with nulls first, text).  After the last row of a range follows a copy of
    the first row after it, with ``guest`` set; the very first row follows the
    last.  Only the ids are read to cut the ranges, and texts are shuffled once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place")
    ids = docs.select("doc_id", place)
    cuts = ids.dropna().approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [float("-inf"), *sorted({0.0, *cuts} - {float("-inf")}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="part")

    # one row for each range: its first id, and the range before it (the last one for the first)
    heads = cut.transform(ids).groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))["doc_id"].alias("head"))
    before = Window.orderBy("part")
    heads = heads.select("part", "head", F.coalesce(
        F.lag("part").over(before), F.last("part").over(before.rowsBetween(0, Window.unboundedFollowing))).alias("previous"))
    texts = cut.transform(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place))
    copies = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(
        F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("previous").alias("part"), F.lit(True).alias("guest"))
    )).otherwise(F.array(F.struct("part", F.lit(False).alias("guest"))))
    return (texts.join(F.broadcast(heads), "part").select("doc_id", "text", F.explode(copies).alias("to"))
            .select(F.col("to.part").cast("int").alias("part"), "to.guest", "doc_id", "text")
            .repartitionById(ranges, "part").sortWithinPartitions("part", "guest", "doc_id", "text"))

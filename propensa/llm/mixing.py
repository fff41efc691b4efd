"""A training mix of several sources by temperature, without leaving any document out.

Each source gets the weight T**a, with T its number of words: an exponent of 1
keeps the shares as they are, smaller ones even them out.  The exponent is
narrowed down until the mix meets a limit on repetition or a target entropy.
The largest source is then read once and the others as many times as their
weights ask for.  Every pass over a source takes its blocks in a new order; the
last, partial pass stops when the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.text_rows import saved

BLOCKS = 64
PASSES = 1.5
SEED = 11

# Rows of the plan that may be sent to every task; a longer plan is joined by a shuffle.
SMALL_PLAN = 100_000

# Exponents looked at in a round, and rounds: the exponent is exact to 16**-6.
STEPS, ROUNDS = 16, 6


def exponent_for(totals: DataFrame, passes: float, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 that repeats no source more than ``passes`` times; with a
    target ``entropy`` in bits, a larger one if the weights would otherwise be more even than that.

    ``totals`` has a row per source with its words in ``total``.  Repetition
    and entropy fall as the exponent grows, so each round looks at several
    exponents at once and keeps the interval in which the condition turns true.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tries = [low + (high - low) * i / STEPS for i in range(1, STEPS + 1)]
        weight = [F.pow("total", F.lit(a)) for a in tries]
        found = totals.agg(F.max("total") / F.min("total"), *[F.log2(F.sum(w)) for w in weight],
                           *[F.sum(w * a * F.log2("total")) / F.sum(w) for a, w in zip(tries, weight, strict=True)]).first()
        if found[0] is None:
            return 1.0
        bits = [found[1 + i] - found[1 + STEPS + i] for i in range(STEPS)]
        fits = [found[0] ** (1 - a) <= passes and (entropy is None or b <= entropy) for a, b in zip(tries, bits, strict=True)]
        first = fits.index(True) if True in fits else STEPS - 1
        low, high = tries[first - 1] if first else low, tries[first]
    return high


def mixed(docs: DataFrame, passes: float = PASSES, entropy: float | None = None, seed: int = SEED) -> DataFrame:
    """The documents as often as the mix has them: their columns in ``row``, ``pass`` (from 0) and ``place``.

    In ascending order of ``place``, from 0 to 1, all sources advance evenly.
    Every document is there at least once.  A null source is one of its own;
    sources without any words are read once.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), draw.alias("draw"),
                       F.pmod(draw, F.lit(BLOCKS)).alias("block"))
    sizes = docs.select(F.col("source").alias("of"), F.pmod(draw, F.lit(BLOCKS)).alias("block"), words.alias("words"))
    blocks = saved(sizes.groupBy("of", "block").agg(F.sum("words").alias("size")), "source_blocks")
    totals = blocks.groupBy("of").agg(F.sum("size").alias("total"))
    exponent = exponent_for(totals.filter("total > 0"), passes, entropy)

    times = F.when(F.col("total") > 0, F.pow(F.col("most") / F.col("total"), F.lit(1 - exponent))).otherwise(1.0)
    most = totals.agg(F.max("total").alias("most"))  # one row
    read = totals.crossJoin(F.broadcast(most)).select("of", "total", F.round(times, 9).alias("times"))
    turns = read.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("times").cast("int") - 1)))
    order = Window.partitionBy("of", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"))
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = turns.withColumnRenamed("of", "source").join(blocks, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "block", "pass", "times", "total", "size", before.alias("before"))
    budget = F.least(F.col("times") - F.col("pass"), F.lit(1.0)) * F.col("total")
    kept = F.when(F.col("pass") == 0, 1.0).otherwise((budget - F.col("before")) / F.greatest("size", F.lit(1)))
    plan = saved(plan.withColumn("kept", kept).filter("kept > 0"), "mixing_plan").withColumnsRenamed({"of": "o", "block": "b"})

    side = F.broadcast(plan) if plan.count() <= SMALL_PLAN else plan
    chance = F.pmod(F.xxhash64("draw", "pass"), F.lit(1 << 32)) / float(1 << 32)
    met = rows.join(side, F.col("of").eqNullSafe(F.col("o")) & (F.col("block") == F.col("b"))).withColumn("chance", chance)
    place = (F.col("pass") + (F.col("before") + F.col("chance") * F.col("size")) / F.greatest("total", F.lit(1))) / F.col("times")
    return met.filter("chance < kept").select("row", "pass", place.alias("place"))

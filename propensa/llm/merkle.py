"""Merkle manifest of a data set: one root digest, and for each row a proof that it belongs to the root.

Rows are leaves.  Per group, in order, every ``FAN`` consecutive nodes become
the digest of their digests, level by level until one is left; the groups'
digests are put together in the same way and give the root.  A row's proof
holds the other digests of each run on its way up, so whoever knows the root can
check a single row without the others.

The proofs come from pointer jumping.  Each run of nodes starts with a pointer to
the run above it and the digests beside it there.  Joining the pointers with
themselves doubles how far they reach, and puts their digests one behind the
other, so a tree of height h takes log2(h) joins.  The rows of a run travel
together, as all they need from above is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.spread import looked_up, numbered
from propensa.llm.text_rows import saved

FAN = 16

def record_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a row's values: each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all digests of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def proved(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Each row of ``rows`` with ``subroot``, ``root`` and ``path``, the proof that ``folded`` takes.

    ``leaf`` names the column with the rows' hex digests (never null).  Rows of a
    group are in ascending ``order``, nulls first, ties by digest; groups are in
    bytewise order, null first.  Repeated rows are leaves of their own.  The
    row itself is returned whole in the column ``row``, so no names clash.  A
    table without rows has no root and gives no rows.
    """
    spark = rows.sparkSession
    group_name = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit(":"), F.col(group).cast("string")))
    leaves = saved(rows.select(group_name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                               F.struct("*").alias("row")), "leaves")
    placed = numbered(leaves, "tree", "key", "digest")
    run = _in_order(F.collect_list(F.struct("i", "digest", "row")))
    runs = placed.groupBy("tree", F.floor(F.col("i") / FAN).alias("i")).agg(F.first("n").alias("leaves"), run.alias("run"))
    # the only row of a group is the group's digest itself
    digest = F.when(F.col("leaves") == 1, F.col("run")[0]["digest"]).otherwise(_joint_digest())
    runs = saved(runs.select(_node(1), "tree", "i", F.ceil(F.col("leaves") / FAN).alias("n"), digest.alias("digest"),
                             (F.col("leaves") == 1).alias("alone"), "run"), "runs")

    links, level = [], runs.select("node", "tree", "i", "n", "digest")
    tops, height = [level.filter("n = 1")], 1
    while not (open_nodes := level.filter("n > 1")).isEmpty():
        height += 1
        upper = _upper(open_nodes, height)
        links.append(_links(upper))
        level = upper.select("node", "tree", "i", "n", "digest")
        tops.append(level.filter("n = 1"))
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    level = numbered(subroots.select(F.lit("groups").alias("tree"), F.col("tree").alias("key"), "digest", "node"), "tree", "key", "digest")
    grouped = False
    while not level.filter("n > 1").isEmpty():
        height += 1
        upper = _upper(level, height)
        links.append(_links(upper, subroots=not grouped))
        level, grouped = upper.select("node", "tree", "i", "n", "digest"), True
    root = level.select("digest").first()
    root = F.lit(root["digest"] if root else None).cast("string")

    paths = _jumped(links, runs)
    inner = F.posexplode("run").alias("at", "leaf")
    found = runs.join(paths, "node", "left").select("alone", "run", "subroot", "path", inner)
    path = F.concat(F.when(F.col("alone"), F.array().cast(_PATH)).otherwise(F.array(_beside())), F.coalesce("path", F.array().cast(_PATH)))
    return found.select("leaf.row", F.coalesce("subroot", root).alias("subroot"), root.alias("root"), path.alias("path"))


_PATH = "array<struct<before: string, after: string>>"


def _in_order(run: Column) -> Column:
    return F.array_sort(run, lambda a, b: (a["i"] - b["i"]).cast("int"))


def _joint_digest() -> Column:
    return F.sha2(F.array_join(F.transform("run", lambda x: x["digest"]), ""), 256)


def _beside() -> Column:
    """The digests before and after place ``at`` of a run."""
    side = lambda start, length: F.array_join(F.transform(F.slice("run", start, length), lambda x: x["digest"]), "")
    return F.struct(side(F.lit(1), F.col("at")).alias("before"), side(F.col("at") + 2, F.lit(FAN)).alias("after"))


def _node(height: int) -> Column:
    return F.concat_ws("/", F.lit(height), "i", "tree").alias("node")


def _upper(nodes: DataFrame, height: int) -> DataFrame:
    """The runs of ``nodes``, each with its digest and the nodes in it."""
    runs = nodes.groupBy("tree", F.floor(F.col("i") / FAN).alias("i")).agg(
        F.first("n").alias("below"), _in_order(F.collect_list(F.struct("i", "digest", "node"))).alias("run"))
    return saved(runs.select(_node(height), "tree", "i", F.ceil(F.col("below") / FAN).alias("n"), _joint_digest().alias("digest"), "run"), "runs")


def _links(upper: DataFrame, subroots: bool = False) -> DataFrame:
    """From each node to the one above it (``up``), with the digests beside it there; ``subroots`` says what the nodes are."""
    each = upper.select(F.col("node").alias("up"), "run", F.posexplode("run").alias("at", "below"))
    return each.select("below.node", "up", F.array(_beside()).alias("path"),
                       (F.col("below.digest") if subroots else F.lit(None).cast("string")).alias("subroot"))


def _jumped(links: list[DataFrame], runs: DataFrame) -> DataFrame:
    """``node``, ``path`` to the root and ``subroot`` of every run that is not the root itself."""
    if not links:
        return runs.select("node", F.array().cast(_PATH).alias("path"), F.lit(None).cast("string").alias("subroot")).limit(0)
    pointers = links[0]
    for more in links[1:]:
        pointers = pointers.unionByName(more)
    pointers = saved(pointers, "pointers")
    while not (moving := pointers.filter("up IS NOT NULL")).isEmpty():
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"),
                                  F.col("subroot").alias("above"))  # the root has none, so its pointers have arrived
        moved = looked_up(moving, further, "up").select(  # high nodes lead very many pointers
            "node", F.col("next").alias("up"), F.concat("path", F.coalesce("more", F.array().cast(_PATH))).alias("path"),
            F.coalesce("subroot", "above").alias("subroot"))
        pointers = saved(moved.unionByName(pointers.filter("up IS NULL")), "pointers")
    return pointers.drop("up")

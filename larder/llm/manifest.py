"""Merkle manifest of a dataset, and proofs that climb it.

Records are leaves.  Within each group they are ordered by key, and every two
neighbours become the hash of their hashes (the last one alone, if it has no
neighbour) until one is left: the group's subroot.  Subroots, ordered by group,
become the root in the same way.

The manifest is a table of nodes that know their parent.  To keep it small it stores
every eighth level: a node's ``steps`` are the siblings on the way to its parent, at
most eight of them.  A recursive query starts from every leaf, appends the siblings of
one node after the other and folds them with the hash that the record has now.
A record is unchanged if this gives the root.

Positions come from range partitions and their row counts, so no group lies in one
task, however many records it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import materialize

#: Levels between a stored node and its parent.
LEVELS = 8
#: The tree whose leaves are the groups' subroots.
TOP = -1

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT key, leaf, up,
           aggregate(steps, now, (h, s) -> sha2(concat(s.before, h, s.after), 256)) AS folded,
           unhex(array_join(transform(steps, s -> concat(s.before, s.after)), '')) AS proof,
           if(up.tree = -1, above, NULL) AS subroot,
           above
    FROM {leaves}
    UNION ALL
    SELECT c.key, c.leaf, n.up,
           aggregate(n.steps, c.folded, (h, s) -> sha2(concat(s.before, h, s.after), 256)),
           concat(c.proof, unhex(array_join(transform(n.steps, s -> concat(s.before, s.after)), ''))),
           coalesce(c.subroot, if(n.up.tree = -1, n.above, NULL)),
           n.above
    FROM climb c JOIN {nodes} n ON n.node = c.up
)
SELECT key, leaf, subroot, above AS root, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root
FROM climb WHERE up IS NULL LIMIT ALL
"""


def digest(*fields: Column) -> Column:
    """SHA-256 of the fields' texts, each after its length in bytes; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in this order, from 0."""
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    # One row for each partition.
    before = materialize(rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")), "partition-sizes")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(before), part == F.col("_part"))
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_before"))


def height(leaves: Column) -> Column:
    """Levels above so many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _joined(hashes: Column) -> Column:
    """The next level: hashes of every two neighbours."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(hashes, 2 * i), F.coalesce(F.get(hashes, 2 * i + 1), F.lit(""))), 256))


def linked(nodes: DataFrame, stage: int, *carried: str) -> DataFrame:
    """Stored nodes of ``nodes(tree, position, hash, height)``, with their parents.

    Adds ``node`` (its name), ``steps`` to the parent, the parent's hash ``above`` and its
    name ``up``, which is null for the root, and what is left of ``height`` there.
    """
    tiles = nodes.groupBy("tree", F.shiftright("position", LEVELS).alias("parent"), "height").agg(F.sort_array(
        F.collect_list(F.struct("position", "hash", *carried))).alias("rows"))
    levels = F.least("height", F.lit(LEVELS))
    upwards = F.slice(F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.lit(1), levels)
    first = F.array(F.transform("rows", lambda r: F.coalesce(r["hash"], F.lit(None).cast("string"))))
    tiles = tiles.withColumn("levels", F.aggregate(
        upwards, first, lambda done, _: F.concat(done, F.array(_joined(F.element_at(done, -1)))))).withColumn(
        "above", F.element_at(F.element_at("levels", -1), 1))
    rows = tiles.select("*", F.posexplode("rows").alias("slot", "row"))

    def step(level: Column) -> Column:
        own = F.call_function("shiftright", F.col("slot"), level)
        sibling = F.coalesce(F.get(F.get("levels", level), own.bitwiseXOR(F.lit(1))), F.lit(""))
        left = own % 2 == 1
        return F.struct(F.when(left, sibling).otherwise("").alias("before"),
                        F.when(left, "").otherwise(sibling).alias("after"))

    def name(tree, stage, position) -> Column:
        return F.struct(tree.cast("long").alias("tree"), F.lit(stage).alias("stage"),
                        position.cast("long").alias("position"))

    up = F.when(F.col("height") > LEVELS, name(F.col("tree"), stage + 1, F.col("parent"))).when(
        F.col("tree") != TOP, name(F.lit(TOP), 0, F.col("tree")))
    return rows.select(
        name(F.col("tree"), stage, F.col("row.position")).alias("node"), F.transform(upwards, step).alias("steps"),
        "above", up.alias("up"), (F.col("height") - levels).alias("height"), *(f"row.{c}" for c in carried))


def build(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored leaves and inner nodes for ``records(group, key, leaf, now)``.

    ``leaf`` is a record's hash and ``now`` the one to verify.  Equal keys are ordered by
    their hashes.  A null group or key comes first and is one like any other.
    """
    placed = in_order(records.select("group", "key", "leaf", "now"), "group", "key", "leaf", "now")
    groups = placed.groupBy(F.col("group").alias("_group")).agg(
        F.min("place").alias("first"), F.count("*").alias("leaves"))
    groups = materialize(in_order(groups, "first").withColumnRenamed("place", "tree"), "groups")
    largest = groups.agg(F.max(height(F.col("leaves")))).first()[0] or 0
    placed = placed.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("place") - F.col("first")).alias("position"), F.col("leaf").alias("hash"),
        height(F.col("leaves")).alias("height"), "key", "leaf", "now")
    leaves = materialize(linked(placed, 0, "key", "leaf", "now"), "leaves")

    def parents(below: DataFrame) -> DataFrame:
        return below.where((F.col("node.position") % (1 << LEVELS) == 0) & F.col("up").isNotNull()).select(
            "up.tree", "up.position", F.col("above").alias("hash"), "height")

    stored, subroots, below = [], [], leaves
    for stage in range(1, -(-largest // LEVELS) + 1):
        subroots.append(parents(below).where(F.col("tree") == TOP))
        below = materialize(linked(parents(below).where(F.col("tree") != TOP), stage), "nodes")
        stored.append(below)
    subroots.append(parents(below).where(F.col("tree") == TOP))
    below = reduce(DataFrame.unionByName, subroots).withColumn("height", height(F.lit(groups.count())))
    stage = 0
    while stage == 0 or not below.isEmpty():
        stored.append(materialize(linked(below, stage), "top-nodes"))
        below, stage = parents(stored[-1]), stage + 1
    return leaves, reduce(DataFrame.unionByName, stored)


def verify(records: DataFrame) -> DataFrame:
    """Climb from every leaf of ``records(group, key, leaf, now)`` to the root.

    Returns ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.  The proof is
    all siblings on the way, in order; ``folded_root`` is what they make of ``now``.
    """
    leaves, nodes = build(records)
    climbed = records.sparkSession.sql(CLIMB, leaves=leaves, nodes=nodes)
    return climbed.withColumn("verified", F.col("folded_root") == F.col("root"))

"""A Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Every row is a leaf.  The leaves of a group (a source, say) are hashed in runs of
``FANOUT`` until one digest is left, the group's subroot; the subroots are hashed the
same way into the root.  Each level is one aggregate that spreads the children of a
parent over ``FANOUT`` slot columns: all slots together make the parent's digest, and
leaving out one slot gives that child's siblings.  A row's proof holds those siblings
from its leaf to the root, so one changed row is found without reading the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.positions import number_rows
from ledgerline.session import materialize

FANOUT = 16

_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_STEPS = "array<struct<before string, after string>>"


def leaf_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its text; null is ``-``.

    The lengths keep apart rows whose texts only join to the same string.
    """
    texts = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings of its proof."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def siblings(steps: Column) -> Column:
    """All sibling digests of a proof in one string, from the leaf's run to the root's."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, and the height and root of every tree.

    ``nodes`` has the columns tree, place (from 0), size (nodes of its tree) and digest.
    """
    levels, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        split = nodes.where("size > 1").selectExpr("*", f"place div {FANOUT} AS run", f"place % {FANOUT} AS slot")
        slots = [F.max(F.when(F.col("slot") == k, F.col("digest"))).alias(c) for k, c in enumerate(_SLOTS)]
        runs = materialize(split.groupBy("tree", "run").agg(F.max("size").alias("size"), *slots))
        if runs.isEmpty():
            break
        levels.append(runs)
        nodes = runs.select(
            "tree",
            F.col("run").alias("place"),
            F.ceil(F.col("size") / FANOUT).cast("bigint").alias("size"),
            F.sha2(F.concat_ws("", *_SLOTS), 256).alias("digest"),
        )
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, materialize(found)


def _prove(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``nodes`` with the ``steps`` of their proofs; ``roots`` has the steps that follow each tree's root."""
    above = roots.select("tree", F.lit(0).cast("bigint").alias("run"), "steps", "height")
    if not levels:
        return nodes.join(above.select("tree", "steps"), "tree")
    paths = above.where(F.col("height") == len(levels)).drop("height")
    for height in range(len(levels) - 1, 0, -1):
        children = F.array(*[
            F.when(F.col(c).isNotNull(), F.struct((F.col("run") * FANOUT + k).alias("run"), _step(F.lit(k)).alias("step")))
            for k, c in enumerate(_SLOTS)
        ])
        below = levels[height].join(paths, ["tree", "run"]).select("tree", "steps", F.explode(F.array_compact(children)).alias("child"))
        paths = materialize(
            below.select("tree", "child.run", F.concat(F.array("child.step"), "steps").alias("steps"))
            .unionByName(above.where(F.col("height") == height).drop("height"))
        )
    # Proofs are long, so they stay with the runs; a tree of one leaf has no run and no step of its own.
    runs = levels[0].drop("size").join(paths, ["tree", "run"])
    lone = above.where("height = 0").drop("height")
    own = F.when(F.col(_SLOTS[0]).isNull(), F.array().cast(_STEPS)).otherwise(F.array(_step(F.col("place") % FANOUT)))
    return (
        nodes.withColumn("run", F.expr(f"place div {FANOUT}"))
        .join(runs.unionByName(lone, allowMissingColumns=True), ["tree", "run"])
        .withColumn("steps", F.concat(own, "steps"))
        .drop("run", *_SLOTS)
    )


def _step(slot: Column) -> Column:
    """The run's digests before and after a slot."""
    before = F.concat_ws("", *[F.when(slot > k, F.col(c)) for k, c in enumerate(_SLOTS)])
    after = F.concat_ws("", *[F.when(slot < k, F.col(c)) for k, c in enumerate(_SLOTS)])
    return F.struct(before.alias("before"), after.alias("after"))


def merkle_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``steps``, the proof from each leaf to the root.

    ``leaf`` names the column with each row's digest (see ``leaf_hash``).  Leaves stand
    in ascending ``order`` within their ``group``, null first, and groups in the order of
    their names, null first; rows that are equal in both stand in the order of their
    digests, so repeated rows are leaves of their own and the root stays defined.  An
    empty table has no rows and no root.  The names subroot, root, steps, tree, place,
    size, run, slot and slot_0 to slot_15 must not be among the columns.
    """
    placed = materialize(number_rows(rows, [group, order, leaf], "place"))
    groups = materialize(
        placed.groupBy(F.col(group).alias("name")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    )
    leaves = materialize(
        placed.join(groups, F.col(group).eqNullSafe(F.col("name"))).drop("name").withColumn("place", F.expr("place - tree"))
    )
    levels, subroots = _build(leaves.select("tree", "place", "size", F.col(leaf).alias("digest")))

    # The subroots are the leaves of one more tree.
    numbered = number_rows(subroots.withColumnRenamed("tree", "group"), ["group"], "number")
    tops = materialize(
        numbered.select("group", "height", "digest", F.lit(0).alias("tree"), F.expr("number - 1 AS place"))
        .withColumn("size", F.lit(groups.count()).cast("bigint"))
    )
    top_levels, root = _build(tops.select("tree", "place", "size", "digest"))
    found = root.first()
    nothing = F.array().cast(_STEPS)
    proved = _prove(tops, top_levels, root.select("tree", "height", nothing.alias("steps")))
    above = materialize(proved.select(F.col("group").alias("tree"), "height", F.col("digest").alias("subroot"), "steps"))
    return (
        _prove(leaves, levels, above.drop("subroot"))
        .join(above.select("tree", "subroot"), "tree")
        .withColumn("root", F.lit(found["digest"] if found else None).cast("string"))
        .select(*rows.columns, "subroot", "root", "steps")
    )

"""A manifest that proves, row by row, that a data set is unchanged.

Every row has a digest. Within a group (say, a language) the rows stand in order,
every ``fanout`` consecutive digests are hashed into their parent's, and so on up
to one digest a group; the groups' digests are joined in the same way into the
root. A row's path lists the siblings it is hashed with on its way up, so one row
can be checked against the root without the rest of the data.

Each pass over the nodes spreads the children of a parent into columns, one per
slot, by conditional aggregates. Several levels are hashed from one set of
columns; a node's siblings are what is left of its run without its own slot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranks import running_total_before
from tessera.session import materialize

#: Most slots that one pass spreads into columns.
MOST_SLOTS = 16
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and its text; ``-`` for null."""
    parts = []
    for column in columns:
        text = F.col(column).cast("string")
        parts += [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":")), F.lit("-")),
                  F.coalesce(text, F.lit(""))]
    return F.sha2(F.concat(*parts), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(
        F.concat(level["before"], digest, level["after"]), 256))


def build_manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "lang", order_col: str = "doc_id",
                   keep: Mapping[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """(``order_col``, *``keep``, ``leaf``, ``subroot``, ``root``, ``path``), one row per row of ``docs``.

    ``columns`` are what a digest covers; ``keep`` names further columns to carry
    along. Rows stand by ``order_col``, those without one first and equal ones by
    digest; groups stand by ``group_col``, null first. The last run of a level
    may be short, even a single node, and is hashed all the same. An empty
    table has an empty manifest.
    """
    kept = {f"_keep_{n}": column for n, column in enumerate((keep or {}).values())}
    rows = docs.select(F.col(group_col).alias("_group"), F.col(order_col).alias("_order"),
                       row_digest(columns).alias("digest"), *[c.alias(n) for n, c in kept.items()],
                       F.monotonically_increasing_id().alias("_row"))
    ranked = materialize(running_total_before(rows, ["_group", "_order", "digest", "_row"], F.lit(1), "place"), "leaves")
    groups = materialize(ranked.groupBy("_group").agg(F.min("place").alias("_first"), F.count("*").alias("nodes")),
                         "groups")
    # Written, so that the join knows its size.
    trees = materialize(running_total_before(groups, ["_group"], F.lit(1), "tree")
                        .withColumnRenamed("_group", "_of"), "trees")
    leaves = (ranked.join(trees, F.col("_group").eqNullSafe(F.col("_of")))
              .withColumn("place", F.col("place") - F.col("_first"))
              .select("tree", "place", "nodes", F.col("digest").alias("leaf"), "_order", *kept))
    subroots, passes = grow(leaves.withColumnRenamed("leaf", "digest"), fanout)
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).alias("nodes"),
                             F.col("digest").alias("subroot"))
    roots, passes_above = grow(groups.withColumnRenamed("subroot", "digest"), fanout)
    roots = roots.select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    groups = add_paths(groups, passes_above, roots, fanout).select(F.col("place").alias("tree"), "subroot", "root", "path")
    return add_paths(leaves, passes, groups, fanout).select(
        F.col("_order").alias(order_col), *[F.col(n).alias(name) for n, name in zip(kept, keep or {})],
        "leaf", "subroot", "root", "path")


def _depth(fanout: int) -> int:
    """Levels that one pass hashes."""
    depth = 1
    while fanout ** (depth + 1) <= MOST_SLOTS:
        depth += 1
    return depth


def grow(nodes: DataFrame, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """The last node of every tree and the passes on the way to it, lowest first.

    ``nodes`` has ``tree``, ``place`` from 0, ``nodes`` (how many its tree has) and
    ``digest``. A row of a pass is a parent with ``level_0``, the digests of its
    children by slot, and the levels hashed from them.
    """
    depth = _depth(fanout)
    slots, passes = fanout ** depth, []
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        slot = F.col("place") % slots
        level = nodes.groupBy("tree", F.expr(f"place div {slots}").alias("place")).agg(
            F.max("nodes").alias("nodes"),
            *[F.max(F.when(slot == s, F.col("digest"))).alias(f"slot_{s}") for s in range(slots)])
        level = level.select("tree", "place", "nodes", F.array(*[f"slot_{s}" for s in range(slots)]).alias("level_0"))
        for k in range(depth):
            level = level.withColumn(f"level_{k + 1}", _hash_runs(f"level_{k}", fanout ** (depth - k - 1), fanout,
                                                                  F.col("nodes") > fanout ** k))
        passes.append(materialize(level, "hashed-level"))
        nodes = passes[-1].select("tree", "place", F.ceil(F.col("nodes") / slots).alias("nodes"),
                                  F.col(f"level_{depth}")[0].alias("digest"))
        most = -(-most // slots)
    return nodes, passes


def _hash_runs(level: str, runs: int, fanout: int, several: Column) -> Column:
    """The next level: a digest for each run that has a node. The only node of a tree stays as it is."""
    run = lambda k: F.slice(level, k * fanout + 1, fanout)
    hashed = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda k: F.when(
        F.get(level, k * fanout).isNotNull(), F.sha2(F.array_join(run(k), ""), 256)))
    return F.when(several, hashed).otherwise(F.slice(level, 1, runs))


def add_paths(nodes: DataFrame, passes: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the columns of ``tops``, a row per tree, and its ``path`` extended down to each node."""
    depth = _depth(fanout)
    above = tops.withColumn("place", F.lit(0).cast("long"))
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    for below, own in zip([*passes[-2::-1], nodes], reversed(passes)):
        own = own.withColumnRenamed("nodes", "_nodes").join(above, ["tree", "place"])
        own = own.withColumnsRenamed({"place": "_parent", "path": "_path", **{f"level_{k}": f"_level_{k}" for k in range(depth)}})
        own = own.select("tree", "_parent", "_path", "_nodes", *[f"_level_{k}" for k in range(depth)], *carried)
        joined = below.withColumn("_parent", F.expr(f"place div {fanout ** depth}")).join(own, ["tree", "_parent"])
        slot = F.col("place") % fanout ** depth
        steps = F.array(*[F.when(F.col("_nodes") > fanout ** k, _siblings(f"_level_{k}", F.floor(slot / fanout ** k), fanout))
                          for k in range(depth)])
        above = joined.select(*(below.columns if below is nodes else ["tree", "place"]), *carried,
                              F.concat(F.filter(steps, lambda s: s.isNotNull()), "_path").alias("path"))
    return above if passes else nodes.join(tops, "tree")


def _siblings(level: str, own: Column, fanout: int) -> Column:
    """What stands before and after a node in its run, as text."""
    own, slot = own.cast("int"), (own % fanout).cast("int")
    return F.struct(F.array_join(F.slice(level, own - slot + 1, slot), "").alias("before"),
                    F.array_join(F.slice(level, own + 2, fanout - 1 - slot), "").alias("after"))

"""Connected components of a graph given as an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node reachable from each node of an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, rows with a null are ignored, and an empty table
    gives an empty result.

    Each round hangs every node's larger neighbours on its smallest one, then
    does the same with its smaller neighbours, so that every component turns
    into a star around its smallest node. Rounds grow with the logarithm of
    the longest chain. Minima are pre-aggregated before each shuffle, so a node
    with very many neighbours costs one row per task, and every round is
    written to the shared folder, so a lost executor repeats one round only.
    """
    a, b = edges.columns
    links = (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = materialize(links, "components")
    before = None
    while (now := _digest(state)) != before:
        before = now
        state = materialize(_hang_smaller(_hang_larger(state)), "components")
    stars = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(state.select("v", "v").distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return (links.select(F.col("u").alias("w"), F.col("v").alias("u")).join(least, "u")
            .select(F.col("w").alias("u"), F.col("m").alias("v")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = (links.join(least, "u").where("v != m")
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()

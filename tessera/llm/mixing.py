"""Mixes the sources of a corpus to target shares, by weighted sampling without replacement.

A source that must shrink keeps a sample; one that must grow is repeated in
full before part of it is taken once more. For that part every document draws
an exponential key divided by its quality weight, and documents are taken in
ascending key order until their sizes fill the budget.

The order is never produced in full: keys fall into buckets, sizes are added up
per source and bucket, and only the bucket in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import measure_texts
from tessera.session import materialize

BUCKETS = 4096


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3),
                 most_epochs: float = 3) -> dict[str | None, float]:
    """How much of each source the mix should hold; the whole keeps its size.

    Sources in code-point order, null last, weigh ``weights``, repeated. None gets
    more than ``most_epochs`` times its size; what is cut off is shared among
    the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, rest = float(sum(sizes.values())), order
    while rest:
        unit = left / sum(weight[s] for s in rest)
        over = [s for s in rest if weight[s] * unit > most_epochs * sizes[s]]
        if not over:
            return targets | {s: weight[s] * unit for s in rest}
        targets |= {s: float(most_epochs * sizes[s]) for s in over}
        left -= sum(targets[s] for s in over)
        rest = [s for s in rest if s not in targets]
    return targets


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: float = 3,
             seed: int = 0, tolerance: float = 0.001, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``size`` in words, its source's size and target, and ``copies``.

    ``copies`` is how often the mix takes the document. A document too large for
    what is left of a budget is passed over for later ones that fit, until less
    than ``tolerance`` of the target is open or nothing fits. Keys depend on the
    seed and the id alone, so reruns agree; rows that share a key are taken or passed over together.
    One row per source goes through the driver.
    """
    sized = materialize(
        measure_texts(docs, lambda: lambda texts: map(_size_and_weight, texts),
                      "size long, quality double", list(dict.fromkeys([id_col, source_col])), text_col)
        .withColumn("key", _exponential(seed, id_col) / F.col("quality"))
        .withColumn("bucket", F.floor(BUCKETS * (1 - F.exp(-F.col("key")))).cast("int")), "sizes")
    sized = _with_group_size(sized, source_col)
    sizes = {r[0]: r[1] for r in sized.groupBy(source_col).agg(F.sum("size")).collect()}
    targets = target_sizes(sizes, weights, most_epochs)
    whole = {s: int(targets[s] / sizes[s] + 1e-9) if sizes[s] else 0 for s in sizes}
    open_now = {s: targets[s] - whole[s] * sizes[s] for s in sizes}
    cuts: dict[str | None, list[tuple[float, float]]] = {s: [] for s in sizes}
    while budgets := {s: g for s, g in open_now.items() if g >= max(1, tolerance * targets[s])}:
        found = _fill(sized, source_col, budgets, cuts)
        for source in budgets:
            cut, taken = found.get(source, (None, 0))
            if cut is None:
                open_now[source] = 0  # nothing that is left fits
            else:
                cuts[source].append((float(budgets[source]), cut))
                open_now[source] -= taken
    table = _per_source(sized, source_col, [
        (s, sizes[s], float(targets[s]), whole[s], cuts[s]) for s in sizes],
        "source_size long, target double, whole int, cuts array<struct<most:double,key:double>>")
    return table.withColumn("copies", F.col("whole") + _is_taken().cast("int")).select(
        id_col, source_col, "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row repeated as often as ``plan_mix`` takes it, all columns kept.

    Rows that share an id are repeated alike, as often as the most taken one.
    """
    copies = (plan_mix(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("_id"))
              .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, docs[id_col].eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def _size_and_weight(text: bytes) -> tuple[int, float]:
    """Words, and the share of bytes in them that are not mark-up or table symbols."""
    words = text.split()
    size = sum(map(len, words))
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    return len(words), max(0.05, 1 - symbols / size) if size else 1.0


def _exponential(seed: int, id_col: str) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("mix"), F.col(id_col)), 11)
    return -F.log((bits + 0.5) / float(1 << 53))


def _with_group_size(sized: DataFrame, source_col: str) -> DataFrame:
    """Adds ``together``, the size of all rows of the source with the same key."""
    # Written, so that the join knows its size: with unique ids there are no such groups.
    groups = materialize(
        sized.groupBy(F.col(source_col).alias("_source"), F.col("key").alias("_key"))
        .agg(F.count("*").alias("_n"), F.sum("size").alias("_total")).where("_n > 1"), "shared-keys")
    same = sized[source_col].eqNullSafe(F.col("_source")) & (F.col("key") == F.col("_key"))
    return (sized.join(groups, same, "left").withColumn("together", F.coalesce("_total", "size"))
            .drop("_source", "_key", "_n", "_total"))


def _is_taken() -> Column:
    return F.exists("cuts", lambda c: (F.col("together") <= c["most"]) & (F.col("key") <= c["key"]))


def _per_source(sized: DataFrame, source_col: str, rows: list[tuple], fields: str) -> DataFrame:
    """Adds per-source values; the driver made the table, one row per source, so it is broadcast."""
    kind = sized.schema[source_col].dataType.simpleString()
    table = sized.sparkSession.createDataFrame(rows, f"_source {kind}, {fields}")
    return sized.join(F.broadcast(table), sized[source_col].eqNullSafe(F.col("_source"))).drop("_source")


def _fill(sized: DataFrame, source_col: str, budgets: dict, cuts: dict) -> dict:
    """Per source the last key, in key order, up to which documents not yet taken fit the budget.

    Returns the key and the size taken with it; only documents that are,
    with all that share their key, no larger than the budget take part, so at
    least the first of them fits.
    """
    rows = _per_source(sized, source_col, [(s, float(b), cuts[s]) for s, b in budgets.items()],
                       "budget double, cuts array<struct<most:double,key:double>>")
    rows = rows.where((F.col("together") <= F.col("budget")) & (F.col("size") > 0) & ~_is_taken())
    by_source = Window.partitionBy(source_col).orderBy("bucket")
    buckets = (rows.groupBy(source_col, "bucket").agg(
        F.sum("size").alias("total"), F.max("key").alias("last"), F.first("budget").alias("budget"))
        .withColumn("upto", F.sum("total").over(by_source)))
    full = {r[0]: (r[1], r[2]) for r in buckets.where("upto <= budget").groupBy(source_col).agg(
        F.max("last"), F.max("upto")).collect()}
    ends = buckets.where("upto > budget").groupBy(source_col).agg(
        F.min("bucket").alias("end")).collect()
    if not ends:
        return full
    last = _per_source(rows, source_col, [(r[0], r[1], full.get(r[0], (0, 0))[1]) for r in ends],
                       "end int, before long").where("bucket = end")
    in_order = Window.partitionBy(source_col).orderBy("key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    partly = {r[0]: (r[1], r[2]) for r in last.withColumn(
        "upto", F.col("before") + F.sum("size").over(in_order)).where("upto <= budget")
        .groupBy(source_col).agg(F.max("key"), F.max("upto")).collect()}
    return full | partly

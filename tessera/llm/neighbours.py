"""Nearest neighbours by cross-polytope hashing, multi-probe search and exact ranking.

A few sign flips and Hadamard transforms rotate every vector; the signed axis
it then lies closest to is its cell. Near vectors tend to share a cell, and
where they do not, the query's next best axes are probed too. Several such
tables with rotations of their own collect candidates, which are ranked by the
inner product of the original vectors in double precision.

Unequal lengths are allowed for: vectors fall into bands by length, each at most
twice as long at its top. One more coordinate lifts a band onto a sphere of its
own, on which the nearest vector is the one of largest inner product.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

CELL = ("cell", "vector_part", "query_part")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 8,
                       probed_share: float = 1 / 16, least_candidates: int = 2000,
                       part_rows: int = 16_384, seed: int = 0, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``id_col``, ``score``): up to ``k`` nearest of every query row.

    Nearness is the inner product; ties go to the smaller id, and a query's
    own id is left out. Vectors that are null, zero, of another length than
    most, or hold a null or non-finite number take no part, nor do rows without
    an id. Rows that share an id count as one candidate with its best score.

    ``probed_share`` of each table's cells are searched, more if that would give
    fewer than about ``least_candidates`` of a band; smaller bands are searched
    whole. Queries that find fewer than ``k`` go on to four times the cells, and
    in the end to all. All vectors are indexed. Of equal
    vectors only the ``k + 1`` smallest ids can ever be returned, so only those
    are kept, before the shuffle. Cells are dealt into parts of ``part_rows``.
    """
    usable = _usable(vectors, id_col, vector_col)
    same = Window.partitionBy("vector").orderBy("id")
    index = materialize(usable.distinct().withColumn("n", F.row_number().over(same))
                        .where(F.col("n") <= k + 1).drop("n"), "vectors")
    queries = materialize(_usable(vectors.where(is_query), id_col, vector_col).distinct(), "vector-queries")
    longest, width = index.agg(F.max("norm"), F.first(F.size("vector"))).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], _result_type(vectors, id_col))
    index = index.withColumn("band", F.floor(F.log2(longest / F.col("norm"))).cast("int"))
    # One row per band: a few, as each halves the length.
    bands = {r[0]: r[1:] for r in index.groupBy("band").agg(F.count("*"), F.max("norm"), F.min("norm")).collect()}
    large = {band: row for band, row in sorted(bands.items()) if row[0] > least_candidates}
    lifted = any(low < high * (1 - 1e-6) for _, high, low in large.values())
    size = 1 << max(1, math.ceil(math.log2(width + lifted)))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))
    indexed = _in_cells(index, signs, {band: row[1] for band, row in large.items()}, lifted)
    kind = vectors.schema[id_col].dataType.simpleString()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = lambda found: (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
                          .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    rounds, share = [], probed_share
    while True:
        probes = [min(2 * size, math.ceil(2 * size * max(share, least_candidates / n))) for n, _, _ in large.values()]
        asked = _in_probed_cells(queries, signs, probes, len(large) < len(bands))
        rounds.append(materialize(best(_search(indexed, asked, k, part_rows, kind)), "neighbours"))
        if all(p == 2 * size for p in probes):
            break
        done = rounds[-1].where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        queries = queries.join(done, "id", "left_anti")
        if queries.isEmpty():
            break
        share *= 4
    found = rounds[0] if len(rounds) == 1 else best(reduce(DataFrame.union, rounds))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search(indexed: DataFrame, asked: DataFrame, k: int, part_rows: int, kind: str) -> DataFrame:
    """(``query_id``, ``id``, ``score``): the best of every cell for each query in it."""
    # One row per cell, at most tables * 2 * size a band, whatever the number of vectors.
    parts = (indexed.groupBy("cell").agg(F.count("*").alias("vectors"))
             .join(asked.groupBy("cell").agg(F.count("*").alias("queries")), "cell")
             .select("cell", F.ceil(F.col("vectors") / part_rows).cast("int").alias("vector_parts"),
                     F.ceil(F.col("queries") / part_rows).cast("int").alias("query_parts")))
    parts = F.broadcast(materialize(parts, "cells"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(parts, "cell")
                .withColumn(f"{own}_part", F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .select(*CELL, "id", "vector"))

    return (dealt(asked, "query", "vector").groupBy(*CELL)
            .cogroup(dealt(indexed, "vector", "query").groupBy(*CELL))
            .applyInArrow(lambda q, v: _rank_cell(q, v, k), f"query_id {kind}, id {kind}, score double"))


def _result_type(vectors: DataFrame, id_col: str) -> str:
    kind = vectors.schema[id_col].dataType.simpleString()
    return f"query_id {kind}, rank int, `{id_col}` {kind}, score double"


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite).withColumn("norm", norm).where("norm > 0")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("vector") == (lengths[0] if lengths else 0))


def _in_cells(rows: DataFrame, signs: np.ndarray, tops: dict[int, float], lifted: bool) -> DataFrame:
    """One row per vector and table with the cell's number; bands not in ``tops`` share cell -1."""
    tables, _, size = signs.shape

    def run(batches):
        for batch in batches:
            vectors, band = _matrix(batch.column(1)), batch.column(2).to_numpy()
            small = np.flatnonzero(~np.isin(band, list(tops)))
            yield _cell_rows(batch, small, np.full(len(small), -1))
            for number, (own, top) in enumerate(tops.items()):
                row = np.flatnonzero(band == own)
                flat = np.zeros((len(row), size))
                flat[:, :vectors.shape[1]] = vectors[row] / top
                if lifted:
                    flat[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (flat ** 2).sum(axis=1)))
                for table in range(tables if len(row) else 0):
                    turned = _rotate(flat, signs[table])
                    cell = np.concatenate([turned, -turned], axis=1).argmax(axis=1)
                    yield _cell_rows(batch, row, (number * tables + table) * 2 * size + cell)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "vector", "band").mapInArrow(run, f"cell int, id {kind}, vector array<double>")


def _in_probed_cells(rows: DataFrame, signs: np.ndarray, probes: list[int], small: bool) -> DataFrame:
    """One row per query and probed cell: ``probes`` of each band and table, and cell -1 if ``small``."""
    tables, _, size = signs.shape

    def run(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1))
            every = np.arange(len(vectors))
            if small:
                yield _cell_rows(batch, every, np.full(len(every), -1))
            flat = np.zeros((len(vectors), size))
            flat[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            for table in range(tables if probes else 0):
                turned = _rotate(flat, signs[table])
                signed = np.concatenate([turned, -turned], axis=1)
                for number, n in enumerate(probes):
                    best = np.argpartition(-signed, min(n, 2 * size - 1), axis=1)[:, :n]
                    yield _cell_rows(batch, np.repeat(every, n), (number * tables + table) * 2 * size + best.ravel())

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "vector").mapInArrow(run, f"cell int, id {kind}, vector array<double>")


def _cell_rows(batch: pa.RecordBatch, row: np.ndarray, cell: np.ndarray) -> pa.RecordBatch:
    row = pa.array(row, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), batch.column(0).take(row),
                                       batch.column(1).take(row)], names=["cell", "id", "vector"])


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a Hadamard transform, up to a common factor."""
    for flips in signs:
        x = x * flips
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]],
                               axis=2).reshape(len(x), -1)
            half *= 2
    return x


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _rank_cell(queries: pa.Table, vectors: pa.Table, k: int, at_once: int = 256) -> pa.Table:
    """The ``k`` best of a cell for each query in it; equal scores at the end are all kept."""
    names = ["query_id", "id", "score"]
    if not len(queries) or not len(vectors):
        return pa.table([queries["id"][:0], queries["id"][:0], pa.array([], pa.float64())], names=names)
    asked, known = _matrix(queries["vector"]), _matrix(vectors["vector"])
    query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    rows, columns = [], []
    for start in range(0, len(asked), at_once):
        scores = asked[start:start + at_once] @ known.T
        scores[query_ids[start:start + at_once, None] == ids] = -np.inf
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k] if k < len(ids) else -1e300
        row, column = np.nonzero(scores >= least - 1e-9 * np.abs(least) if k < len(ids)
                                 else scores > least)
        real = scores[row, column] > -np.inf
        rows.append(row[real] + start)
        columns.append(column[real])
    row, column = np.concatenate(rows), np.concatenate(columns)
    # Summed the same way for every pair, so that equal vectors have equal scores.
    score = np.concatenate([(asked[r] * known[c]).sum(axis=1) for r, c in zip(
        np.array_split(row, len(row) // 50_000 + 1), np.array_split(column, len(row) // 50_000 + 1))])
    return pa.table([queries["id"].take(pa.array(row)), vectors["id"].take(pa.array(column)),
                     pa.array(score)], names=names)

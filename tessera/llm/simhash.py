"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has a bit set where more than half of a text's shingle hashes
have it set. Texts whose fingerprints differ in few bits are linked, and links
chain into groups.

Finding the links: a fingerprint is cut into ``max_bits + 2`` blocks. Two
fingerprints within ``max_bits`` agree on at least two whole blocks, so it is
enough to compare fingerprints that share some pair of blocks. Inside such a
cell 64 fingerprints are compared at a time: their bits are stored as vertical
planes, a carry-save counter adds up 64 distances with a few word operations
per plane, and a block is abandoned once all its distances are too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.texts import measure_texts
from tessera.session import materialize

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, ``fingerprint`` long): the 64-bit SimHash of every whole text.

    Letters A-Z are lower-cased, words are runs of anything but ASCII white
    space, and every run of ``shingle_words`` words counts, repeats included. A
    shorter text is one shingle; a text without words (or null) has fingerprint 0.
    """
    return measure_texts(docs, lambda: lambda texts: ((_fingerprint(t, shingle_words),) for t in texts),
                         "fingerprint long", [id_col], text_col)


def _fingerprint(text: bytes, size: int, at_once: int = 1 << 16) -> int:
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), at_once):
        part = hashes[k:k + at_once].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``fingerprint`` long, ``component_id``), one row per document.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Equal fingerprints
    are one class from the start, so thousands of copies cost one comparison.
    Null ids keep their row and take their group's smallest non-null id, if any.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")),
                          "fingerprint-classes")
    grouped = connected_components(fingerprint_links(classes, max_bits))
    labelled = (classes.join(grouped, classes.fingerprint == grouped.node, "left")
                .select("fingerprint", "first_id",
                        F.coalesce("component", "fingerprint").alias("component")))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(firsts, "component").select("fingerprint", "component_id"),
                       "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of smallest id of each near-duplicate group, all columns.

    Rows that share an id stand for one document and stay or go together; rows
    without an id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(docs.columns)


def fingerprint_links(classes: DataFrame, max_bits: int = 3, cell_rows: int = 8192) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``classes`` holds distinct values in ``fingerprint``. Within a cell only a
    spanning set of links is returned, at most one per fingerprint. A cell
    with more than ``cell_rows`` fingerprints is dealt into parts, and every
    pair of parts is compared in a task of its own.
    """
    cells = classes.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared"))
        for k, mask in enumerate(_block_masks(max_bits))])).alias("cell")).select(
            "fingerprint", "cell.*")
    sizes = cells.groupBy("blocks", "shared").count().where("count > 1")
    parts = F.ceil(F.col("count") / cell_rows).cast("int")
    dealt = (cells.join(sizes, ["blocks", "shared"])
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("fingerprint", F.xxhash64("blocks", "shared", F.least("own", "other"),
                                               F.greatest("own", "other")).alias("cell")))
    return (dealt.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long"))


def _block_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of every pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int, rows: int = 50_000
             ) -> Iterator[pa.RecordBatch]:
    """Compares within cells; rows come sorted by cell, and a cell may span batches."""
    prints, cells = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        prints = np.concatenate([prints, batch.column(0).to_numpy()])
        cells = np.concatenate([cells, batch.column(1).to_numpy()])
        if len(cells) >= rows:
            whole = int(np.searchsorted(cells, cells[-1]))
            if whole:
                yield _linked(prints[:whole], cells[:whole], max_bits)
                prints, cells = prints[whole:], cells[whole:]
    if len(cells):
        yield _linked(prints, cells, max_bits)


def _linked(prints: np.ndarray, cells: np.ndarray, max_bits: int) -> pa.RecordBatch:
    label = spanning_labels(prints.view(np.uint64), np.searchsorted(cells, cells, side="right"),
                            max_bits)
    tied = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(prints[tied]), pa.array(prints[label[tied]])],
                                      names=["a", "b"])


def spanning_labels(prints: np.ndarray, ends: np.ndarray, max_bits: int, at_once: int = 1 << 15
                    ) -> np.ndarray:
    """For each position the first position it is connected to within its cell.

    ``ends[i]`` is the position after the last one of i's cell. Position i is
    compared with the later ones of its cell, in words of 64 lanes.
    """
    n = len(prints)
    label = np.arange(n)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    planes = [np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8),
                          bitorder="little").view("<u8") for b in range(64)]
    first = (np.arange(n) + 1) // 64
    words = np.where(ends > np.arange(n) + 1, (ends - 1) // 64 - first + 1, 0)
    total = np.concatenate([[0], np.cumsum(words)])
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + at_once, side="right")) - 1)
        own = np.repeat(np.arange(start, stop), words[start:stop])
        word = first[own] + np.arange(len(own)) - (total[own] - total[start])
        lanes = _near_lanes(planes, prints, own, word, ends, max_bits)
        _merge(label, *lanes)
        start = stop
    return label


def _near_lanes(planes, prints, own, word, ends, max_bits) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions within ``max_bits``, by carry-save counting over bit planes."""
    low = np.maximum(own + 1 - 64 * word, 0).astype(np.uint64)
    high = np.minimum(ends[own] - 64 * word, 64).astype(np.uint64)
    alive = (ONES << low) & (ONES >> (np.uint64(64) - high))
    width = max_bits.bit_length()
    # Counters start so that distance max_bits + 1 overflows them.
    preset = (1 << width) - 1 - max_bits
    count = [np.full(len(own), ONES if preset >> k & 1 else 0, np.uint64) for k in range(width)]
    value = prints[own]
    for b in range(64):
        carry = planes[b][word] ^ (np.uint64(0) - (value >> np.uint64(b) & np.uint64(1)))
        for k in range(width):
            count[k], carry = count[k] ^ carry, count[k] & carry
        alive &= ~carry
        if b % 8 == 7:
            keep = np.flatnonzero(alive)
            if len(keep) < len(alive):
                own, word, alive, value = own[keep], word[keep], alive[keep], value[keep]
                count = [c[keep] for c in count]
    if not len(own):
        return own, own
    pair, lane = np.nonzero(np.unpackbits(
        alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return own[pair], 64 * word[pair] + lane


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of linked positions; every label ends at its group's first position."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label[:] = label[label]

"""Ranked search for words: the best documents of a corpus for each of many texts.

A document's score adds up, over the words it shares with the searched text, the
word's rarity times how much of the document it makes up.

The corpus is read once into an index of the searched words. Then every task
ranks its own documents: for each searched text they are grouped by the set of
its words that they contain, a bit mask. Such a set limits the score that its
documents can reach, so the sets are scored from the highest limit down, and the
rest is left out as soon as none of it can enter the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tessera.llm.texts import measure_texts
from tessera.session import materialize

#: Every byte to itself if it can stand in a word, A-Z to a-z, all others to a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and anything outside ASCII in a UTF-8 text, A-Z lower-cased."""
    return text.translate(FOLD).split()


def search(docs: DataFrame, items: DataFrame, k: int = 10, terms_at_once: int = 500_000, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``item_col``, ``rank`` from 1, ``id_col``, ``score``): the ``k`` best documents of every item.

    Equal scores go to the smaller id; only scores above 0 count. Null texts have
    no words. Rows of ``docs`` without an id count as documents but are not
    returned, rows that share an id are all ranked, and so are rows of ``items``.

    Items are searched together until their different words exceed
    ``terms_at_once``; each such block reads the documents once.
    """
    item_type, id_type = items.schema[item_col].dataType, docs.schema[id_col].dataType
    found = [_search_block(docs, block, k, item_type, id_col, text_col) for block in _blocks(
        items.select(item_col, F.col(item_text_col).cast("binary")), terms_at_once)]
    names = f"_row long, _item {item_type.simpleString()}, _id {id_type.simpleString()}, score long"
    best = reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], names)
    order = F.desc("score"), F.asc("_id")
    # First within groups of tasks, so that no task sees all candidates of an item.
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    best = best.withColumn("_part", F.spark_partition_id() % 64).withColumn("rank", rank("_row", "_part"))
    return best.where(F.col("rank") <= k).withColumn("rank", rank("_row")).where(F.col("rank") <= k).select(
        F.col("_item").alias(item_col), "rank", F.col("_id").alias(id_col), "score")


def _blocks(items: DataFrame, terms_at_once: int) -> Iterator[list[tuple]]:
    """Lists of (row number, item id, word counts); the items pass through the driver block by block."""
    block, terms = [], set()
    for row, (item, text) in enumerate(items.toLocalIterator()):
        if counts := Counter(words_of(bytes(text or b""))):
            block.append((row, item, counts))
            terms.update(counts)
        if len(terms) > terms_at_once:
            yield block
            block, terms = [], set()
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple], k: int, item_type: DataType, id_col: str,
                  text_col: str) -> DataFrame:
    numbers = {w: n for n, w in enumerate(dict.fromkeys(w for _, _, counts in block for w in counts))}
    index = materialize(measure_texts(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")),
                                      partial(_indexer, numbers), "size long, terms array<int>, counts array<int>",
                                      ["_id"], "_text"), "term-index")
    n_docs, n_words = index.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    # One row per searched word, of which a block has a bounded number.
    in_docs = np.zeros(len(numbers))
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        in_docs[term] = n
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in in_docs]
    wanted = [(row, item, [(numbers[w], c * weights[numbers[w]]) for w, c in counts.items()])
              for row, item, counts in block]
    kind = docs.schema[id_col].dataType
    return index.where("_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        partial(_rank, wanted=wanted, k=k, n_docs=n_docs, n_words=n_words or 1,
                types=(pa.int64(), to_arrow_type(item_type), to_arrow_type(kind), pa.int64())),
        f"_row long, _item {item_type.simpleString()}, _id {kind.simpleString()}, score long")


def _indexer(numbers: dict[bytes, int]):
    def measure(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            words = words_of(text)
            counts = Counter(map(numbers.get, words))
            counts.pop(None, None)
            yield len(words), list(counts), list(counts.values())

    return measure


def _rank(batches: Iterator[pa.RecordBatch], wanted: list[tuple], k: int, n_docs: int, n_words: int,
          types: tuple[pa.DataType, ...]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of all documents of a task for each item."""
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        ids, size, terms, counts = batch.columns
        ids, size = ids.to_numpy(zero_copy_only=False), size.to_numpy()
        document = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        terms, counts = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
        length = 25 + 75 * size * n_docs // n_words
        part = 10**9 * counts // (1000 * counts + 8 * length[document])
        order = np.argsort(terms, kind="stable")
        terms, document, part = terms[order], document[order], part[order]
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
        lists = {int(terms[a]): (document[a:b], part[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])}
        for row, _, weighed in wanted:
            own = [(*lists[term], weight) for term, weight in weighed if term in lists and weight]
            if own:
                best[row] = _best(own, ids, k, *best.get(row, (ids[:0], np.empty(0, np.int64))))
    items = {row: item for row, item, _ in wanted}
    for row, (ids, scores) in best.items():
        columns = [row] * len(ids), [items[row]] * len(ids), ids, scores
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["_row", "_item", "_id", "score"])


def _best(lists: list[tuple[np.ndarray, np.ndarray, int]], ids: np.ndarray, k: int, best_ids: np.ndarray,
          best_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best so far and those of one batch, which has (documents, parts, weight) for every word."""
    masks = np.zeros((-(-len(lists) // 64), len(ids)), np.uint64)
    for number, (documents, _, _) in enumerate(lists):
        masks[number // 64, documents] |= np.uint64(1 << number % 64)
    if len(masks) == 1:
        kinds, group = np.unique(masks[0], return_inverse=True)
        kinds = kinds[None]
    else:
        kinds, group = np.unique(masks, axis=1, return_inverse=True)
    limits = np.zeros(kinds.shape[1], np.int64)
    for number, (_, parts, weight) in enumerate(lists):
        limits += weight * parts.max() * (kinds[number // 64] >> np.uint64(number % 64) & np.uint64(1)).astype(np.int64)
    highest_first = np.argsort(-limits, kind="stable")
    ahead = np.cumsum(np.bincount(group.ravel(), minlength=len(limits))[highest_first])
    done, at_once = 0, 50 * k
    while done < len(limits):
        least = max(1, best_scores[-1] if len(best_scores) == k else 1)
        # The next sets of words that can still enter, with some hundred documents at first, then more.
        upto = min(np.searchsorted(-limits[highest_first], -least, side="right"),
                   np.searchsorted(ahead, (ahead[done - 1] if done else 0) + at_once) + 1)
        if upto <= done:
            break
        chosen = np.zeros(len(limits), bool)
        chosen[highest_first[done:upto]] = True
        chosen = chosen[group.ravel()]
        scores = np.zeros(len(ids), np.int64)
        for documents, parts, weight in lists:
            own = chosen[documents]
            scores[documents[own]] += weight * parts[own]
        row = np.flatnonzero(chosen & (scores >= least))
        best_ids, best_scores = _first(np.concatenate([best_ids, ids[row]]),
                                       np.concatenate([best_scores, scores[row]]), k)
        done, at_once = upto, 8 * at_once
    return best_ids, best_scores


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores in order, equal ones by ascending id."""
    if len(scores) > k:
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[high], scores[high]
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(-scores[order], kind="stable")][:k]
    return ids[order], scores[order]

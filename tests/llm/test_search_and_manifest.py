"""Phrase index, lexical search and manifest against plain re-computations."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import lexical_search, merkle, phrase_index

DOCS = "doc_id long, text string, lang string, term string, words int, place int, _id int, nodes int"
ITEMS = "item_id long, text string, phrase int, document int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEARCHED = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark):
    """Invented texts: common and rare words, copied passages, blank, null and very long rows, repeated ids."""
    rng = np.random.default_rng(5)
    words = np.array([f"w{k}" for k in range(300)] + ["Été", "N0", "ß"])
    draw = lambda n: list(words[np.minimum(rng.zipf(1.3, n), len(words)) - 1])
    items = [draw(n) for n in (40, 12, 10, 3, 1)] + [["the"] * 15, [f"x{k}" for k in range(90)]]
    texts = [" ".join(draw(n)) for n in rng.integers(1, 200, 40)]
    texts += [" ".join(draw(20) + items[k % 7][:25] + draw(20)) for k in range(20)]
    texts += ["the " * 40, ", ".join(items[2]).upper(), " ".join(items[6]), " ".join(draw(60_000)), None, "", " .\n"]
    rows = [(k, t, ["b", "a", None, "é"][k * k % 4], "t", 0, 0, 0, 0) for k, t in enumerate(texts)]
    rows += [rows[-4], rows[45], (None, texts[45], None, "t", 0, 0, 0, 0)]
    asked = [(k, " ".join(i), 0, 0) for k, i in enumerate(items)] + [(7, None, 0, 0), (8, "?", 0, 0), (9, " ".join(items[0]), 0, 0)]
    return rows, asked, spark.createDataFrame(rows, DOCS), spark.createDataFrame(asked, ITEMS)


def in_any_order(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_contamination_equals_a_scan_for_every_window(tables):
    rows, asked, docs, items = tables
    windows = {}
    for item, text, *_ in asked:
        words = WORD.findall(lower(text))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    want = []
    for doc, text, *_ in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if same := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= same
        want.append((doc, len(words), len(hit), sorted(found)))
    got = phrase_index.find_contamination(docs, items).withColumn("items", F.array_sort("items"))
    assert in_any_order(got.collect()) == in_any_order(want)


def test_phrases_are_found_nearby_with_slop(spark):
    docs = spark.createDataFrame([(1, "red fox jumps over"), (2, "red old fox jumps"), (3, "fox red jumps"),
                                  (4, "red a b c fox jumps"), (5, "jumps")], "doc_id long, text string")
    phrases = phrase_index.windows(spark.createDataFrame([(1, "red fox jumps")], "item_id long, text string"), 10)
    found = lambda slop: {r["doc_id"] for r in phrase_index.find_phrases(docs, phrases, slop).collect() if r["matches"]}
    assert (found(0), found(1), found(3)) == ({1}, {1, 2}, {1, 2, 3, 4})


def test_empty_tables_have_empty_results(tables):
    _, _, docs, items = tables
    none, nothing = docs.limit(0), items.limit(0)
    assert phrase_index.find_contamination(none, items).count() == 0
    assert phrase_index.find_contamination(docs, nothing).where("n_hit > 0 OR size(items) > 0").count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, nothing).count() == 0
    assert merkle.build_manifest(none, ["text"]).count() == 0


def test_search_equals_scoring_every_document(tables):
    rows, asked, docs, items = tables
    terms = [Counter(SEARCHED.findall(lower(r[1]))) for r in rows]
    sizes = [c.total() for c in terms]
    n, total, df = sum(map(bool, sizes)), sum(sizes), Counter(w for c in terms for w in c)
    want = []
    for item, text, *_ in asked:
        wanted = Counter(SEARCHED.findall(lower(text)))
        scores = []
        for (doc, *_), own, size in zip(rows, terms, sizes):
            length = 25 + 75 * size * n // total
            score = sum(c * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10**9 * own[w] // (1000 * own[w] + 8 * length)) for w, c in wanted.items() if w in own)
            if score and doc is not None:
                scores.append((-score, doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:4], 1)]
    assert in_any_order(lexical_search.search(docs, items, k=4).collect()) == in_any_order(want)
    # Several blocks of items, each with words of its own.
    assert in_any_order(lexical_search.search(docs, items, k=4, terms_at_once=30).collect()) == in_any_order(want)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(digests, fanout):
    """The top digest and each leaf's siblings, run by run."""
    paths, members, level = [[] for _ in digests], [[k] for k in range(len(digests))], list(digests)
    while len(level) > 1:
        runs = [range(k, min(k + fanout, len(level))) for k in range(0, len(level), fanout)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    paths[leaf].append(("".join(level[k] for k in run if k < node), "".join(level[k] for k in run if k > node)))
        members = [[m for node in run for m in members[node]] for run in runs]
        level = [digest(*(level[k] for k in run)) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(tables, fanout):
    rows, _, docs, _ = tables
    leaf = lambda r: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:2]))
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for group in groups.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [plain_tree([leaf(r) for r in groups[g]], fanout) for g in names]
    root, above = plain_tree([top for top, _ in trees], fanout)
    want = [(r[0], leaf(r), top, root, [*path, *more]) for g, (top, paths), more in zip(names, trees, above)
            for r, path in zip(groups[g], paths)]
    got = merkle.build_manifest(docs, ["doc_id", "text"], fanout=fanout)
    assert in_any_order((*r[:4], [tuple(step) for step in r[4]]) for r in got.collect()) == in_any_order(want)
    folded = got.select(merkle.fold(F.col("leaf"), F.col("path")).alias("root")).distinct().collect()
    assert [r[0] for r in folded] == [root]


def test_a_changed_row_no_longer_leads_to_the_root(tables):
    _, _, docs, _ = tables
    changed = docs.withColumn("later", F.when(F.col("doc_id") == 3, "changed").otherwise(F.col("text")))
    manifest = merkle.build_manifest(changed, ["text"], keep={"now": merkle.row_digest(["later"])})
    wrong = manifest.where(merkle.fold(F.col("now"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [3]

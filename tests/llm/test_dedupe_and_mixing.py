"""Near duplicates, host rules, mixing and quality rules against plain re-computations."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import host_rules, mixing, rule_ensemble, simhash
from tessera.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Invented rows: copies, near copies, blank, null and very long texts, a repeated id."""
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 300, 60)]
    near = texts[5].split() * 30
    texts += texts[:10] + [" ".join(near), " ".join([*near, "one", "more"]), " ".join(["X", *near])]
    texts += [None, "", " \n\t", "A b", "a B", "é" * 50_000, "long " * 60_000, "x\ny\nx\n\nx"]
    rows = [(k, t, ["a", "b", None][k % 3], 0) for k, t in enumerate(texts)]
    return [*rows, rows[-1], (None, "no id", "a", 0)]


def fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    first = {}
    for row, g in zip(rows, group):
        if row[0] is not None:
            first[g] = min(first.get(g, row[0]), row[0])
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == Counter(
        (row[0], p, first.get(g)) for row, p, g in zip(rows, prints, group))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(2, "same text here", "a", 1), (1, "Same text here", "b", 2),
                                  (3, "something else entirely", None, 3)], DOCS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_small_cells_link_like_large_ones(spark, max_bits):
    rng = np.random.default_rng(1)
    near = [int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 63, rng.integers(0, 4))))
            for b in rng.integers(0, 1 << 62, 12) for _ in range(25)]
    prints = spark.createDataFrame([(p,) for p in set(near)], "fingerprint long")
    groups = [{(r.node, r.component) for r in connected_components(
        simhash.fingerprint_links(prints, max_bits, cell_rows)).collect()} for cell_rows in (4, 8192)]
    assert groups[0] == groups[1] and groups[0]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(200)] + [(900, 901), (5, 5), (None, 7)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {k: 0 for k in range(201)} | {900: 900, 901: 900}
    assert connected_components(edges.limit(0)).count() == 0


def test_host_rules_count_and_shrink(spark):
    docs = spark.createDataFrame(made_up_documents(), DOCS)
    for r in host_rules.judge_by_host(docs).collect():
        assert r.host_rate is not None and r.kept == (not r.rule_failed and r.host_rate <= 0.5)
    counts = host_rules.rule_counts(spark.createDataFrame(
        [(1, "é b c é b c\n| x\n| x\n", "a", 0)], DOCS)).first()
    assert tuple(counts)[2:] == (10, 10, 2, 3, 1, 6)
    rates = {r.source: r.host_rate for r in host_rules.failure_rates(spark.createDataFrame(
        [("good", False)] * 900 + [("bad", True)] * 300 + [("new", True)] * 2,
        "source string, failed boolean"), "source", "failed").collect()}
    assert rates["good"] < 0.01 and rates["bad"] > 0.95 and rates["new"] < rates["bad"]


def test_targets_share_everything_within_the_limit():
    targets = mixing.target_sizes({"b": 10, "a": 1000, None: 500, "z": 0})
    assert targets["b"] == 30 and targets["z"] == 0
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets[None] == pytest.approx(targets["a"])  # first and fourth source both weigh 1


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = np.random.default_rng(5)
    rows = [(k, "w " * int(n), str(rng.choice(list("aabc"))), 0) for k, n in enumerate(rng.integers(0, 90, 900))]
    docs = spark.createDataFrame(rows, DOCS)
    plan = [tuple(r) for r in mixing.plan_mix(docs).collect()]
    again = [tuple(r) for r in mixing.plan_mix(docs.repartition(7)).collect()]
    assert sorted(plan) == sorted(again)
    for source in "abc":
        own = [r for r in plan if r[1] == source]
        assert sum(r[2] * r[5] for r in own) == pytest.approx(own[0][4], rel=0.01)
        assert max(r[5] for r in own) - min(r[5] for r in own if r[2]) <= 1
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r[0]: r[5] for r in plan if r[5]})


def test_large_groups_of_one_id_are_passed_over(spark):
    rows = [(g, "a b c d e", "big") for g in range(20) for _ in range(200)]
    rows += [(k, "a b c d e", "big") for k in range(1000, 3000)] + [(5000, "a b c d e", "small")] * 10
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 9), most_epochs=600)
    taken = sum(r.size * r.copies for r in plan.where("source = 'big'").collect())
    target = plan.where("source = 'big'").first().target
    assert 0.98 * target <= taken <= target


def test_rules_separate_held_out_texts(spark):
    rng = np.random.default_rng(2)
    good = [" ".join(rng.choice([f"word{k}" for k in range(300)], 80)) for _ in range(150)]
    bad = [" ".join(["BUY!!"] * 40 + list(rng.choice(["now", "***"], 40))) for _ in range(150)]
    rows = [(k, t, None, int(k % 2 == 0)) for k, t in enumerate(t for pair in zip(good, bad) for t in pair)]
    docs = spark.createDataFrame(rows, DOCS)
    table = rule_ensemble.text_statistics(docs).join(docs.select("doc_id", "size"), "doc_id")
    model = rule_ensemble.fit_rule_ensemble(table.where("doc_id < 200"), "size")
    scored = table.where("doc_id >= 200").select("size", model.score().alias("score")).collect()
    assert all((r.score > 0.5) == (r.size == 1) for r in scored)
    assert rule_ensemble.fit_rule_ensemble(table.where("size = 5"), "size").rules == ()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert host_rules.judge_by_host(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0

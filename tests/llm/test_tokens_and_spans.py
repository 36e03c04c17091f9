"""Token files, BPE, personal data, vectors, licences and URLs against plain re-computations."""

import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, jobs, licences, neighbours, personal_data, token_files, url_rules
from tessera.session import fresh_path

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Invented texts with special tokens, accents, control characters and very long words."""
    rng = np.random.default_rng(0)
    ranges = [(32, 127), (0xA0, 0x3000), (0x1F300, 0x1F700), (1, 40)]
    noise = ["".join(chr(rng.integers(*ranges[rng.integers(4)])) for _ in range(80)) for _ in range(200)]
    return [None, "", " \n ", "x<|endoftext|>y <|ENDOFTEXT|> Σας İ", "don't WE'LL stop. 12.5, a\x1cb\x85c",
            "ab" * 3000, "the " * 20_000, "Å Å ß ẞ ſ", *noise, "don't"]


def test_bpe_equals_the_library_and_decodes(spark, word_bpe):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], DOCS)
    library = Tokenizer.from_file(word_bpe)
    expected = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    encoded = bpe.encode_texts(docs, word_bpe)
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    assert {r.doc_id: r.decoded for r in bpe.decode_ids(encoded, word_bpe).collect()} == {
        k: library.decode(ids, skip_special_tokens=False) for k, ids in expected.items()}


def test_token_files_round_trip(spark, word_bpe):
    texts = odd_texts()
    docs = spark.createDataFrame([(len(texts) - k, t, "s") for k, t in enumerate(texts)] + [(None, "no id", "")], DOCS)
    library, start = Tokenizer.from_file(word_bpe), 0
    parts = token_files.write_token_files(docs, fresh_path(spark, "tokens"), word_bpe, end_id=1)
    got = sorted(token_files.read_token_files(parts).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *range(1, len(texts) + 1)]
    for row, text in zip(got, ["no id", *reversed(texts)]):
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_accented_words_need_no_whole_encoding(word_bpe):
    words = ["déjà,", "garçon", "straße.", "señorita"]
    memo, library = token_files.WordMemo(word_bpe), Tokenizer.from_file(word_bpe)
    memo._encode_text = None
    assert np.frombuffer(memo.encode(" ".join(words).encode()), memo.width).tolist() == library.encode(
        " ".join(words), add_special_tokens=False).ids


def test_lexicon_shares_endings_and_finds_only_its_words():
    words = {w.encode(): [k, k + 1] for k, w in enumerate(["walking", "talking", "walked", "talked", "é", "a"])}
    lexicon = bpe.Lexicon.compile(words)
    assert lexicon.look_up([*words, b"walk", b"", b"talkings"]) == [*words.values(), None, None, None]
    assert len(lexicon.first_edge) - 1 < sum(map(len, words))


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def checked(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    total = sum(int(c) if k % 2 == 0 else (2 * int(c) - 9 * (int(c) > 4)) for k, c in enumerate(reversed(digits)))
    return kind == "email" or 12 <= len(digits) <= 19 and total % 10 == 0


def test_strict_spans_match_plain_patterns(spark):
    """Addresses and numbers are made up for the test."""
    rng = np.random.default_rng(4)
    pieces = ["a@b.c", "@", ".", "x_y%z@mail.example.com", "_d@e.f", "+1 (555) 010-9999", "1.2.3.4", "300.1.1.1", "é🙂",
              "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "  ", "\n", "7", "12.5", "+", "(", "\x01", "-", "0001.2.3.4.5"]
    texts = ["".join(rng.choice(pieces, 14)) for _ in range(400)] + [None, ""]
    # Plain patterns would take hours on these.
    long = {"1" * 200_000: "", "1 " * 50_000: "", "a" * 200_000 + "@b" + ".c" * 20_000: "email:0:240002"}
    texts += long
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], DOCS)
    got = {r[0]: r[1] for r in personal_data.find_personal_data(docs, None).select(
        "doc_id", personal_data.span_text(F.col("strict"))).collect()}
    for k, text in enumerate(texts):
        if text in long:
            assert got[k] == long[text]
            continue
        spans = sorted((m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(STRICT.items())
                       for m in re.finditer(p, text or "") if checked(kind, m[0]))
        assert got[k] == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans), text


def test_redaction_covers_every_span(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.cd or +1 555 010 9999.", "s"), (2, None, "s")], DOCS)
    assert [r.text for r in personal_data.redact(docs, None).orderBy("doc_id").collect()] == [
        "é mail [EMAIL] or [PHONE].", None]


def test_time_grows_with_the_matches_of_one_text(spark):
    """Invented addresses and numbers, up to 50,000 of them in one text."""
    model = personal_data.SpanModel((), dict.fromkeys(personal_data.PROPOSED, 0.5))
    seconds = {}
    for n in (500, 5000, 50_000):
        text = "".join(f"é{k}@example.org, call {5550000000 + k} 😀 " for k in range(n // 2))
        docs = spark.createDataFrame([(1, text, "s")], DOCS)
        started = time.monotonic()
        clean = personal_data.redact(docs, model).first().text
        seconds[n] = time.monotonic() - started
        assert clean == "é[EMAIL], call [NUMBER] 😀 " * (n // 2)
    assert seconds[50_000] < 20 * max(seconds[5000], 1)


def test_spans_apart_from_others_match_a_pairwise_check(spark):
    rng = np.random.default_rng(5)
    draw = lambda n: sorted((int(a), 0, int(a + rng.integers(1, 9))) for a in rng.integers(0, 300, n))
    rows = [(draw(int(n)), draw(int(m))) for n, m in rng.integers(0, 40, (60, 2))]
    kind = f"array<{personal_data.SPAN}>"
    got = spark.createDataFrame(rows, f"spans {kind}, others {kind}").select(
        "*", personal_data.apart(F.col("spans"), F.col("others")).alias("kept")).collect()
    for row in got:
        assert row.kept == [s for s in row.spans if not any(o.start < s.end and s.start < o.end for o in row.others)]


def test_running_totals_over_many_blocks(spark):
    numbers = [[k * 7 % 11 for k in range(n)] for n in (1, 255, 256, 257, 5000)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n array<int>").select(
        "n", personal_data.running(F.col("n"), lambda a, b: a + b).alias("total"),
        personal_data.running(F.col("n"), F.greatest).alias("most")).collect()
    for row in rows:
        assert row.total == np.cumsum(row.n).tolist() and row.most == np.maximum.accumulate(row.n).tolist()


def test_redaction_keeps_columns_of_any_name(spark):
    rows = [(1, "to a@b.org", "x", 2, "y"), (None, None, "x", 2, "y"), (1, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, strict int, _text string")
    want = [(1, "to [EMAIL]", "x", 2, "y"), *rows[1:]]
    for model in (None, personal_data.SpanModel((), dict.fromkeys(personal_data.PROPOSED, 0.5))):
        out = personal_data.redact(docs, model)
        assert out.columns == docs.columns and sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, want))


def test_rare_kinds_are_redacted_whatever_the_sample_holds(spark):
    """Credentials and addresses are made up for the test."""
    usual = [f"password={k:04d}aZ9xQ7pLk2Vb" if k % 2 else f"see page_of_the_manual_{'abcdefgh'[k % 8]} there" for k in range(400)]
    rare = [(k, "write to jo (at) example (dot) com", "s") for k in range(1000, 1020)]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(usual)], DOCS)
    rare = spark.createDataFrame(rare, DOCS)
    # Neither the trees nor the thresholds have seen an address; then, nothing but addresses.
    for model in personal_data.fit_span_model(docs), personal_data.fit_span_model(rare):
        assert {r.text for r in personal_data.redact(rare, model).collect()} == {"write to [ADDRESS]"}
    # Few texts to learn from do not lessen what calibrates.
    few = personal_data.fit_span_model(docs.union(rare), max_documents=100)
    assert {r.text for r in personal_data.redact(rare, few).collect()} == {"write to [ADDRESS]"}


def test_proposals_learned_from_are_bounded(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("draw"))
    assert personal_data.learning_rows(rows, 20_000, 20_000).count() == 20_000
    assert 1800 < personal_data.learning_rows(rows, 20_000, 2000).count() < 2200


@pytest.mark.parametrize("scale", [0, 1])
def test_neighbours_reach_nine_tenths_of_the_truth(spark, scale):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 24))
    x = x / np.linalg.norm(x, axis=1)[:, None] * (1 + scale * rng.random((4000, 1)))
    x[7] = x[8] = x[9]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 100 == 0, k=10, least_candidates=200).collect()
    hits = 0
    for q in range(0, 4000, 100):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        score = x @ x[q]
        assert [r["rank"] for r in own] == list(range(1, 11)) and q not in [r.vec_id for r in own]
        assert all(r.score == pytest.approx(score[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-np.where(np.arange(4000) == q, -9, score))[:10].tolist()))
    assert hits >= 0.9 * 400 and {r.query_id for r in found} == set(range(0, 4000, 100))


def test_one_long_vector_does_not_hide_the_others(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[11] *= 1000
    found = neighbours.nearest_neighbours(
        spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>"),
        F.col("vec_id") % 100 == 0, k=10, least_candidates=200).collect()
    hits = sum(r.vec_id in np.argsort(-np.where(np.arange(4000) == r.query_id, -1e9, x @ x[r.query_id]))[:10] for r in found)
    assert len(found) == 400 and hits >= 0.9 * 400


def test_licences_are_own_or_inherited(spark):
    files = spark.createDataFrame([
        (1, "Released under the MIT License.", "p/LICENSE"), (2, "some code", "p/src/deep/a.c"),
        (3, "code\nLicensed under the Apache License, Version 2.0.\nmore", "p/src/b.c"), (4, "text", "q/c.c"),
        (5, "The driver lost her license in the rain, and walked.", "q/d.c"), (6, None, None)],
        "doc_id long, text string, path string")
    got = {r.doc_id: (r.licence, r.basis, r.licence_dir) for r in licences.scan_licences(files).collect()}
    assert got == {1: ("MIT", "own", None), 2: ("MIT", "inherited", "p"), 3: ("Apache-2.0", "own", None),
                   4: (None, None, None), 5: (None, None, None), 6: (None, None, None)}


def test_documents_inherit_from_a_licence_text_filed_beside_them(spark, tmp_path):
    """A licence text speaks for its source and language whatever its id; a long text that quotes one does not."""
    mit = dict(licences.licence_texts())["MIT"]
    docs = [(1, f"Copyright (c) 2020 Jo Doe (made up for the test)\n\n{mit}", "en", "a"), (2, "some text", "en", "a"),
            (3, "some text", "de", "a"), (4, mit + " and more words" * 200, "en", "b"), (5, "some text", "en", "b"),
            (6, "Licensed under CC BY 4.0", "en", "a"), (7, None, "en", "a")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.licence, r.basis, r.licence_dir) for r in jobs.document_licences(spark, str(tmp_path)).collect()}
    none = (None, None, None)
    assert got == {1: ("MIT", "own", None), 2: ("MIT", "inherited", "a/en"), 3: none, 4: ("MIT", "own", None), 5: none,
                   6: ("CC-BY-4.0", "own", None), 7: ("MIT", "inherited", "a/en")}


def test_licence_texts_headers_and_spdx_lines(spark):
    """Names of holders and programs are made up for the test."""
    texts = dict(licences.licence_texts())
    gnu = ("/* Frob\n * Frob is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General "
           "Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
           " * (at your option) any later version.\n */\nint main() { return 0; }")
    cases = [("// SPDX-License-Identifier: MIT\nint a;", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
             (gnu, "GPL-3.0"), ("We think that this tool and its manual are released under the MIT License and hope it helps", "MIT"),
             ("Copyright 2020 Jo Doe. All rights reserved.", "proprietary"), ("released under the new license", None),
             *((f"Copyright (c) 2020 Jo Doe. All rights reserved.\n\n{text}", name) for name, text in texts.items())]
    files = spark.createDataFrame([(k, t, f"p{k}/LICENSE") for k, (t, _) in enumerate(cases)], "doc_id long, text string, path string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(files).collect()}
    assert [got[k] for k in range(len(cases))] == [name for _, name in cases]


def test_url_rules_by_hand_and_mined(spark):
    """Hosts are made up for the test."""
    urls = [f"http://{h}.example.net/{p}/{k}?ref=x" for k in range(60) for h, p in (("pills", "buy"), ("news", "buy"), ("news", "a"))]
    labelled = spark.createDataFrame([(u, "pills" in u) for u in urls], "url string, unwanted boolean")
    pages = spark.createDataFrame([(1, "https://PILLS.example.net/buy/9"), (2, "https://news.example.net/buy/9"), (3, None),
                                   (4, "x://a.org?q"), (5, "x://a.org/b#c"), (6, "no scheme"), (1, "https://PILLS.example.net/buy/9")],
                                  "page_id long, url string")
    judged = url_rules.judge_urls(pages, [("org", "/", "block")], url_rules.mine_url_rules(labelled))
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judged.collect()) == [
        (1, "pills.example.net", "/buy/9", None, "block"), (1, "pills.example.net", "/buy/9", None, "block"),
        (2, "news.example.net", "/buy/9", None, "allow"), (3, "", "", None, "allow"), (4, "a.org", "", None, "allow"),
        (5, "a.org", "/b", "org/", "block"), (6, "", "", None, "allow")]


def test_a_small_unwanted_host_is_blocked_in_a_large_table(spark):
    """Hosts are made up for the test."""
    host = F.when(F.col("id") < 25, "pills").when(F.col("id") < 50, "mixed").otherwise("news")
    path = F.when((F.col("id") >= 25) & (F.col("id") < 46) | (F.col("id") % 9 == 0), "buy").otherwise("a")
    labelled = spark.range(30_000).select(F.concat(
        F.lit("http://"), host, F.lit(".example.net/"), path, F.lit("/"), "id").alias("url"),
        (F.col("id") < 46).alias("unwanted"))
    pages = spark.createDataFrame([(k, f"http://{h}.example.net/{p}/1") for k, (h, p) in enumerate(
        [("pills", "new"), ("mixed", "buy"), ("mixed", "a"), ("news", "buy")])], "page_id long, url string")
    judged = url_rules.judge_urls(pages, [], url_rules.mine_url_rules(labelled))
    assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["block", "block", "allow", "allow"]

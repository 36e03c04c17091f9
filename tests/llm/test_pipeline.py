"""The stages from raw documents to token ids, one by one and as a whole."""

import glob
import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import jobs, rule_ensemble
from tessera.session import fresh_path, remove_written, work_root


def test_texts_are_judged_row_by_row_whatever_the_columns(spark):
    """Invented rows with a shared and a missing id, and columns named like statistics."""
    model = rule_ensemble.RuleEnsemble(-5.0, ((10.0, (("n_words", True, 2.0),)),))
    rows = [(1, "four words are here", 7, "x"), (1, "bad", 8, None), (None, "three good words", None, "y"),
            (None, None, 9, "z"), (2, "", 1, ""), (3, "one two three " * 50_000, 0, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, `a.b` string")
    kept = rule_ensemble.keep_good_texts(docs, model, 0.3)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[5]}
    assert rule_ensemble.keep_good_texts(docs.limit(0), model, 0.3).count() == 0


def test_documents_become_token_ids_in_five_stages(spark, smallest):
    before = set(glob.glob(f"{work_root(spark)}/tessera/*"))
    out = corpus_pipeline.run(spark, smallest).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(smallest, "documents.parquet")).collect()}
    assert out and {r.doc_id for r in out} < set(docs)
    library = Tokenizer.from_file(jobs.word_bpe_file())
    plain = [r for r in out if list(r.ids) == library.encode(docs[r.doc_id].text or "", add_special_tokens=False).ids]
    assert len(plain) > len(out) / 2  # the others had something to redact
    left = {os.path.basename(p).rsplit("-", 1)[0] for p in set(glob.glob(f"{work_root(spark)}/tessera/*")) - before}
    assert "source-mix" in left and not left & {"quality-classifier", "near-duplicates", "personal-data"}


def test_only_own_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_written(spark, str(tmp_path))
    assert tmp_path.exists()
    own = fresh_path(spark, "own")
    spark.range(3).write.parquet(own)
    remove_written(spark, own)
    assert not os.path.exists(own)

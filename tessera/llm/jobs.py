"""The operators of this package applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or
query. Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, host_rules, lexical_search, licences, mixing, neighbours, personal_data,
                         phrase_index, rule_ensemble, simhash, token_files, url_rules)
from tessera.session import fresh_path, materialize
from tessera.sources.tables import read_table

#: Hand-written URL rules: host with its subdomains, path prefix, verdict.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Least score at which a text counts as good.
GOOD_TEXT = 0.3


def word_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and digests each document's ids."""
    parts = token_files.write_token_files(read_table(spark, data_dir, "documents"),
                                          fresh_path(spark, "token-files"), word_bpe_file(), end_id=1)
    return token_files.read_token_files(parts).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == personal_data.KINDS.index(kind)))
    return found.select("doc_id", *[count(k).cast("long").alias(f"n_{k}") for k in personal_data.STRICT],
                        F.sha2(personal_data.span_text(F.col("strict")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document, filed under its source and language."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan_licences(docs.select("doc_id", "text", F.concat_ws(
        "/", "source", "lang", "doc_id").alias("path")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document and digests both results."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), word_bpe_file())


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL; labels of bad or toxic pages teach the mined rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return url_rules.judge_urls(pages, URL_RULES, url_rules.mine_url_rules(pages.join(labels, "page_id")))


def held_out() -> F.Column:
    """A fixed fifth of the documents, by a checksum of their id, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str, statistics: DataFrame) -> rule_ensemble.RuleEnsemble:
    """The quality classifier, fitted on labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    return rule_ensemble.fit_rule_ensemble(statistics.join(labels, "doc_id"), "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it counts as good."""
    statistics = materialize(rule_ensemble.text_statistics(read_table(spark, data_dir, "documents")),
                             "text-statistics")
    score = quality_model(spark, data_dir, statistics).score()
    return (statistics.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_TEXT).cast("int")))


def documents_judged_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it and its source pass."""
    return host_rules.judge_by_host(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "host_rate")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, ten words in a row at least, and in which."""
    found = phrase_index.find_contamination(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark"), window=10)
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def best_documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"),
                                 read_table(spark, data_dir, "benchmark"), k=10)

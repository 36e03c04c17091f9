"""From raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` and works on all
documents its predecessor kept. Between stages the documents are written to the
shared folder, so a failure repeats one stage only; once a stage is written, the
documents it read are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, jobs, mixing, personal_data, rule_ensemble, simhash
from tessera.session import fresh_path, materialize, remove_written
from tessera.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    statistics = materialize(rule_ensemble.text_statistics(docs), "text-statistics")
    return rule_ensemble.keep_good_texts(docs, jobs.quality_model(spark, data_dir, statistics), jobs.GOOD_TEXT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    return personal_data.redact(docs, personal_data.fit_span_model(docs)).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples or repeats documents until every source has its target share."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, jobs.word_bpe_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs, path = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        read, path = path, fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if read:
            remove_written(spark, read)
    return STAGES[-1][1](spark, docs, data_dir)

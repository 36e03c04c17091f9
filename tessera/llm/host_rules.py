"""Quality rules judged per host: a site that mostly publishes junk loses its other pages too.

Rules are counted per document, failures are added up per host, and each
host's failure rate is pulled towards the overall rate by a beta prior fitted
to all hosts, so that a host with three documents is not condemned by two.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import measure_texts
from tessera.session import materialize

COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def rule_counts(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """What the rules look at, for every whole text; all 0 where it is null or blank.

    ``n_words`` runs of anything but ASCII white space, ``word_chars`` characters in
    them, ``n_symbols`` of ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` of them equal to an earlier one, and ``n_repeat_words`` words
    inside a run of three words that occurs twice or more.
    """
    return measure_texts(docs, lambda: lambda texts: map(_count, texts), COUNTS,
                         list(dict.fromkeys([id_col, host_col])), text_col)


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines), len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(twice)] |= twice
    return int(covered.sum())


def judge_by_host(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  max_symbols_per_100_words: int = 10, max_dup_line_percent: int = 30,
                  max_host_rate: float = 0.5, id_col: str = "doc_id", host_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """The counts of every document, its own verdict, its host's, and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or too many repeated ones.
    ``rule_failed``: that, or too many symbols or repeated lines. ``host_rate`` is the
    host's shrunken rate of ``rule_failed``. A document is kept if it passes
    itself and its host's rate is at most ``max_host_rate``. Rows without a host
    are judged together as one host.
    """
    counts = rule_counts(docs, id_col, host_col, text_col)
    base = ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    judged = materialize(counts.withColumn("base_failed", base).withColumn(
        "rule_failed", base
        | (100 * F.col("n_symbols") > max_symbols_per_100_words * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines"))), "rule-counts")
    hosts = failure_rates(judged, host_col, "rule_failed").select(
        F.col(host_col).alias("_host"), "host_rate")
    return (judged.join(hosts, judged[host_col].eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("kept", ~F.col("rule_failed") & (F.col("host_rate") <= max_host_rate)))


def failure_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """(``host_col``, ``n_documents``, ``n_failed``, ``host_rate``), one row per host.

    The prior's mean is the overall rate; its weight, in documents, follows
    from how much hosts differ beyond chance, between 1 and a million.
    """
    hosts = judged.groupBy(host_col).agg(F.count("*").alias("n_documents"),
                                         F.count_if(failed_col).alias("n_failed"))
    n, failed, k, squares = hosts.agg(
        F.sum("n_documents"), F.sum("n_failed"), F.count("*"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_documents"))).first()
    mean = (failed or 0) / (n or 1)
    chance = mean * (1 - mean)
    spread = ((squares or 0) - (n or 0) * mean * mean - ((k or 1) - 1) * chance) / (n or 1)
    weight = min(max(chance / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * weight)
                            / (F.col("n_documents") + weight))

"""Text quality from a sparse ensemble of rules over simple statistics.

A small random forest proposes rules: every path from a root to a node is a
conjunction of thresholds on statistics. A logistic regression with an
absolute-value penalty keeps the few that help and weighs them. What is left
is compiled into one Spark column expression, so scoring needs no model.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import measure_texts
from tessera.session import materialize

STATISTICS = ("n_words", "word_bytes", "distinct_words", "symbols", "capitals", "digits",
              "marks", "separators", "repeated_lines", "neighbour_repeats")

#: One condition: a statistic, whether it must exceed the threshold, the threshold.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of conditions; ``score`` is the chance of label 1."""
    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...] = ()

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(holds(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...]) -> Column:
    """Whether a row of statistics meets every condition."""
    out = F.lit(True)
    for name, above, limit in conditions:
        out = out & (F.col(name) > limit if above else F.col(name) <= limit)
    return out


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``STATISTICS`` of every whole text, as doubles.

    Apart from ``n_words`` they are shares: per word, per byte or per line. A
    null or blank text has 0 everywhere.
    """
    return measure_texts(docs, lambda: lambda texts: map(_statistics, texts),
                         ", ".join(f"{s} double" for s in STATISTICS), [id_col], text_col)


def keep_good_texts(docs: DataFrame, model: RuleEnsemble, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more.

    Each row is judged by its own text, where it lies: ids may be null or
    repeated, and other columns may have any names.
    """
    # Names of our own, as those of ``docs`` could be statistics.
    own = {c: f"_column_{k}" for k, c in enumerate(docs.columns)}
    measured = measure_texts(docs.toDF(*own.values()), lambda: lambda texts: map(_statistics, texts),
                             ", ".join(f"{s} double" for s in STATISTICS), list(own.values()), own[text_col])
    return measured.where(model.score() >= least).select(*[F.col(name).alias(c) for c, name in own.items()])


def _statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    share = lambda letters: (len(text) - len(text.translate(None, letters))) / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (float(n), size / n, len(set(words)) / n, share(b"#*$%&<>"),
            share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share(b"0123456789"), share(b"!?"), share(b"|"),
            1 - len(set(lines)) / len(lines), sum(map(bytes.__eq__, words, words[1:])) / n)


def fit_rule_ensemble(labelled: DataFrame, label: str, max_rows: int = 20_000, trees: int = 30,
                      depth: int = 3, penalty: float = 0.001, id_col: str = "doc_id"
                      ) -> RuleEnsemble:
    """Fits on rows of statistics with a 0/1 ``label``; rows without one are ignored.

    At most about ``max_rows`` rows are used, chosen by a hash of their id, so
    the model does not depend on the order of rows. Without labels the score
    is 0.5; with a single class it is that class's smoothed share.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    counts = {int(r[0]): r[1] for r in labelled.groupBy(label).count().collect()}
    n, good = sum(counts.values()), counts.get(1, 0)
    if good in (0, n):
        return RuleEnsemble(math.log((good + 1) / (n - good + 1)))
    share = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 20)) / (1 << 20)
    sample = materialize(
        labelled.where(share < max_rows / n).repartition(1).sortWithinPartitions(id_col)
        .select(*STATISTICS, F.col(label).cast("double").alias("label")), "labelled-sample")
    seen = sample.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        return RuleEnsemble(math.log((good + 1) / (n - good + 1)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted({path for tree in forest.trees for path in tree_paths(tree.toDebugString)})
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        sample.select("label", array_to_vector(F.array(
            *[holds(r).cast("double") for r in rules])).alias("features")).cache())
    return RuleEnsemble(float(lasso.intercept), tuple(
        (float(w), r) for w, r in zip(lasso.coefficients, rules) if w))


def tree_paths(description: str) -> list[tuple[Condition, ...]]:
    """The conditions from the root to every node of a tree, from its printed form."""
    paths, path = [], []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, limit = found.groups()
            path = [(k, c) for k, c in path if k < len(indent)]
            path.append((len(indent), (STATISTICS[int(feature)], sign == ">", float(limit))))
            paths.append(tuple(sorted(c for _, c in path)))
    return paths

"""URL filtering by hand-written rules and by association rules mined from labels.

Hand-written rules name a host, with all its subdomains, and a path prefix; the
longest that fits decides. Other URLs are cut into tokens, and FP-growth finds
the token combinations that almost always go with unwanted pages. A combination
is looked up by its rarest token, so a URL meets few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UNWANTED = "unwanted"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL: host labels, path segments with digits blurred, query keys."""
    named = lambda name, values: F.transform(
        F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(name + ":"), v))
    return F.array_distinct(F.concat(
        named("host", F.split(url_host(url), r"\.")),
        named("path", F.split(F.regexp_replace(url_path(url), "[0-9]+", "#"), "/")),
        named("query", F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), 1))))


def longest_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """(``rule``, ``verdict``) of the longest of a hand-written list of (host, path, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_url_rules(labelled: DataFrame, min_rows: int = 20, min_confidence: float = 0.9,
                   url_col: str = "url", label_col: str = "unwanted") -> DataFrame:
    """(``key``, ``tokens``, ``confidence``): token combinations that mark unwanted URLs.

    ``label_col`` is boolean; rows with a null label or URL are ignored. A
    combination must hold in ``min_rows`` unwanted URLs, however many are labelled,
    and at least ``min_confidence`` of the URLs with it must be unwanted. ``key``
    is its rarest token.

    Tokens in fewer unwanted URLs are in no such combination. One that only
    unwanted URLs have is a rule by itself, which no longer one can better. Both
    are left out of the search for combinations, which changes no verdict.
    """
    spark = labelled.sparkSession
    rows = materialize(labelled.where(F.col(label_col).isNotNull() & F.col(url_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), url_tokens(F.col(url_col)).alias("tokens"),
        F.col(label_col).alias(_UNWANTED)), "url-tokens")
    tokens = materialize(
        rows.select(_UNWANTED, F.explode("tokens").alias("token")).groupBy("token")
        .agg(F.count("*").alias("freq"), F.count_if(_UNWANTED).alias("bad"))
        .where(F.col("bad") >= min_rows), "url-token-counts")
    certain = tokens.where("bad = freq").select(
        F.col("token").alias("key"), F.array("token").alias("tokens"), F.lit(1.0).alias("confidence"))
    items = materialize(
        rows.select("row", _UNWANTED, F.explode("tokens").alias("token"))
        .join(tokens.where("bad < freq"), "token").groupBy("row", _UNWANTED)
        .agg(F.collect_list("token").alias("tokens"))
        .select(F.when(F.col(_UNWANTED), F.array_append("tokens", F.lit(_UNWANTED)))
                .otherwise(F.col("tokens")).alias("items")), "url-items")
    n = items.count()
    if not n:
        return materialize(certain, "url-rules")
    # Half a row less, as the share is multiplied by the rows again and rounded up.
    model = FPGrowth(itemsCol="items", minSupport=(min_rows - 0.5) / n, minConfidence=min_confidence).fit(items)
    mined = (model.associationRules.where(F.col("consequent") == F.array(F.lit(_UNWANTED)))
             .select(F.col("antecedent").alias("tokens"), "confidence"))
    return materialize(
        mined.withColumn("token", F.explode("tokens")).join(tokens, "token")
        .groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
        .select("key", "tokens", "confidence").union(certain), "url-rules")


def unwanted_urls(urls: DataFrame, mined: DataFrame, url_col: str = "url") -> DataFrame:
    """(``url_col``, ``confidence``): the distinct URLs that some mined rule marks, with its best."""
    tokens = (urls.select(url_col).where(F.col(url_col).isNotNull()).distinct()
              .withColumn("_own", url_tokens(F.col(url_col))).withColumn("key", F.explode("_own")))
    return (tokens.join(mined, "key")
            .where(F.forall("tokens", lambda t: F.array_contains("_own", t)))
            .groupBy(url_col).agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], mined: DataFrame,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``confidence``), one row per page.

    ``rule`` is the hand-written rule that decided, else null; then the verdict
    is ``block`` if a mined rule marks the URL, with its ``confidence``, else ``allow``.
    """
    url = F.col(url_col)
    judged = (pages.select(F.col(id_col), url).withColumn("host", url_host(url))
              .withColumn("path", url_path(url))
              .withColumn("_found", longest_rule(rules, F.col("host"), F.col("path"))))
    marked = unwanted_urls(judged.where(F.col("_found").isNull()), mined, url_col)
    return judged.join(marked, url_col, "left").select(
        id_col, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
        .alias("verdict"), F.when(F.col("_found").isNull(), F.col("confidence")).alias("confidence"))

"""Finds benchmark passages in training texts with a distributed positional inverted index.

The index has one posting (term, document, position) for every training word
that the searched phrases use. A phrase is looked up from its rarest terms: each
of their posting lists, moved back by the term's place in the phrase, holds the
starts that the term allows, and only starts in all of these lists are left.
Those few are compared with the text itself.

With ``slop`` a phrase is also found where its words stand close to their places
instead of exactly on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.url_rules import LOWER, UPPER
from tessera.session import materialize

#: What stands between words, which are runs of a-z, 0-9 and anything outside ASCII. Cutting
#: texts here takes a sixth of the time of matching the words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"


def text_words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(``phrase``, ``words``, ``items``): every different run of ``size`` words, with the ids of its items.

    An item of fewer words is one phrase, an item without words none. Null ids are left out of ``items``.
    """
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0))),
                       lambda k: F.slice("words", k + 1, size))
    return materialize(
        items.select(F.col(id_col).alias("item"), text_words(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0).select("item", F.explode(runs).alias("words"))
        .groupBy("words").agg(F.collect_set("item").alias("items"))
        .withColumn("phrase", F.monotonically_increasing_id()), "phrases")


def build_index(docs: DataFrame, phrases: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``term``, ``document``, ``position``): postings of all words that occur in ``phrases``.

    ``document`` is a checksum of id and text, so rows without or with repeated ids are told apart.
    """
    # Written, so that the joins know their sizes before any text is read.
    terms = materialize(phrases.select(F.explode("words").alias("term")).distinct(), "phrase-terms")
    words = docs.select(_document(id_col, text_col), F.posexplode(text_words(F.col(text_col))).alias("position", "term"))
    return materialize(words.join(terms, "term").select("term", "document", "position"), "postings")


def _document(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col).alias("document")


def candidate_starts(index: DataFrame, phrases: DataFrame, slop: int = 0, lists: int = 2) -> DataFrame:
    """(``document``, ``phrase``, ``start``): where the ``lists`` rarest terms of a phrase all allow it to start.

    The start is counted from the rarest term; the others may stand up to ``slop`` words off.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    rarest = Window.partitionBy("phrase").orderBy("postings", "term", "place")
    chosen = materialize(
        phrases.select("phrase", F.posexplode("words").alias("place", "term"))
        .join(counts, "term", "left").fillna(0, ["postings"])
        .withColumn("list", F.row_number().over(rarest) - 1).where(F.col("list") < lists)
        .withColumn("all", F.max("list").over(Window.partitionBy("phrase")))
        .select("term", "phrase", "place", "list", "all"), "rarest-terms")
    allowed = index.join(chosen, "term").withColumn("start", F.col("position") - F.col("place"))
    if slop:
        off = F.when(F.col("list") > 0, F.sequence(F.lit(-slop), F.lit(slop))).otherwise(F.array(F.lit(0)))
        allowed = allowed.withColumn("off", F.explode(off)).withColumn("start", F.col("start") + F.col("off"))
    return (allowed.where(F.col("start") >= -slop).groupBy("document", "phrase", "start", "all")
            .agg(F.bit_or(F.expr("shiftleft(1, list)")).alias("found"))
            .where("found = shiftleft(2, all) - 1").select("document", "phrase", "start"))


def find_phrases(docs: DataFrame, phrases: DataFrame, slop: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, ``n_words``, ``matches``), one row per row of ``docs``.

    ``phrases`` is a table as ``windows`` returns it. ``matches`` is an array of
    (``start``, ``size``, ``items``) in order of start, counted in words from 0:
    every place where all words of a phrase stand within ``slop`` words of where
    the phrase, laid from its rarest word, has them. Null and blank texts match nothing.
    """
    found = candidate_starts(build_index(docs, phrases, id_col, text_col), phrases, slop)
    by_document = (found.join(phrases, "phrase").groupBy("document")
                   .agg(F.collect_list(F.struct("start", "words", "items")).alias("places")))
    stands = lambda place, word, k: F.array_contains(F.slice(
        "words", F.greatest(place["start"] + k - slop, F.lit(0)) + 1,
        F.least(place["start"] + k + slop, F.lit(2 * slop)) + 1), word)
    first = lambda place: F.greatest(place["start"], F.lit(0))
    matches = F.transform(
        F.filter("places", lambda p: F.forall(F.transform(p["words"], lambda w, k: stands(p, w, k)), lambda x: x)),
        lambda p: F.struct(first(p).alias("start"),
                           (F.least(p["start"] + F.size(p["words"]), F.size("words")) - first(p)).alias("size"),
                           p["items"].alias("items")))
    return (docs.select(F.col(id_col).alias("_id"), _document(id_col, text_col), F.col(text_col).alias("_text"))
            .join(by_document, "document", "left").withColumn("words", text_words(F.col("_text")))
            .select(F.col("_id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                    F.array_sort(F.coalesce(matches, F.array())).alias("matches")))


def words_hit(matches: Column) -> Column:
    """How many words stand inside at least one match."""
    def add(state: Column, match: Column) -> Column:
        end = match["start"] + match["size"]
        fresh = F.greatest(end - F.greatest(match["start"], state["upto"]), F.lit(0))
        return F.struct((state["hit"] + fresh).alias("hit"), F.greatest(state["upto"], end).alias("upto"))

    return F.aggregate(matches, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")), add, lambda s: s["hit"])


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``id_col``, ``n_words``, ``n_hit``, ``items``): what each document shares with test items.

    A document shares an item if ``window`` words in a row of the item stand in
    it, or the whole of a shorter item. ``n_hit`` counts its words inside such
    passages and ``items`` lists the ids of these items, each once.
    """
    found = find_phrases(docs, windows(items, window, item_col, item_text_col), slop, id_col, text_col)
    return found.select(id_col, "n_words", words_hit(F.col("matches")).cast("long").alias("n_hit"),
                        F.array_distinct(F.flatten("matches.items")).alias("items"))

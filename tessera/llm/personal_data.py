"""Finds and redacts personal data with strict formats and boosted trees.

Strict formats (e-mail, IP, card and phone numbers that pass their checks) are
always spans. High-recall generators propose more, overlapping as they come:
long codes, loosely written numbers and disguised addresses. Boosted trees score
each proposal by its form and by what stands before it, and a threshold per
kind, calibrated on a held-out quarter of all texts, selects the spans that are added.

The trees learn from the corpus itself: proposals that sit behind a word such as
``password=`` or confirm themselves (a known prefix, a valid check digit, an
international prefix) teach how such data look where nothing gives them away.

All steps are Spark functions; a text's spans never leave its row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Leftmost matches of each strict format. Possessive and anchored to where a
#: run starts, so that time is linear in the text and no stack grows.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a format to be looked for at all.
NEEDS = {"email": "@", "phone": "+"}

PROPOSED = {
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
    "number": r"(?<![0-9A-Za-z.+-])[(0-9][0-9 ().-]{7,}[0-9](?![0-9A-Za-z])",
    "address": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[(\[] ?at ?[)\]] ?[a-z0-9-]++ ?(?:[(\[] ?dot ?[)\]]|\.) ?[a-z]{2,}+",
}
FEATURES = ("secret", "number", "size", "digits", "capitals", "small", "signs", "variety", "hex",
            "assigned", "quoted", "announced")
SPAN = "struct<start:int,kind:int,end:int>"
#: Least score of a kind that no held-out text shows. A disguised address is one by its form alone.
UNSEEN = {"secret": 0.5, "number": 0.5, "address": 0.0}


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as (weight, nested tree) and the least score per kind of proposal.

    Without trees, what stands around a proposal or confirms it is its score: 1 or 0.
    """
    trees: tuple[tuple[float, object], ...]
    least: dict[str, float]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it, also per array element."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For each number of an array of ints, it and all before it combined, from 0 on.

    Growing an array copies it, so blocks are run through first and then their
    last values; time stays in proportion to the array.
    """
    def plain(numbers: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
        def step(state: Column, number: Column) -> Column:
            last = combine(state["last"], number)
            return F.struct(last.alias("last"), F.concat(state["all"], F.array(last)).alias("all"))
        return F.aggregate(numbers, start, step, lambda state: state["all"])

    def joined(blocks: Column) -> Column:
        return with_value(plain(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda before: F.flatten(
            F.transform(blocks, lambda b, k: F.when(k == 0, b).otherwise(
                F.transform(b, lambda number: combine(before[k - 1], number))))))

    def cut(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(block))
        return F.when(F.size(numbers) <= block, plain(numbers)).otherwise(with_value(
            F.transform(starts, lambda start: plain(F.slice(numbers, start, block))), joined))

    return with_value(values, cut)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as an array of (start, end, text, before); offsets in characters.

    ``before`` is up to 24 characters in front. The text is cut at the matches
    in one pass, and positions are the lengths of the pieces added up.
    """
    safe = F.when(F.contains(text, F.lit("\x01")), F.translate(text, "\x01", "\x02")).otherwise(text)
    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")

    def located(pieces: Column) -> Column:
        """Every second piece is a match."""
        return with_value(running(F.transform(pieces, F.char_length), lambda a, b: a + b), lambda ends: F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), lambda k: F.struct(
                ends[k - 1].alias("start"), ends[k].alias("end"), pieces[k].alias("text"),
                F.right(pieces[k - 1], F.lit(24)).alias("before"))))

    return with_value(F.regexp_replace(safe, pattern, "\x01$0\x01"), lambda marked: F.when(
        F.contains(marked, F.lit("\x01")), with_value(F.split(marked, "\x01"), located)).otherwise(none))


def passes(kind: str, match: Column) -> Column:
    """Whether a strict match also passes the check of its kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)


def luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    backwards = F.split(F.reverse(digits), "(?<=.)(?=.)")
    worth = F.transform(backwards, lambda d, k: d.cast("int") * (1 + k % 2))
    total = F.aggregate(worth, F.lit(0), lambda a, v: a + v - F.when(v > 9, 9).otherwise(0))
    return total % 10 == 0


def strict_spans(text: Column) -> Column:
    """The spans of all strict formats, by start, then kind, as (start, kind number, end)."""
    found = []
    for number, (kind, pattern) in enumerate(STRICT.items()):
        spans = F.transform(F.filter(matches(text, pattern), lambda m: passes(kind, m["text"])),
                            lambda m: _span(m["start"], number, m["end"]))
        if kind in NEEDS:
            spans = F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(_no_spans())
        found.append(spans)
    return F.sort_array(F.concat(*found))


def proposals(text: Column) -> Column:
    """Candidate spans of all generators with their features and a taught label, as an array."""
    return F.concat(*[F.transform(matches(text, pattern), lambda m: _described(kind, m))
                      for kind, pattern in PROPOSED.items()])


def _described(kind: str, match: Column) -> Column:
    text, before = match["text"], match["before"]
    size = F.length(text)
    share = lambda letters: 1 - F.length(F.regexp_replace(text, f"[{letters}]", "")) / size
    credential = before.rlike(r"(?i)(password|passwd|pwd|secret|token|api.?key)[\"']?\s*[=:]\s*[\"']?$")
    taught = {"secret": credential | text.rlike("^(AKIA|ASIA|ghp_|xox[bp]-)"),
              "number": before.rlike(r"(?i)(call|phone|tel|fax|mobile|card)\W{0,3}$")
              | passes("card", text), "address": F.lit(True)}[kind]
    values = {
        "secret": F.lit(float(kind == "secret")), "number": F.lit(float(kind == "number")),
        "size": size.cast("double"), "digits": share("0-9"), "capitals": share("A-Z"),
        "small": share("a-z"), "signs": share("^0-9A-Za-z"),
        "variety": F.size(F.array_distinct(F.split(text, ""))) / size,
        "hex": text.rlike("^[0-9a-f]+$").cast("double"), "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"), "announced": before.rlike(r"[A-Za-z]:? $").cast("double")}
    return F.struct(match["start"].alias("start"), F.lit(list(PROPOSED).index(kind)).alias("kind"),
                    match["end"].alias("end"), taught.cast("double").alias("label"),
                    *[values[f].alias(f) for f in FEATURES])


def fit_span_model(docs: DataFrame, max_documents: int = 20_000, precision: float = 0.95,
                   rounds: int = 10, depth: int = 3, id_col: str = "doc_id", text_col: str = "text",
                   max_proposals: int = 500_000) -> SpanModel:
    """Learns from the proposals of at most about ``max_documents`` texts, chosen by a hash of their id.

    Of these, at most about ``max_proposals`` are learned from, chosen by a hash of
    id and position, as one task holds them all.

    A quarter of all texts is never learned from and calibrates: for each kind the
    threshold is the least score above which ``precision`` of the proposals are
    right, and ``UNSEEN`` where that quarter has none. Where the texts teach only
    one class there are no trees, and proposals that confirm themselves are added.
    """
    n = docs.count()
    draw = lambda salt: F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(1 << 20)) / (1 << 20)
    held = draw("hold") < 0.25
    proposed = lambda some: some.select(id_col, F.explode(proposals(F.col(text_col))).alias("p")).select(
        F.xxhash64(id_col, "p.start", "p.kind").alias("draw"), "p.*")
    rows = materialize(proposed(docs.where(~held & (draw("learn") < max_documents / max(n, 1)))), "span-proposals")
    seen = dict(rows.groupBy("label").count().collect())
    if len(seen) < 2:
        return SpanModel((), dict.fromkeys(PROPOSED, 0.5))
    learn = learning_rows(rows, sum(seen.values()), max_proposals).repartition(1).sortWithinPartitions(
        "start", "end", *FEATURES)
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7).fit(learn.select(
        "label", array_to_vector(F.array(*FEATURES)).alias("features")).cache())
    trees = tuple((float(w), parse_tree(t.toDebugString)) for w, t in zip(model.treeWeights, model.trees))
    bins = proposed(docs.where(held)).groupBy("kind", F.floor(chance(trees, F.col) * 50).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("label").alias("right")).collect()
    return SpanModel(trees, thresholds(bins, precision))


def learning_rows(rows: DataFrame, n: int, most: int) -> DataFrame:
    """About ``most`` of ``n`` proposals, by their ``draw``; all of them if they are no more."""
    return rows if n <= most else rows.where(F.pmod("draw", F.lit(1 << 20)) < most / n * (1 << 20))


def thresholds(bins: list[tuple[int, int, int, float]], precision: float) -> dict[str, float]:
    """The least score per kind from rows of (kind number, score in fiftieths, proposals, right ones).

    A kind that is precise over all its proposals has no lower limit; one that is
    precise above no score is left out.
    """
    least = {}
    for number, kind in enumerate(PROPOSED):
        own = sorted((r for r in bins if r[0] == number), key=lambda r: -r[1])
        if not own:
            least[kind] = UNSEEN[kind]
        n, right = 0, 0.0
        for _, b, count, good in own:
            n, right = n + count, right + good
            if right >= precision * n:
                least[kind] = 0.0 if b == own[-1][1] else b / 50
    return least


def parse_tree(description: str) -> object:
    """A tree from its printed form: a leaf value, or (feature, threshold, if at most, if above)."""
    lines = iter(description.splitlines()[1:])

    def node() -> object:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        next(lines)
        return FEATURES[int(feature)], float(limit), below, node()

    return node()


def chance(trees: tuple, feature) -> Column:
    """The boosted trees' probability as one column expression over ``feature(name)``."""
    def value(tree: object) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        name, limit, below, above = tree
        return F.when(feature(name) <= limit, value(below)).otherwise(value(above))

    margin = F.lit(0.0)
    for weight, tree in trees:
        margin = margin + weight * value(tree)
    return 1 / (1 + F.exp(-2 * margin))


def find_personal_data(docs: DataFrame, model: SpanModel | None, id_col: str = "doc_id",
                       text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(``id_col``, *``keep``, ``strict``, ``spans``) for every whole text; null texts have none.

    Both are arrays of (start, kind, end) in order, with offsets in characters,
    the end exclusive, and ``kind`` an index into ``KINDS``. ``spans`` holds the
    strict ones and those the trees add where no strict one overlaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(id_col, *keep, text.alias("_text")).withColumn("strict", strict_spans(F.col("_text")))
    if model is None or not model.least:
        return found.select(id_col, *keep, "strict", F.col("strict").alias("spans"))
    kinds = list(PROPOSED)
    least = F.lit(None).cast("double")
    def selected(p: Column) -> Column:
        limit = least
        for kind, score in model.least.items():
            limit = F.when(p["kind"] == kinds.index(kind), score).otherwise(limit)
        return (chance(model.trees, lambda name: p[name]) if model.trees else p["label"]) >= limit

    added = F.transform(F.filter(apart(proposals(F.col("_text")), F.col("strict")), selected),
                        lambda p: _span(p["start"], len(STRICT) + p["kind"], p["end"]))
    return found.withColumn("spans", F.sort_array(F.concat("strict", added))).drop("_text")


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``, which are in order of their start.

    As many of the others must start before a span's end as end by its start.
    Both are counted by halving, so thousands of spans on either side do no harm.
    """
    def below(ordered: Column, limit: Column, steps: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(
            F.get(ordered, n + step - 1) < limit, step).otherwise(0))

    def kept(known: Column) -> Column:
        halves = F.transform(F.sequence(F.floor(F.log2(F.size(known["starts"]))).cast("int"), F.lit(0), F.lit(-1)),
                             lambda power: F.pow(F.lit(2), power).cast("int"))
        return with_value(halves, lambda steps: F.filter(spans, lambda s: below(
            known["starts"], s["end"], steps) == below(known["ends"], s["start"] + 1, steps)))

    return F.when(F.size(others) == 0, spans).otherwise(with_value(F.struct(
        F.transform(others, lambda o: o["start"]).alias("starts"),
        F.array_sort(F.transform(others, lambda o: o["end"])).alias("ends")), kept))


KINDS = (*STRICT, *PROPOSED)


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: SpanModel | None, id_col: str = "doc_id", text_col: str = "text"
           ) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets; null texts stay null.

    Each row is treated for itself, so ids may be null or repeated, and other columns may have any names.
    """
    # Names of our own, as those of ``docs`` could be the ones that the search adds.
    own = {c: f"_column_{k}" for k, c in enumerate(docs.columns)}
    found = find_personal_data(docs.toDF(*own.values()), model, own[id_col], own[text_col],
                               tuple(c for c in own.values() if c != own[id_col]))
    text = F.col(own[text_col])
    return found.withColumn(own[text_col], F.when(F.size("spans") > 0, covered(text, F.col("spans")))
                            .otherwise(text)).select(*[F.col(name).alias(c) for c, name in own.items()])


def covered(text: Column, spans: Column) -> Column:
    """The text with each of the ``spans``, one at least and in order, replaced by its kind in brackets.

    Of overlapping spans the first one's kind stands for all.
    """
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def pieces(row: Column) -> Column:
        # Four bytes a character, so that a piece is cut out without counting from the start.
        between = lambda start, end: F.decode(F.substring(row["wide"], 4 * start + 1, 4 * (end - start)), "UTF-32")
        done = lambda k: F.when(k == 0, 0).otherwise(F.get(row["done"], k - 1))
        replaced = F.transform(row["spans"], lambda span, k: F.when(span["start"] >= done(k), F.concat(
            between(done(k), span["start"]), F.element_at(marks, span["kind"] + 1))).otherwise(""))
        rest = between(F.element_at(row["done"], -1), F.octet_length(row["wide"]))
        return F.concat(F.array_join(replaced, ""), rest)

    return with_value(F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans"), running(
        F.transform(spans, lambda s: s["end"]), F.greatest).alias("done")), pieces)


def _span(start: Column, kind, end: Column) -> Column:
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    return F.struct(start.alias("start"), kind.cast("int").alias("kind"), end.alias("end"))


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")

"""BPE encoding and decoding with a word lexicon compiled into a transducer.

Frequent words of the corpus are compiled into a minimal acyclic automaton:
words share their beginnings and their endings, and the number of words passed
on the way is a word's rank, which points to its ready-made ids. The automaton
is a few flat arrays in one file that tasks memory-map. Words outside it are
merged one pair at a time, exactly as the vocabulary's merge list says.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.texts import measure_texts
from tessera.llm.token_files import _filesystem
from tessera.session import fresh_path, materialize

#: Pieces of a lower-case ASCII word: contractions, letters, single digits, the rest.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
ARRAYS = ("first_edge", "final", "letter", "target", "skipped", "word_start", "word_ids")


class Lexicon:
    """Words with their ids as a minimal acyclic automaton of flat arrays.

    ``first_edge[s]`` to ``first_edge[s + 1]`` are the edges of state s, sorted by
    ``letter``; an edge leads to ``target`` and has ``skipped`` words before it.
    The root is the last state.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)
        # States and letters in one sorted key, so that all words step at once.
        self.edge_key = (np.repeat(np.arange(len(self.first_edge) - 1), np.diff(self.first_edge))
                         * 256 + self.letter)

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> Lexicon:
        """Builds the automaton from words and their ids, sharing equal endings as it goes."""
        words = sorted(entries)
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        count: list[int] = []

        def close(final: bool, edges: list[tuple[int, int]]) -> int:
            key = (final, *edges)
            if key not in known:
                known[key] = len(states)
                states.append(key)
                count.append(final + sum(count[t] for _, t in edges))
            return known[key]

        path: list[list] = [[False, []]]  # open states along the latest word
        last = b""
        for word in words:
            shared = len(os.path.commonprefix([word, last]))
            for k in range(len(last), shared, -1):
                path[k - 1][1].append((last[k - 1], close(*path.pop())))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        for k in range(len(last), 0, -1):
            path[k - 1][1].append((last[k - 1], close(*path.pop())))
        root = (path[0][0], *path[0][1])
        states.append(root)

        skipped = []
        for final, *edges in states:
            before = int(final)
            for _, t in edges:
                skipped.append(before)
                before += count[t]
        ids = [entries[w] for w in words]
        edges = [e for s in states for e in s[1:]]
        return Lexicon({
            "first_edge": np.cumsum([0, *(len(s) - 1 for s in states)]).astype(np.int64),
            "final": np.array([s[0] for s in states], np.int64),
            "letter": np.array([e[0] for e in edges], np.int64),
            "target": np.array([e[1] for e in edges], np.int64),
            "skipped": np.array(skipped, np.int64),
            "word_start": np.cumsum([0, *map(len, ids)]).astype(np.int64),
            "word_ids": np.array([i for x in ids for i in x], np.int64)})

    def save(self, path: str) -> None:
        """One flat file: the arrays' lengths, then the arrays, all 64-bit."""
        arrays = [getattr(self, name) for name in ARRAYS]
        where, root = _filesystem(path)
        where.create_dir(os.path.dirname(root), recursive=True)
        with where.open_output_stream(root) as out:
            for part in ([len(a) for a in arrays], *arrays):
                out.write(np.asarray(part, "<i8").tobytes())

    @staticmethod
    def open(path: str) -> Lexicon:
        """Memory-maps a saved lexicon."""
        flat = np.memmap(path, "<i8", "r")
        ends = np.cumsum([len(ARRAYS), *flat[:len(ARRAYS)]])
        return Lexicon({n: flat[a:b] for n, a, b in zip(ARRAYS, ends, ends[1:])})

    def look_up(self, words: list[bytes]) -> list[list[int] | None]:
        """The ids of each word, or None where the lexicon lacks it; all words step together."""
        if not words or not len(self.edge_key):
            return [None] * len(words)
        length = np.array([len(w) for w in words])
        offset = np.cumsum(length) - length
        letters = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        rank = np.zeros(len(words), np.int64)
        state = np.full(len(words), len(self.first_edge) - 2)
        going, step = np.flatnonzero(length > 0), 0
        while len(going):
            key = state[going] * 256 + letters[offset[going] + step]
            edge = np.minimum(np.searchsorted(self.edge_key, key), len(self.edge_key) - 1)
            found = self.edge_key[edge] == key
            state[going[~found]] = -1
            going, edge = going[found], edge[found]
            rank[going] += self.skipped[edge]
            state[going] = self.target[edge]
            step += 1
            going = going[length[going] > step]
        hit = (state >= 0) & (self.final[state] == 1)
        return [self.word_ids[self.word_start[r]:self.word_start[r + 1]].tolist() if h else None
                for r, h in zip(rank.tolist(), hit.tolist())]


class Merger:
    """Encodes single words by a vocabulary's merge list, and decodes ids.

    Reads a tokenizers JSON file whose model is BPE over byte letters with a
    word-end mark. Normalising and splitting of words with letters beyond
    ASCII is left to the file's own rules in the tokenizers library.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")"
                                        if self.special else "(?!)")
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: Pairs as one number each, sorted; the rank and the merged id of each.
        self.base = max(self.vocab.values()) + 2
        keys = np.array([self.vocab[a] * self.base + self.vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_key, self.pair_rank = keys[order], order
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        #: Ids of single letters, inside a piece and at its end; letters are below U+0400.
        self.inner, self.last = (np.array([self.vocab.get(chr(c) + mark, self.base - 1)
                                           for c in range(1024)]) for mark in ("", self.end))
        rules = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, a run of bytes without ASCII white space; all merge together."""
        texts = [w.decode("utf-8", "replace") for w in words]
        special = {k: self.split_special.split(t) for k, t in enumerate(texts)
                   if "<" in t and self.split_special.search(t)}
        for k in special:
            texts[k] = ""
        pieces, ends = self._split(texts)
        ids = self._merge(pieces)
        out = [ids[a] if b - a == 1 else [i for piece in ids[a:b] for i in piece]
               for a, b in zip([0, *ends], ends)]
        if special:  # what stands between special tokens is encoded like words of its own
            between = iter(self.encode([p.encode() for parts in special.values() for p in parts[::2]]))
            for k, parts in special.items():
                out[k] = [i for n, part in enumerate(parts)
                          for i in ([self.special[part]] if n % 2 else next(between))]
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, joined by a space."""
        return " ".join(self.tokens[i] for i in ids if i in self.tokens)

    def _split(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """The pieces of all words, and where each word's pieces end."""
        plain = [t.isascii() and t.isprintable() for t in texts]
        others = iter(self._split_by_rules([t for t, p in zip(texts, plain) if not p]))
        pieces: list[str] = []
        ends = []
        for text, is_plain in zip(texts, plain):
            pieces += ASCII_PIECES.findall(text.lower()) if is_plain else next(others)
            ends.append(len(pieces))
        return pieces, ends

    def _split_by_rules(self, texts: list[str]) -> list[list[str]]:
        """Splits words by the file's own rules, all in one line unless a word turns out to hold a space."""
        line = self.normalizer.normalize_str(" ".join(texts))
        words = line.split(" ")
        if len(words) != len(texts) or "" in words:
            return [[p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(t))]
                    for t in texts]
        out: list[list[str]] = [[] for _ in texts]
        k, end = 0, len(words[0])
        for piece, (start, _) in self.splitter.pre_tokenize_str(line):
            while start > end:
                k += 1
                end += 1 + len(words[k])
            out[k].append(piece)
        return out

    def _merge(self, pieces: list[str], widest: int = 64) -> list[list[int]]:
        """The ids of each piece; pieces of similar length are merged side by side."""
        length = np.array([len(p) for p in pieces], np.int64)
        out: list = [[]] * len(pieces)
        low = 0
        for high in (8, 16, 32, widest):
            rows = np.flatnonzero((length > low) & (length <= high))
            low = high
            if len(rows):
                letters = np.zeros((len(rows), high), np.int64)
                inside = np.arange(high) < length[rows, None]
                letters[inside] = np.frombuffer("".join([pieces[k] for k in rows]).encode("utf-32-le"),
                                                "<u4")
                ids = np.where(inside, self.inner[letters], self.base - 1)
                ends = (np.arange(len(rows)), length[rows] - 1)
                ids[ends] = self.last[letters[ends]]
                ids = self._merge_rows(ids)
                left = (ids != self.base - 1).sum(axis=1)  # blanks gather at the end
                for k, row, n in zip(rows.tolist(), ids.tolist(), left.tolist()):
                    out[k] = row[:n]
        for k in np.flatnonzero(length > widest).tolist():
            out[k] = self._merge_long(pieces[k])
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], NONE)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """In every row, merges the pair of lowest rank, leftmost first, until none is left."""
        n, width = ids.shape
        ranks = np.full((n, width), NONE)
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        going = np.arange(n)
        while True:
            k = ranks[going].argmin(axis=1)
            best = ranks[going, k]
            more = best != NONE
            going, k, best = going[more], k[more], best[more]
            if not len(going):
                return ids
            take = np.arange(width) + (np.arange(width) > k[:, None])
            for table, blank in ((ids, self.base - 1), (ranks, NONE)):
                moved = np.take_along_axis(table[going], np.minimum(take, width - 1), axis=1)
                moved[:, -1] = blank
                table[going] = moved
            ids[going, k] = self.merged[best]
            following = ids[going, np.minimum(k + 1, width - 1)]
            ranks[going, k] = np.where(k + 1 < width, self._ranks(ids[going, k], following), NONE)
            inner = k > 0
            at, k = going[inner], k[inner]
            ranks[at, k - 1] = self._ranks(ids[at, k - 1], ids[at, k])

    def _merge_long(self, piece: str) -> list[int]:
        """The same merges from a heap, for pieces of any length."""
        letters = np.frombuffer(piece.encode("utf-32-le"), "<u4")
        ids = [*self.inner[letters[:-1]].tolist(), int(self.last[letters[-1]])]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, k, ids[k], ids[k + 1]) for k, r in enumerate(ranks) if r != NONE]
        heapify(heap)
        while heap:
            rank, k, a, b = heappop(heap)
            right = after[k]
            if ids[k] != a or right >= n or ids[right] != b:
                continue
            ids[k], ids[right], after[k] = int(self.merged[rank]), -1, after[right]
            if after[k] < n:
                before[after[k]] = k
            for left, at in ((before[k], k), (k, after[k])):
                if left >= 0 and at < n:
                    rank = int(self._ranks(np.array(ids[left]), np.array(ids[at])))
                    if rank != NONE:
                        heappush(heap, (rank, left, ids[left], ids[at]))
        return [i for i in ids if i >= 0]


#: Ranks after every merge: the pair is never merged.
NONE = 1 << 60


class Codec:
    """Encodes batches of texts: lexicon first, exact merging for the rest, each word once.

    ``view`` turns a word's ids into what the caller needs of them.
    """

    def __init__(self, tokenizer_json: str, lexicon: Lexicon, view=lambda ids: ids,
                 limit: int = 300_000):
        self.merger, self.lexicon, self.view, self.limit = Merger(tokenizer_json), lexicon, view, limit
        self.memo: dict[bytes, object] = {}

    def encode(self, texts: Iterable[bytes], at_once: int = 2_000_000) -> Iterator[list]:
        """For each text, ``view`` of the ids of each of its words in order.

        New words are looked up for about ``at_once`` bytes of text at a time.
        """
        group, size = [], 0
        for text in texts:
            group.append(text if b"<" in text else text.lower())  # special tokens keep their case
            size += len(text)
            if size >= at_once:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[bytes]) -> Iterator[list]:
        if len(self.memo) > self.limit:
            self.memo.clear()
        words = set()
        for text in texts:
            words.update(text.split())
        new = list(words - self.memo.keys())
        found = self.lexicon.look_up(new)
        rest = [w for w, ids in zip(new, found) if ids is None]
        self.memo.update((w, self.view(ids)) for w, ids in zip(new, found) if ids is not None)
        for k in range(0, len(rest), 20_000):
            part = rest[k:k + 20_000]
            self.memo.update(zip(part, map(self.view, self.merger.encode(part))))
        for text in texts:
            yield [self.memo[w] for w in text.split()]


def frequent_words(docs: DataFrame, least_share: float = 5e-6, text_col: str = "text") -> DataFrame:
    """(``word`` binary, ``n``): words that make up at least ``least_share`` of all words.

    Every word of every text is counted, first within each task. There can be
    at most ``1 / least_share`` such words, whatever the corpus.
    """
    counts = (docs.select(F.col(text_col).cast("binary"))
              .mapInArrow(_count_words, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    counts = materialize(counts, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= least_share * total)


def _count_words(batches: Iterator[pa.RecordBatch], limit: int = 500_000
                 ) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush():
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            names=["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update((text or b"").split())
            if len(counts) > limit:
                yield flush()
                counts.clear()
    if counts:
        yield flush()


def build_lexicon(docs: DataFrame, tokenizer_json: str, least_share: float = 5e-6,
                  text_col: str = "text") -> str:
    """Compiles the corpus's frequent words, ships the file to all executors, returns its name."""
    merger = Merger(tokenizer_json)
    words = [bytes(r.word) for r in frequent_words(docs, least_share, text_col).select("word").collect()]
    spark = docs.sparkSession
    path = fresh_path(spark, "lexicon") + ".bin"
    Lexicon.compile(dict(zip(words, merger.encode(words)))).save(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, least_share: float = 5e-6,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``ids`` array<int>): the token ids of every whole text, no special ones added.

    A special token's own text within a document becomes that token, as in the
    tokenizers library. Null and blank texts give an empty array.
    """
    spec, name = _prepare(docs, tokenizer_file, least_share, text_col)

    def make():
        codec = Codec(spec, Lexicon.open(SparkFiles.get(name)), lambda ids: np.array(ids, np.int32).tobytes())
        return lambda texts: ((np.frombuffer(b"".join(words), np.int32),) for words in codec.encode(texts))

    return measure_texts(docs, make, "ids array<int>", [id_col], text_col)


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """(``id_col``, ``decoded``): the tokens of each id array joined by spaces; null if it is null."""
    tokens = Merger(_read(tokenizer_file)).tokens
    table = [tokens.get(i) for i in range(max(tokens) + 1)]

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([
                None if ids is None else " ".join(t for i in ids if (t := table[i]) is not None)
                for ids in batch.column(1).to_pylist()], pa.string())], names=[id_col, "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, decoded string")


def round_trip(docs: DataFrame, tokenizer_file: str, least_share: float = 5e-6,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``n_tokens``, ``ids_text``, ``decoded`` digests): encodes and decodes in one pass.

    ``ids_sha256`` digests the decimal ids joined by a space, ``decoded_sha256`` the
    decoded text; equal digests across runs or libraries prove equal output
    without storing it. Each word is encoded and decoded once per task.
    """
    from hashlib import sha256

    spec, name = _prepare(docs, tokenizer_file, least_share, text_col)

    def make():
        def view(ids):
            return len(ids), b" ".join([numbers[i] for i in ids]), b" ".join([tokens[i] for i in ids])

        codec = Codec(spec, Lexicon.open(SparkFiles.get(name)), view)
        tokens = {i: t.encode() for i, t in codec.merger.tokens.items()}
        numbers = {i: b"%d" % i for i in tokens}

        def digest(words):
            n, ids, decoded = zip(*words) if words else ((), (), ())
            return sum(n), sha256(b" ".join(ids)).hexdigest(), sha256(b" ".join(decoded)).hexdigest()

        return lambda texts: (digest([w for w in words if w[0]]) for words in codec.encode(texts))

    return measure_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                         [id_col], text_col)


def _prepare(docs: DataFrame, tokenizer_file: str, least_share: float, text_col: str):
    spec = _read(tokenizer_file)
    return spec, build_lexicon(docs, spec, least_share, text_col)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()

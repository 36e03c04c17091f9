"""Token ids of a corpus as flat binary files, ready to be memory-mapped for training.

A folder holds, per written part, three flat little-endian files:

- ``<part>.tokens``: the ids of all its documents, unsigned, 16 bits wide if the
  vocabulary allows, else 32;
- ``<part>.starts``: where each document starts in it, and its end, as 64-bit integers;
- ``<part>.documents``: the documents' ids as 64-bit integers (a null id is the
  smallest 64-bit integer).

Parts hold ascending ranges of document ids. The table of parts adds each
part's first position in the whole corpus, a prefix sum over the parts before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PART_FIELDS = "part int, path string, bits int, n_documents long, n_tokens long"
NO_ID = np.iinfo(np.int64).min
#: The character that byte-level tokenizers write for each byte.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: b for b in _SHOWN} | {b: 256 + n for n, b in enumerate(sorted({*range(256)}.difference(_SHOWN)))}


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text, writes the files, and returns the table of parts.

    ``folder`` is a path or URI that all executors can write to. Special tokens
    are not added, but ``end_id`` closes every document if given. A null text
    is empty; rows that share an id are all written. Each attempt at a part
    writes files of its own name and only the successful attempt's are listed,
    so lost executors leave no gaps and no doubled documents.

    The result has one row per part: ``part``, ``path`` (without ending),
    ``bits``, ``n_documents``, ``n_tokens`` and ``base``, the number of ids before it.
    """
    spark = docs.sparkSession
    where, root = _filesystem(folder)
    where.create_dir(root, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
               .repartitionByRange(id_col).sortWithinPartitions(id_col))
    parts = sorted(tuple(r) for r in ordered.mapInArrow(
        partial(_write_part, folder=folder, tokenizer_file=tokenizer_file, end_id=end_id),
        PART_FIELDS).collect())
    bases = [0, *accumulate(p[-1] for p in parts)]
    return spark.createDataFrame([(*p, b) for p, b in zip(parts, bases)],
                                 PART_FIELDS + ", base long")


def read_token_files(parts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its ids
    as little-endian 32-bit unsigned integers.
    """
    return parts.repartition(max(1, parts.count())).mapInArrow(
        _read_parts, f"`{id_col}` long, start long, n_tokens long, tokens binary")


class WordMemo:
    """Encodes texts with a tokenizer of the tokenizers library, word by word.

    For tokenizers that drop white space and never look across it, a text's
    ids are those of its words in order, so each different word is encoded
    once. Upper-case A-Z is folded first where the tokenizer itself does so.
    Any text that holds the start of a special token goes to the library whole.
    """

    def __init__(self, tokenizer_file: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(tokenizer_file, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._encode_text(b"Ab \n c, a.") == b"".join(
            map(self._encode_text, (b"ab", b"c", b",", b"a", b".")))
        self.marks = {mark: self._encode_text(mark) for mark in (b",", b".")} | {b"": b""}
        accented = "".join(c for c in map(chr, range(0xDF, 0x250)) if _is_plain(c)).encode()
        self.by_byte = self._encode_letters(accented) == self._encode_text(accented)
        self.memo: dict[bytes, bytes] = {}
        self.limit = limit

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text``, packed in the memo's ``width``."""
        if not self.by_word or any(s in text for s in self.special):
            return self._encode_text(text)
        words, memo = text.lower().split(), self.memo
        try:
            return b"".join([memo[w] for w in words])
        except KeyError:
            if len(memo) > self.limit:
                memo.clear()
            for word in words:
                if word not in memo:
                    memo[word] = self._encode_word(word)
            return b"".join([memo[w] for w in words])

    def _encode_word(self, word: bytes) -> bytes:
        mark = word[-1:] if word[-1:] in self.marks else b""
        letters = word[:-1] if mark else word
        # Such letters leave nothing to normalise or split.
        if letters.isalpha() or self.by_byte and _is_plain(letters.decode("utf-8", "replace")):
            return self._encode_letters(letters) + self.marks[mark]
        return self._encode_text(word)

    def _encode_letters(self, word: bytes) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))],
                        self.width).tobytes()

    def _encode_text(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, self.width).tobytes()


@lru_cache(maxsize=1)
def _memo(tokenizer_file: str, changed: int) -> WordMemo:
    """The words that this process has met, kept for its next tasks until the file changes."""
    return WordMemo(tokenizer_file)


def _is_plain(word: str) -> bool:
    """Whether a word is of lower-case Latin letters only, accented ones included."""
    return word.isalpha() and word.islower() and word == word.lower() and max(word) < "\u0250"


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str,
                end_id: int | None) -> Iterator[pa.RecordBatch]:
    memo, starts, documents = None, [0], []
    for batch in batches:
        if not batch.num_rows:
            continue
        if memo is None:
            memo = _memo(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
            end = b"" if end_id is None else np.array([end_id], memo.width).tobytes()
            number, name = TaskContext.get().partitionId(), uuid.uuid4().hex
            path = f"{folder.rstrip('/')}/{number:06d}-{name}"
            where, root = _filesystem(path)
            tokens = where.open_output_stream(root + ".tokens")
        documents.append(batch.column(0).fill_null(NO_ID).to_numpy())
        for text in batch.column(1).to_pylist():
            data = memo.encode(text or b"") + end
            tokens.write(data)
            starts.append(starts[-1] + len(data) // np.dtype(memo.width).itemsize)
    if memo is None:
        return
    tokens.close()
    for ending, values in ((".starts", starts), (".documents", np.concatenate(documents))):
        with where.open_output_stream(root + ending) as out:
            out.write(np.asarray(values, "<i8").tobytes())
    row = {"part": number, "path": path, "bits": 8 * np.dtype(memo.width).itemsize,
           "n_documents": len(starts) - 1, "n_tokens": starts[-1]}
    yield pa.RecordBatch.from_pylist([row], pa.schema([
        ("part", pa.int32()), ("path", pa.string()), ("bits", pa.int32()),
        ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))


def _read_parts(batches: Iterator[pa.RecordBatch], at_once: int = 1 << 20
                ) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        tokens = _mapped(part["path"] + ".tokens", f"<u{part['bits'] // 8}")
        starts = _mapped(part["path"] + ".starts", "<i8")
        documents = _mapped(part["path"] + ".documents", "<i8")
        first = 0
        while first < len(documents):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + at_once)) - 1)
            last = min(last, len(documents), first + 10_000)
            cut = starts[first:last + 1]
            ids = documents[first:last]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64(), mask=ids == NO_ID),
                pa.array(part["base"] + cut[:-1]), pa.array(np.diff(cut)),
                pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(cut, cut[1:])],
                         pa.binary())], names=["id", "start", "n_tokens", "tokens"])
            first = last


def _mapped(path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted folder, else read from the store."""
    where, root = _filesystem(path)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(root, kind, "r") if os.path.getsize(root) else np.empty(0, kind)
    with where.open_input_file(root) as file:
        return np.frombuffer(file.read(), kind)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:")
                                  else os.path.abspath(path))

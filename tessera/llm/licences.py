"""Which licence a file is under: its own notice, or that of the nearest directory above.

Passages of a text are compared with whole licence texts, the usual file headers
and short notices by the cosine of their TF-IDF vectors, each with passages of
its own length. SPDX lines are taken at their word. Files that are licence texts, by name or by content, speak
for their directory, and files without a notice inherit from the nearest directory that has one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import measure_texts
from tessera.session import materialize

#: Usual wording of licence notices in file headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Distributed under the BSD 3-Clause License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "proprietary": "All rights reserved",
}

_GNU = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) "
        "any later version")
#: Usual headers of several lines, and titles of licences, by SPDX identifier.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", _GNU.format("General Public", "2")), ("GPL-3.0", _GNU.format("General Public", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public", "2.1")), ("LGPL-3.0", _GNU.format("Lesser General Public", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2"),
    ("GPL-3.0", "under the terms of the GNU General Public License version 3"),
    ("MIT", "Licensed under the MIT License"), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
]
#: Words of which a short notice must hold all that its model holds: they name the licence.
NAMES = frozenset(b"""apache mit bsd 3-clause gnu lesser mozilla cc cc0 by by-sa by-nc attribution attribution-sharealike
    attribution-noncommercial 1.0 2 2.0 2.1 3 4.0 all rights reserved""".split())

WORD = re.compile(rb"[^\W_]+(?:[.-][^\W_]+)*")
SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)")
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([._-].*)?$"


def scan_licences(files: DataFrame, notices: dict[str, str] = NOTICES, least_cosine: float = 0.75,
                  id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``licence``, ``cosine``, ``basis``, ``licence_dir``), one row per file.

    ``basis`` is ``own`` for a notice in the file's own text, ``inherited`` for the
    nearest directory above (``licence_dir``) with a licence file, else null. A licence
    file has the name of one, or its text is for the most part a whole licence text. An
    SPDX line decides, then the best match of whole licence texts, of headers and
    of ``notices``, ties by identifier; ``proprietary`` yields to any licence.
    Words weigh by how few of all texts hold them. Null texts have no notice, null paths no directory;
    rows that share an id are each judged.
    """
    models = [(name, words_of(text.encode())) for name, text in [*notices.items(), *HEADERS, *licence_texts()]]
    weights, rare = word_weights(files, text_col)
    own = materialize(measure_texts(
        files, lambda: NoticeMatcher(models, weights, rare, least_cosine), "licence string, cosine double, _is_text boolean",
        list(dict.fromkeys([id_col, path_col])), text_col), "licence-notices")
    path = F.col(path_col)
    own = own.withColumn("_dir", F.regexp_replace(path, "/?[^/]*$", ""))
    named = F.regexp_extract(path, "[^/]*$", 0).rlike(LICENCE_FILE)
    spoken = (own.where((named | (F.col("_is_text") & path.isNotNull())) & F.col("licence").isNotNull())
              .groupBy("_dir").agg(F.max_by("licence", F.struct("cosine", "licence")).alias("dir_licence"))
              .withColumnRenamed("_dir", "licence_dir"))
    # Ancestors are looked up once per directory, not once per file.
    parts = F.split("_dir", "/")
    above = (own.select("_dir").where(F.col("_dir").isNotNull()).distinct()
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
             .withColumn("licence_dir", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
             .join(spoken, "licence_dir").groupBy("_dir")
             .agg(F.max_by(F.struct("licence_dir", "dir_licence"), "depth").alias("above")))
    # Written, so that the join knows its size: a short list goes to the files, not the files to it.
    above = materialize(above, "licence-directories")
    has_own = F.col("licence").isNotNull()
    return own.join(above, "_dir", "left").select(
        id_col, F.coalesce("licence", "above.dir_licence").alias("licence"), "cosine",
        F.when(has_own, "own").when(F.col("above").isNotNull(), "inherited").alias("basis"),
        F.when(~has_own, F.col("above.licence_dir")).alias("licence_dir"))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words; version numbers and hyphenated names stay whole."""
    return WORD.findall(text.lower())


def licence_texts() -> list[tuple[str, str]]:
    """Whole licence texts by SPDX identifier."""
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8"))
                  for f in package_files("tessera.llm").joinpath("licence_texts").iterdir())


def word_weights(files: DataFrame, text_col: str = "text", at_once: int = 200_000) -> tuple[dict[bytes, float], float]:
    """Inverse document frequency of words over all texts, and that of all rarer words.

    Words in less than a thousandth of the texts weigh alike, so the table stays
    small however many texts there are.
    """
    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update({b"", *words_of(text or b"")})
                if len(held) > at_once:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    def counted(held):
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                          names=["word", "n"])

    n = files.count()
    counts = (files.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= n / 1000).collect())
    weight = lambda held: math.log((1 + n) / (1 + held)) + 1
    return {bytes(r.word): weight(r.n) for r in counts}, weight(n // 1000)


class NoticeMatcher:
    """Finds the licence text, header or notice nearest to any passage of a text."""

    #: From so many words on, a model is found by its wording alone and by passages some words apart.
    LONG = 20

    def __init__(self, models: list[tuple[str, list[bytes]]], weights: dict[bytes, float], rare: float, least: float):
        self.weights, self.rare, self.least = weights, rare, least
        self.by_length = defaultdict(list)
        for name, words in models:
            vector = self.vector(words)
            names = NAMES.intersection(words) if len(words) < self.LONG else frozenset()
            self.by_length[len(words)].append((name, vector, math.hypot(*vector.values()), names))
        #: A passage needs one of the words that make a notice; the rest are everyday words.
        self.telling = re.compile(rb"licen[cs]e|rights|domain|redistribut|permission|creative", re.IGNORECASE)

    def __call__(self, texts: list[bytes]):
        return map(self.best, texts)

    def vector(self, words: list[bytes]) -> dict[bytes, float]:
        return {w: (1 + math.log(n)) * self.weights.get(w, self.rare) for w, n in Counter(words).items()}

    def best(self, text: bytes) -> tuple[str | None, float | None, bool]:
        """The licence, its cosine, and whether at least half of the text is a whole licence text."""
        if not self.telling.search(text):
            return None, None, False
        if stated := SPDX.search(text):
            return re.sub(r"(-only|-or-later|\+)(?![\w.-])", "", stated[1].decode().rstrip("-")), 1.0, False
        words = words_of(text)
        telling = [k for k, word in enumerate(words) if self.telling.search(word)]
        found = []
        for length, models in self.by_length.items():
            # Whole texts outrank headers, and these the notices they contain.
            rank = (length >= self.LONG) + (length >= 5 * self.LONG)
            for start in self.starts(len(words), telling, length):
                passage = words[start:start + length]
                near = [m for m in models if m[3].issubset(passage)]
                if near:
                    vector = self.vector(passage)
                    norm = math.hypot(*vector.values())
                    for name, model, size, _ in near:
                        cosine = sum(x * model.get(w, 0.0) for w, x in vector.items()) / (norm * size)
                        if cosine >= self.least:
                            found.append((name == "proprietary", -rank, -cosine, name, length))
        if not found:
            return None, None, False
        _, rank, cosine, name, length = min(found)
        return name, min(1.0, -cosine), rank == -2 and len(words) <= 2 * length

    def starts(self, n: int, telling: list[int], length: int) -> list[int]:
        """Where passages of ``length`` words with a telling word begin."""
        last = max(0, n - length)
        if length < self.LONG:
            return sorted({k for t in telling for k in range(max(0, t - length + 1), min(t, last) + 1)})
        step = length // 10
        return [k for k in (*range(0, last, step), last)
                if (t := bisect_left(telling, k)) < len(telling) and telling[t] < k + length]

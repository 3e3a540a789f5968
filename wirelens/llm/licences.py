"""Find licence notices in texts and say how much of each template they cover.

Templates are cut into runs of words and hashed. Winnowing keeps the least hash of
every few neighbours as the template's fingerprints, in an inverted index. Texts are
winnowed by the same rule, so a copied passage of a certain length always shares a
fingerprint. Each hit proposes a template and the place where it would begin; a
banded alignment of the words there measures what really matches. The words that tell
licences and their versions apart must all match. Full licence texts are long, so
they are measured by chaining the runs of words that they share with a text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wirelens.llm.word_hashes import shingle_hashes, word_hashes
from wirelens.sources.tables import read_table

RUN = 3  # words per hash
WINDOW = 2  # neighbouring hashes of which the least is kept
BAND = 8  # words that may be inserted or left out within a match
LEAST_COVERAGE = 0.7

# How licences are named in notices. "#" stands before a version, which may follow "version", "v" or nothing.
NAMES = {
    "MIT": ["the MIT License"], "ISC": ["the ISC License"], "Zlib": ["the zlib License"],
    "0BSD": ["the Zero-Clause BSD License"], "Unlicense": ["the Unlicense"], "WTFPL": ["the WTFPL"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "BSL-1.0": ["the Boost Software License, #1.0"], "Artistic-2.0": ["the Artistic License, #2.0"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal License"],
} | {f"{short}-{v}": [f"the {name}, #{v}"] for short, name, versions in [
    ("Apache", "Apache License", "1.1 2.0"), ("MPL", "Mozilla Public License", "1.0 1.1 2.0"),
    ("EPL", "Eclipse Public License", "1.0 2.0"), ("CDDL", "Common Development and Distribution License", "1.0 1.1"),
    ("EUPL", "European Union Public Licence", "1.1 1.2"), ("OFL", "SIL Open Font License", "1.0 1.1"),
    ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3"),
] for v in versions.split()} | {f"{short}-{v}": [f"the {name}, #{n}" for n in dict.fromkeys((v, v.removesuffix(".0")))] + [
    f"the GNU {short} #{v.removesuffix('.0')}", f"the {short}v{v.removesuffix('.0')}"] for short, name, versions in [
    ("GPL", "GNU General Public License", "1.0 2.0 3.0"), ("AGPL", "GNU Affero General Public License", "3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1 3.0"), ("LGPL", "GNU Library General Public License", "2.0"),
] for v in versions.split()} | {f"CC-{kind}-{v}": [f"CC {kind} {v}", f"a Creative Commons {name} {v} International License",
                                                  f"the Creative Commons {name} {v} License"] for kind, name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
] for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}
OPENINGS = ["Licensed under", "Released under", "This work is licensed under", "Distributed under the terms of"]
# Passages that name no version, or quote only the beginning of a licence.
PASSAGES = {
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                "sublicense, and/or sell copies of the Software",
    "GPL text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
}
GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of ",
         " as published by the Free Software Foundation, either ")
# Words of a name that may be missing; the others tell licences apart.
OPTIONAL = set("a the license licence general public version v international universal software and".split())
# Words that make another licence of a name when they stand inside it.
TELLING = "affero lesser library nc sa nd noncommercial sharealike noderivatives noderivs"


@dataclass(frozen=True)
class Template:
    """A notice and the part of it, if any, that names the licence."""

    licence: str
    text: str
    name: str = ""


def notices() -> list[Template]:
    """The wordings under which works are commonly released."""
    found = [Template(licence, text) for licence, text in PASSAGES.items()]
    for licence, names in NAMES.items():
        versions = [n.replace("#", v) for n in names for v in (("version ", "v", "") if "#" in n else ("",))]
        found += [Template(licence, f"{opening} {n}", n) for n in versions for opening in OPENINGS]
        found.append(Template(licence, f"SPDX-License-Identifier: {licence}", licence))
        if "GPL" in licence:
            name, version = names[0].replace("#", "version ").split(", ")
            found += [Template(licence, GRANT[0] + name + GRANT[1] + v, f"{name} {v}")
                      for v in dict.fromkeys((version, version.removesuffix(".0")))]
    return found


def full_texts() -> dict[str, str]:
    """Whole licences by name."""
    return {f"{p.stem} text": p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}


_WORD = re.compile(rb"[A-Za-z0-9\x80-\xff]+")


def _normal(text: str) -> np.ndarray:
    """Hashes of the words of letters and digits."""
    return word_hashes(b" ".join(_WORD.findall(text.encode("utf-8", "surrogatepass"))))


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the least hash in each window of ``WINDOW`` neighbours."""
    if len(hashes) <= WINDOW:
        return np.array([int(hashes.argmin())] if len(hashes) else [], np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


class TemplateIndex:
    """The templates' words and an inverted index of their fingerprints."""

    def __init__(self, templates: list[Template], texts: dict[str, str]):
        self.names = [t.licence for t in templates]
        self.words = [_normal(t.text).tolist() for t in templates]
        optional = set(_normal(" ".join(OPTIONAL)).tolist())
        self.telling = set(_normal(TELLING).tolist())
        self.needed = []  # places in the template of the words that must match
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, t in enumerate(templates):
            name = set(_normal(t.name).tolist()) - optional
            self.needed.append({i for i, w in enumerate(self.words[k]) if w in name})
            hashes = shingle_hashes(_normal(t.text), RUN)
            for i in winnow(hashes).tolist():
                self.places[int(hashes[i])].append((k, i))
        self.prints = np.array(sorted(self.places), np.uint64)
        self.texts = []
        for name, text in texts.items():
            words = _normal(text)
            runs, first, times = np.unique(shingle_hashes(words, RUN), return_index=True, return_counts=True)
            self.texts.append((name, words, runs[times == 1], first[times == 1]))
        self.runs = np.unique(np.concatenate([t[2] for t in self.texts] or [np.array([], np.uint64)]))

    def scan(self, text: str) -> list[tuple[str, float, int, int, int]]:
        """Matches as (licence, coverage, matched words, start, end), by start; offsets in characters.

        Where several templates name the same passage, the best one counts: the
        one with most matched words after subtracting the missing and the inserted ones.
        """
        words = _normal(text)
        hashes = shingle_hashes(words, RUN)
        found = self._notices(words, hashes) + self._texts(words, hashes)
        if not found:
            return []
        found.sort(key=lambda m: (m[2] - 3 * m[1] + m[4] - m[3], m[4] - m[3], m[3], m[0]))
        best: list[tuple] = []
        for m in found:
            if not any(m[5] <= b[6] and b[5] <= m[6] for b in best):
                best.append(m)
        raw = text.encode("utf-8", "surrogatepass")
        spans = [m.span() for m in _WORD.finditer(raw)]
        chars = lambda n: len(raw[:n].decode("utf-8", "surrogatepass"))
        return sorted(((name, n / size, n, chars(spans[a][0]), chars(spans[b][1])) for name, n, size, a, b, *_ in best),
                      key=lambda m: (m[3], m[0]))

    def _notices(self, words: np.ndarray, hashes: np.ndarray) -> list[tuple]:
        """Matches as (licence, matched words, template's words, first and last word, first and last of the name)."""
        at = winnow(hashes)
        at = at[_among(hashes[at], self.prints)]
        if not len(at):
            return []
        listed, found = words.tolist(), []
        for k, start in {(k, int(i) - j) for i in at for k, j in self.places[int(hashes[i])]}:
            template, needed = self.words[k], self.needed[k]
            near = set(listed[max(0, start - BAND):start + len(template) + BAND])
            if not all(template[i] in near for i in needed) or sum(
                    w in near for w in template) < LEAST_COVERAGE * len(template):
                continue  # no alignment can match enough
            pairs = align(template, listed, start)
            if len(pairs) < LEAST_COVERAGE * len(template) or not needed <= pairs.keys():
                continue
            at_words = list(pairs.values())
            core = [pairs[i] for i in needed] or at_words
            if self.telling.isdisjoint(listed[p] for p in set(range(at_words[0], at_words[-1])) - set(at_words)):
                found.append((self.names[k], len(pairs), len(template), at_words[0], at_words[-1], min(core), max(core)))
        return found

    def _texts(self, words: np.ndarray, hashes: np.ndarray) -> list[tuple]:
        """Whole licences, in the form of ``_notices``."""
        found = []
        shared = np.flatnonzero(_among(hashes, self.runs))
        for name, template, runs, places in self.texts if len(shared) else ():
            size = len(template)
            k = np.minimum(np.searchsorted(runs, hashes[shared]), len(runs) - 1)
            hit = runs[k] == hashes[shared]
            at, place = shared[hit], places[k[hit]]
            # A copy's hits lie near one diagonal; copies lie further apart than what may be inserted or left out.
            while len(at) * 10 >= size:
                shift = np.sort(at - place)
                counts = np.searchsorted(shift, shift + int((1 - LEAST_COVERAGE) * size), "right") - np.arange(len(shift))
                low = shift[counts.argmax()]
                near = (at - place >= low) & (at - place <= low + int((1 - LEAST_COVERAGE) * size))
                matched = chain(template, words, place[near], at[near])
                if len(matched) >= LEAST_COVERAGE * size and not self._renamed(template, words, matched):
                    found.append((name, len(matched), size, matched[0], matched[-1], matched[0], matched[-1]))
                at, place = at[~near], place[~near]
        return found

    def _renamed(self, template: np.ndarray, words: np.ndarray, matched: list[int]) -> bool:
        """Whether telling words were put into the text, as in a licence derived from the template."""
        rest = np.setdiff1d(np.arange(matched[0], matched[-1]), matched)
        return not (self.telling - set(template.tolist())).isdisjoint(words[rest].tolist()) or sum(
            w in self.telling for w in words[rest].tolist()) > 5


def chain(template: np.ndarray, words: np.ndarray, places: np.ndarray, at: np.ndarray) -> list[int]:
    """Positions in ``words`` that match ``template`` in order, grown from the runs shared at ``places`` and ``at``."""
    tails, ends, before = [], [], []  # longest rising sequence of places
    for n, place in enumerate(places.tolist()):
        k = bisect_left(tails, place)
        before.append(ends[k - 1] if k else -1)
        tails[k:k + 1], ends[k:k + 1] = [place], [n]
    rising, n = [], ends[-1] if ends else -1
    while n >= 0:
        rising.append((int(places[n]), int(at[n])))
        n = before[n]
    rising.reverse()
    out: list[int] = []
    i = j = 0
    for n, (place, start) in enumerate(rising):
        back = []
        while place - len(back) > i and start - len(back) > j and template[place - len(back) - 1] == words[start - len(back) - 1]:
            back.append(start - len(back) - 1)
        out += back[::-1]
        i, j = max(i, place), max(j, start)
        end = rising[n + 1] if n + 1 < len(rising) else (len(template), len(words))
        while i < end[0] and j < end[1] and template[i] == words[j]:
            out.append(j)
            i, j = i + 1, j + 1
    return out


def align(template: list[int], words: list[int], start: int) -> dict[int, int]:
    """Places in ``template`` and where ``words`` match them in order, at most ``BAND`` off the diagonal at ``start``.

    A longest common subsequence inside the band; of equal ones one that ends early and is compact.
    """
    width = 2 * BAND + 1
    score = [[0] * (width + 1) for _ in range(len(template) + 1)]
    same = [[0 <= start + i + d - BAND < len(words) and words[start + i + d - BAND] == w for d in range(width)]
            for i, w in enumerate(template)]
    for i in range(len(template) - 1, -1, -1):
        row, below = score[i], score[i + 1]
        for d in range(width - 1, -1, -1):
            skip = max(below[d - 1] if d else 0, row[d + 1])
            row[d] = max(skip, below[d] + 1) if same[i][d] else skip
    out, i, d = {}, 0, 0
    while i < len(template) and d < width and score[i][d]:
        if same[i][d] and score[i][d] == score[i + 1][d] + 1:
            out[i] = start + i + d - BAND
            i += 1
        elif score[i][d] == score[i][d + 1]:
            d += 1
        else:
            i, d = i + 1, d - 1
    # Equal words of the text before the passage may have matched; move each match as close to the next as possible.
    after = None
    for i in reversed(out):
        if after is not None:
            out[i] = next(p for p in range(after - 1, out[i] - 1, -1) if words[p] == template[i])
        after = out[i]
    return out


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per notice: ``doc_id``, ``licence``, ``coverage``, ``matched_words``, ``start_char``, ``end_char``.

    Texts without a notice, empty and null ones give no row. The index holds the
    templates only, so its size doesn't depend on the documents.
    """
    index = TemplateIndex(notices(), full_texts())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *m) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    if text for m in index.scan(text)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                ["doc_id", "licence", "coverage", "matched_words", "start_char", "end_char"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, licence string, coverage double, matched_words long, start_char long, end_char long")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))

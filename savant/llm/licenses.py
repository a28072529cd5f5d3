"""License texts and notices inside documents.

Templates are indexed by winnowed fingerprints: of every three neighbouring word triples
the least hash is kept, so any five words shared with a template hit its index.  A hit
picks a candidate place, where the template is aligned with the document inside a narrow
band.  Whole license texts share phrases with ordinary prose, so they need many hits near
one place.  The share of the template's words that align decides, and the aligned words give
the span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
GRAM, WINDOW = 3, 3
#: Words that the document may have more or less than the template at any point of the alignment.
BAND = 12
#: Words from which a template counts as a whole text. Its band is a ``DRIFT``-th of its length, as list marks and
#: headings come and go, and a ``HITS``-th of its fingerprints must hit; a fifth of changed words leaves far more.
WHOLE, DRIFT, HITS = 100, 25, 10

#: License names with their texts or usual notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation"""),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]
#: The whole texts lie in files called after their license; what follows a second dot tells versions apart.
TEMPLATES += [
    (re.sub(r"(\.\d-clause)?\.txt$", "", file.name), file.read_text("utf-8"))
    for file in sorted((files("savant.llm") / "license_texts").iterdir(), key=lambda file: file.name)
    if file.name.endswith(".txt")
]


#: Words by which licenses differ from the ones that they were made from, in the order that their names give them.
CC_TERMS = {"noncommercial": "NC", "noderivatives": "ND", "noderivs": "ND", "sharealike": "SA"}
GNU_KINDS = {"affero": "AGPL", "lesser": "LGPL", "library": "LGPL"}


def precise_name(name: str, words: list[str]) -> str:
    """The license that ``words`` really are, where close relatives share nearly all of a template."""
    if name.startswith("CC-BY"):
        terms = dict.fromkeys(term for word, term in CC_TERMS.items() if word in words)
        return "-".join(["CC-BY", *terms, "4.0"]) if terms else name
    if name.startswith("GPL"):
        kinds = [before for before, *phrase in zip(words, words[1:], words[2:], words[3:]) if phrase == ["general", "public", "license"]]
        for word, kind in GNU_KINDS.items():
            if 2 * kinds.count(word) > len(kinds):
                return kind + name.removeprefix("GPL")
    return name


def align(template: np.ndarray, words: np.ndarray, offset: int, band: int = BAND) -> tuple[int, int, int]:
    """Words of ``template`` matched in order, and the first and last word of ``words`` that match.

    The template's i-th word may match a word at most ``band`` away from ``offset + i``.
    Each cell of the band holds the longest common subsequence so far.  Of equally long
    ones the one nearest to ``offset`` wins.
    """
    size, low = 2 * band + 1, offset - band
    near = np.zeros(len(template) + size, np.int64)
    inside = words[max(0, low) : max(0, low + len(near))]
    near[max(0, -low) : max(0, -low) + len(inside)] = inside
    best = np.zeros((len(template) + 1, size + 1), np.int32)
    for i, word in enumerate(template):
        row = np.maximum(best[i, 1:], np.where(near[i : i + size] == word, best[i, :size] + 1, 0))  # the cell above is one to the right
        best[i + 1, :size] = np.maximum.accumulate(row)
    i, j, last = len(template), max(band, int(best[-1, :size].argmax())), -1
    total, first = int(best[-1, j]), -1
    while i > 0 and best[i, j] > 0:
        left = j > 0 and best[i, j - 1] == best[i, j]
        if left and j > band:
            j -= 1
        elif near[i - 1 + j] == template[i - 1] and best[i - 1, j] + 1 == best[i, j]:
            first = low + i - 1 + j
            last = max(last, first)
            i -= 1
        elif left:
            j -= 1
        else:
            i, j = i - 1, j + 1
    return total, first, last


class LicenseIndex:
    """The templates' words and the inverted index of their fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = [(name, WORD.findall(text.lower())) for name, text in templates]
        self.number = {word: i + 1 for i, word in enumerate(sorted({w for _, words in self.templates for w in words}))}
        self.numbers = [self.numbered(words) for _, words in self.templates]
        self.least = []
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.numbers):
            grams = self.grams(words)
            hashes = [xxhash.xxh64_intdigest(int(g).to_bytes(8, "little")) for g in grams]
            chosen = {min(range(i, min(i + WINDOW, len(grams))), key=lambda j: (hashes[j], -j)) for i in range(max(1, len(grams) - WINDOW + 1))}
            self.least.append(len(chosen) // HITS if len(words) >= WHOLE else 1)
            for place in sorted(chosen):
                self.index[int(grams[place])].append((t, place))
        self.known = np.array(sorted(self.index))

    def numbered(self, words: list[str]) -> np.ndarray:
        """A number for each word; 0 for those that occur in no template."""
        return np.fromiter((self.number.get(word, 0) for word in words), np.int64, len(words))

    def grams(self, ids: np.ndarray) -> np.ndarray:
        """A number for each word triple; 0 where a word occurs in no template."""
        if len(ids) < GRAM:
            return np.zeros(0, np.int64)
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        size = len(self.number) + 1
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, 0)

    def places(self, t: int, offsets: list[int]) -> Iterator[int]:
        """Where to align a template, given the places that its hits point to."""
        size = len(self.numbers[t])
        if size < WHOLE:
            apart = BAND // 2 if size > 2 * BAND else 0  # a short notice may start again at once
            taken: set[int] = set()
            for offset in offsets:
                if taken.isdisjoint(range(offset - apart, offset + apart + 1)):
                    taken.add(offset)
                    yield offset
        elif len(offsets) >= self.least[t]:
            band, ordered = max(BAND, size // DRIFT), np.sort(offsets)
            ends = np.searchsorted(ordered, ordered + band, "right")
            hits = ends - np.arange(len(ordered))
            while hits.max() >= self.least[t]:
                start = int(hits.argmax())
                yield int(ordered[(start + ends[start]) // 2])
                hits[np.abs(ordered - ordered[start]) <= size // 2] = 0  # the text can't start again so soon

    def scan(self, text: str, coverage: float) -> list[tuple[int, int, str, float]]:
        """``start, end, name, coverage`` of each license in ``text``; of overlapping ones the best match."""
        lowered = text.lower()
        if len(lowered) != len(text):  # some letters become two, which would move the offsets
            lowered = text.translate(ASCII_LOWER)
        words = WORD.findall(lowered)
        numbers = self.numbered(words)
        grams = self.grams(numbers)
        places = np.flatnonzero(self.known[np.searchsorted(self.known, grams).clip(max=len(self.known) - 1)] == grams) if grams.any() else np.zeros(0, int)
        if not len(places):
            return []
        offsets: dict[int, list[int]] = defaultdict(list)
        for place in places.tolist():
            for t, at in self.index[int(grams[place])]:
                offsets[t].append(place - at)
        found = set()
        for t, hits in offsets.items():
            name, template = self.templates[t][0], self.numbers[t]
            band = max(BAND, len(template) // DRIFT) if len(template) >= WHOLE else BAND
            for offset in self.places(t, hits):
                matched, first, last = align(template, numbers, offset, band)
                if matched >= coverage * len(template):
                    found.add((-matched * matched / len(template), first, last, name, matched / len(template)))
        spans, taken = None, []
        for _, first, last, name, share in sorted(found):
            if all(last < a or b < first for a, b, *_ in taken):
                taken.append((first, last, name, share))
        if taken:
            spans = [m.span() for m in WORD.finditer(lowered)]
        return sorted((spans[first][0], spans[last][1], precise_name(name, words[first : last + 1]), share) for first, last, name, share in taken)


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """``doc_id, licenses``: each text's licenses as ``(start, end, name, coverage)`` in text order.

    ``coverage`` is the least share of a template's words that must align.  Offsets count
    code points and the end is exclusive.  One row per input row; null and empty texts have
    no licenses.
    """
    templates = TEMPLATES if templates is None else templates

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(templates)
        for frame in frames:
            rows = [[dict(zip(("start", "end", "name", "coverage"), found)) for found in index.scan(text, coverage)] for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "licenses": rows})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(scan, "doc_id long, licenses array<struct<start:int,end:int,name:string,coverage:double>>")

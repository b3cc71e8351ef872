"""License notices in texts, found by patience alignment with a table of known notices.

Words that occur once in the text and once in the notice are anchors. Their longest increasing
subsequence fixes the alignment, and the gaps between anchors are aligned in the same way; a gap that only
shares repeated words takes a longest common subsequence. Coverage is the aligned share of the notice's words.
Licenses of one family differ in a word or two of a long notice: the license's name and version must be
aligned whatever the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm import words as W

#: License identifiers and notices by which texts declare them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version"),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
                 "(at your option) any later version"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)
#: Words of running text that alone don't hint at a notice.
COMMON = frozenset("the of and to in a is that for it with as was on are by this be at from or an not any you may under work use".split())

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Signs of Markdown, HTML and comments, which part words as spaces do.
MARKUP = "*#<>[](){}|`~=\"'“”"
_PARTS = re.compile(f"[^{re.escape(MARKUP)}]+")
_UNMARKED = np.arange(256, dtype=np.uint8)
_UNMARKED[[ord(c) for c in MARKUP if c.isascii()]] = 0x20
_VERSION = re.compile(r"v?(\d+(?:\.[1-9]\d*)*)(?:\.0)*")
#: A license's name: the words from an article or "under" to "license", or to a version and with it.
_NAME = re.compile(r"\b(?:the|a|under) ((?:(?!(?:the|a|under|version|license|\d\S*) )\S+ )+(?:\d\S*|(?=license\b)))")


def _normal(word: str) -> str:
    """The word without case and punctuation around it; versions 3, 3.0 and v3 are one."""
    word = word.lower().strip(".,;:()\"'")
    version = _VERSION.fullmatch(word) if word[-1:].isdigit() else None
    return version[1] if version else word


def _words(text: str) -> tuple[list[str], list[int]]:
    """Normal words of a text without markup, and the place of each among the words between white space."""
    found = [(_normal(part), i) for i, word in enumerate(_WORD.findall(text)) for part in _PARTS.findall(word)]
    found = [(word, i) for word, i in found if word]
    return [word for word, _ in found], [i for _, i in found]


def _without_markup(texts: pa.Array) -> pa.Array:
    """The texts' bytes with spaces for markup."""
    offsets, data = W.text_bytes(texts)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_UNMARKED[data])])


def _decisive(notice: list[str]) -> list[range]:
    """Positions of the license's name and of versions in a notice."""
    joined = " ".join(notice)
    names = [(joined.count(" ", 0, m.start(1)), len(m[1].split())) for m in _NAME.finditer(joined)]
    return [range(a, a + n) for a, n in names] + [range(j, j + 1) for j, w in enumerate(notice) if _VERSION.fullmatch(w)]


def _increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [i]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(at)
        at = below[at]
    return out[::-1]


def _common(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Aligned positions of a longest common subsequence, late in the text rather than early."""
    best = [[0] * (len(notice) + 1)]
    for word in text:
        row = [0]
        for j, other in enumerate(notice):
            row.append(best[-1][j] + 1 if word == other else max(best[-1][j + 1], row[j]))
        best.append(row)
    out, i, j = [], len(text), len(notice)
    while i and j:
        if text[i - 1] == notice[j - 1]:
            i, j = i - 1, j - 1
            out.append((i, j))
        elif best[i][j - 1] >= best[i - 1][j]:
            j -= 1
        else:
            i -= 1
    return out


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Aligned positions (in text, in notice) in ascending order."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        counts = Counter(text[a:b]), Counter(notice[c:d])
        where = {w: i for i, w in enumerate(text[a:b], a) if counts[0][w] == 1 == counts[1][w]}
        anchors = [(where[w], j) for j, w in enumerate(notice[c:d], c) if w in where]
        kept = [anchors[k] for k in _increasing([i for i, _ in anchors])]
        if kept:
            found += kept
            edges = [(a - 1, c - 1), *kept, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
        elif counts[0].keys() & counts[1].keys():
            # Behind the last anchor the nearest words are the first ones, elsewhere the last ones.
            if d == len(notice):
                found += [(b - 1 - i, d - 1 - j) for i, j in _common(text[a:b][::-1], notice[c:d][::-1])]
            else:
                found += [(a + i, c + j) for i, j in _common(text[a:b], notice[c:d])]
    return sorted(found)


def _names_license(text: list[str], pairs: list[tuple[int, int]], decisive: list[range]) -> bool:
    """Whether all decisive words are aligned, and no other word stands inside the license's name."""
    where = {j: i for i, j in pairs}
    return all(all(j in where for j in run) and not any(
        any(map(str.isalpha, text[i])) for i in set(range(where[run[0]], where[run[-1]])) - {where[j] for j in run})
        for run in decisive)


def _spans(text: list[str], at: list[int], notice: list[str], telling: set[str], decisive: list[range],
           least: float) -> Iterator[tuple[float, int, int]]:
    """(coverage, first word, words) of places where the text holds the notice; they may overlap.

    `at` are the positions of the notice's telling words. Each that can be the first one aligned opens a
    window, so words of the notice that stand before or behind it don't matter.
    """
    size, spare = len(notice), int(len(notice) * (1 - least) + 1e-9)
    places = [j for j, w in enumerate(notice) if w in telling]
    before = {notice[j]: j for j in places[:spare + 1]}
    needed, counts, done = max(1, len(places) - spare), Counter(notice), 0
    for k, i in enumerate(at[:len(at) - needed + 1]):
        if i < done or text[i] not in before or at[k + needed - 1] - i >= 1.5 * size + 2:
            continue
        start, best = max(done, i - before[text[i]] - 2), []
        # The wider window is for notices with other words in between, such as comment signs.
        for reach in (size + 2, int(1.5 * size) + 2):
            part = text[start:i + reach]
            if len(best) < size and (Counter(part) & counts).total() >= least * size:
                pairs = align(part, notice)
                if len(pairs) > len(best) and _names_license(part, pairs, decisive):
                    best = pairs
        if best and len(best) >= least * size and best[-1][0] - best[0][0] < 1.5 * size + 2:
            yield len(best) / size, start + best[0][0], best[-1][0] - best[0][0] + 1
            if len(best) == size:
                done = start + best[-1][0] + 1


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, *, least: float = 0.9,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per license notice in a text: doc_id, license, coverage, first_word (from 0) and n_words.

    A notice counts from the coverage `least` on, if the license's name and version are there. Where notices overlap, the one with more aligned words
    wins, then the earlier in the table. Case, markup and punctuation around words don't matter. Whole texts are
    searched; NULL and wordless texts hold none.
    """
    table = [(name, _words(text)[0]) for name, text in notices]
    telling = {w for _, words in table for w in words if w not in COMMON}
    decisive = [_decisive(words) for _, words in table]
    schema = "doc_id long, license string, coverage double, first_word long, n_words long"

    def one(text: str) -> list[tuple[str, float, int, int]]:
        words, places = _words(text)
        at = [i for i, w in enumerate(words) if w in telling]
        present, found = {words[i] for i in at}, []
        for k, (name, notice) in enumerate(table):
            own = {w for w in notice if w in telling}
            if len(own & present) >= len(own) - (1 - least) * len(notice):
                for coverage, first, n in _spans(words, [i for i in at if words[i] in own], notice, own, decisive[k], least):
                    found.append((-coverage * len(notice), k, name, coverage, first, n))
        taken: list[tuple[str, float, int, int]] = []
        for _, _, name, coverage, first, n in sorted(found):
            if all(first + n <= a or a + m <= first for _, _, a, m in taken):
                taken.append((name, coverage, first, n))
        return [(name, coverage, places[first], places[first + n - 1] - places[first] + 1)
                for name, coverage, first, n in sorted(taken, key=lambda t: t[2])]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most texts hold no word that only licenses use: a hash test of all words spares them the rest.
        edges = [("", end) for end in ("", ",", ".", ";", ":", "”", "”.", ".”")] + [("“", "")]
        spellings = pa.array([start + w + end for w in sorted(telling) if len(w) > 4 for start, end in edges])
        members = W.Members(np.unique(W.words(spellings).hash))
        for batch in batches:
            rows = []
            for a, b in W.slices(batch.column("text")):
                found = W.words(_without_markup(batch.column("text").slice(a, b - a)))
                likely = np.unique(np.searchsorted(found.first, members.find(found.hash)[0], "right") - 1)
                for r in likely.tolist():
                    doc = batch.column("doc_id")[a + r].as_py()
                    rows += [(doc, *hit) for hit in one(batch.column("text")[a + r].as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                ["doc_id", "license", "coverage", "first_word", "n_words"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(task, schema)

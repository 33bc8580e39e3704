"""Licence notices in documents: short notices, file headers and full licence texts.

Notices are compared by their words, so line breaks and comment signs do not matter.  A
template that may differ in ``k`` words is cut into ``k + 1`` runs of words, of which any
notice within the limit holds one unchanged.  Only around such runs are the words aligned.
How much a template helps to compress a notice decides between equally close licences.
"""

from __future__ import annotations

import pkgutil
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Short notices by which works name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Usual headers of source files and pages.
HEADERS = {
    "AGPL-3.0": _GNU.format("Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "CC-BY-4.0": _CC.format("Attribution"),
    "CC-BY-NC-4.0": _CC.format("Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _CC.format("Attribution-ShareAlike"),
    "GPL-2.0": _GNU.format("General Public License", "2"),
    "GPL-3.0": _GNU.format("General Public License", "3"),
    "LGPL-2.0": _GNU.format("Library General Public License", "2"),
    "LGPL-2.1": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}
#: Licences whose full texts lie in the folder ``notices``.
TEXTS = (
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "CC-BY-SA-4.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MIT",
    "MPL-2.0",
)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def known_notices() -> dict[str, list[str]]:
    """All templates by licence."""
    found: dict[str, list[str]] = {}
    for name, notice in (*NOTICES.items(), *HEADERS.items()):
        found.setdefault(name, []).append(notice)
    for name in TEXTS:
        found.setdefault(name, []).append(pkgutil.get_data(__package__, f"notices/{name}.txt").decode())
    return found


def words_of(text: str) -> list[str]:
    return list(map(str.lower, WORD.findall(text)))


def cover(words: list[str], own: list[str], most: int) -> tuple[int, int] | None:
    """Fewest words missing from or inserted into ``words`` at the start of ``own``, and how many of ``own`` it takes."""
    far = {0: 0}  # by how much further ``own`` is read than ``words``: the words covered
    for apart in range(most + 1):
        for ahead, at in far.items():
            while at < len(words) and at + ahead < len(own) and words[at] == own[at + ahead]:
                at += 1
            if at == len(words):
                return apart, at + ahead
            far[ahead] = at
        following: dict[int, int] = {}
        for ahead, at in far.items():
            if at + ahead < len(own):
                following[ahead + 1] = max(following.get(ahead + 1, 0), at)
            following[ahead - 1] = max(following.get(ahead - 1, 0), at + 1)
        far = following
    return None


class Templates:
    """Known notices, with an index of the runs of words that a text must share with them."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]], different: float) -> None:
        self._plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self._known, self._runs = [], {}
        for name, texts in sorted(notices.items()):
            for notice in [texts] if isinstance(texts, str) else texts:
                raw = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False)
                words = words_of(notice)
                most = int(different * len(words))
                cuts = [i * len(words) // (most + 1) for i in range(most + 2)]
                for a, b in zip(cuts, cuts[1:]) if words else ():
                    longest = max(range(a, b), key=lambda i: len(words[i]))
                    self._runs.setdefault(words[longest], []).append((len(self._known), a, longest, words[a:b]))
                self._known.append((name, words, Counter(words), most, compressor))

    def _align(self, own: list[str], template: int, a: int, start: int, size: int) -> tuple[int, int, int] | None:
        """First and last word, and words apart, of the notice that holds the run at ``start``."""
        _, words, counts, most, _ = self._known[template]
        first, end = max(0, start - a - most), start - a + len(words) + most
        if (counts - Counter(own[first:end])).total() > most:
            return None
        before = cover(words[:a][::-1], own[first:start][::-1], most)
        after = before and cover(words[a + size :], own[start + size : end], most - before[0])
        return after and (start - before[1], start + size + after[1], before[0] + after[0])

    def find(self, text: str) -> list[tuple[int, int, str, float, int]]:
        """Start, end, licence, saved share and words apart of the notices in a text."""
        own = words_of(text)
        if self._runs.keys().isdisjoint(own):
            return []
        spans: dict[int, list[tuple[int, int, int]]] = {}
        for i, word in enumerate(own):
            for template, a, longest, run in self._runs.get(word, ()):
                start = i - longest + a
                if start < 0 or own[start : start + len(run)] != run:
                    continue
                found = spans.setdefault(template, [])
                if not (found and found[-1][0] <= start < found[-1][1]):
                    span = self._align(own, template, a, start, len(run))
                    found += [span] if span else []
        if not any(spans.values()):
            return []
        places, ranked = [m.span() for m in WORD.finditer(text)], []
        for template, found in spans.items():
            name, words, _, _, compressor = self._known[template]
            for first, end, apart in found:
                data = text[places[first][0] : places[end - 1][1]].encode("utf-8", "surrogatepass")
                saved = 1 - len(compressor.compress(data)) / len(self._plain.compress(data))
                ranked.append((2 * apart - len(words), -saved, name, first, end, apart))
        taken, out = bytearray(len(own)), []
        for _, saved, name, first, end, apart in sorted(ranked):
            if not any(taken[first:end]):
                taken[first:end] = b"\1" * (end - first)
                out.append((places[first][0], places[end - 1][1], name, -saved, apart))
        return sorted(out)


def find_licenses(
    docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, different: float = 0.1
) -> DataFrame:
    """Licence notices in whole texts.

    ``notices`` are templates by licence, by default all known ones; up to the share
    ``different`` (below 1) of a template's words may be missing or inserted, and a changed
    word counts as both.  Returns a row per notice: ``doc_id``, ``start`` (code points
    before the line in which it begins), ``notice`` (from its first to its last word),
    ``license``, ``saved`` (share of the compressed size that the template saves),
    ``words_apart`` and ``notice_start`` (code points before the notice).  Where templates
    overlap, the longest counts, less two words for each word apart.  Texts that are NULL
    or have no notice give no row.
    """
    if not 0 <= different < 1:
        raise ValueError("different must be at least 0 and below 1")
    notices = known_notices() if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, different)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for start, end, *found in templates.find(text or ""):
                    rows.append((row, text.rfind("\n", 0, start) + 1, text[start:end], *found, start))
            if rows:
                at, *rest = zip(*rows)
                columns = [pa.array(c, t) for c, t in zip(rest, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), *columns], names)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int64()]
    names = ["doc_id", "start", "notice", "license", "saved", "words_apart", "notice_start"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, notice string, license string, saved double, words_apart int, notice_start long"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)

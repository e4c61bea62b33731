"""Finds licence notices by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame

from logwarden.llm.common import frames, map_texts

# Usual short notices and file headers of common licences; the full texts are in license_texts.
GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                GNU_HEADER.format("program", "General Public License", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                GNU_HEADER.format("program", "General Public License", "2")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 GNU_HEADER.format("library", "Lesser General Public License", "3")],
    "LGPL-2.1": [GNU_HEADER.format("library", "Lesser General Public License", "2.1")],
    "AGPL-3.0": [GNU_HEADER.format("program", "Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
WORD = re.compile(r"[^\W_]+")
PARAGRAPH = re.compile(r"^[^\n]*\S[^\n]*(?:\n[^\n]*\S[^\n]*)*", re.MULTILINE)


def bigrams(text: str) -> Counter:
    """The word bigrams of normalised text: lower case, without punctuation."""
    words = WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


def full_texts() -> dict[str, list[str]]:
    """The full texts of common licences, by name."""
    return {p.name.removesuffix(".txt"): [p.read_text(encoding="utf-8")]
            for p in files(__package__).joinpath("license_texts").iterdir() if p.name.endswith(".txt")}


class Template:
    """A licence text's word bigrams, and the rare ones: every close copy holds at least ``hits`` of them."""

    def __init__(self, name: str, text: str, least: float):
        self.name, self.grams = name, bigrams(text)
        self.size = self.grams.total()
        self.need = least * self.size / (2 - least)  # with fewer shared bigrams no text reaches the coefficient
        missing = int(self.size - self.need)
        self.rare, held = set(), 0
        for gram in sorted(self.grams, key=lambda g: (-len(g[0]) - len(g[1]), g)):
            if held > max(missing, self.size // 2):
                break
            self.rare.add(gram)
            held += self.grams[gram]
        self.hits = max(held - missing, 1)

    def windows(self, grams: list[tuple[str, str]], at: list[int]) -> Iterator[tuple[int, int]]:
        """The best separate windows of template length (first bigram, end) around its rare bigrams, which are ``at``."""
        k = free = 0
        while k + self.hits <= len(at):
            if at[k + self.hits - 1] - at[k] >= self.size:
                k += 1
                continue
            first = max(at[k] - self.size + 1, free)
            have, shared, best, end, last = Counter(), 0, 0, 0, at[k] + self.size + self.size // 2
            for i in range(first, len(grams)):
                if i > last:
                    break
                if i - first >= self.size and (old := grams[i - self.size]) in self.grams:
                    shared -= have[old] <= self.grams[old]
                    have[old] -= 1
                if (new := grams[i]) in self.grams:
                    have[new] += 1
                    shared += have[new] <= self.grams[new]
                    if shared > best:
                        best, end = shared, i + 1
                        if best >= self.need:
                            last = max(last, i + self.size // 2)
            if best >= self.need:
                start, free = max(end - self.size, first), end
                while grams[start] not in self.grams:
                    start += 1
                yield start, end
            else:
                free = max(free, last - self.size + 1)
            k = bisect_left(at, max(free, at[k] + 1))


def license_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """The licence notices in every text: ``doc_id``, ``license``, ``dice``, ``line`` (from 0) and ``notice``.

    Lines, paragraphs and, around the rare bigrams of a template, stretches of its length
    are compared with the templates: by default short notices, file headers and full
    licence texts. Of overlapping finds with a coefficient of ``least`` the one that shares
    most with its template counts, so a full text gives one row. Texts without a notice,
    null and empty ones give no row; repeated rows give repeated results.
    """
    given = [templates] if templates else [TEMPLATES, full_texts()]
    known = [Template(name, t, least) for group in given for name, texts in sorted(group.items()) for t in texts]
    index: dict[tuple[str, str], list[int]] = {}
    for k, template in enumerate(known):
        for g in template.rare:
            index.setdefault(g, []).append(k)

    def notices(text: str) -> Iterator[tuple[str, float, int, str]]:
        low = text.lower()
        if len(low) != len(text):
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = WORD.findall(low)
        grams = list(zip(words, words[1:]))
        hits: dict[int, list[int]] = {}
        for i, g in enumerate(grams):
            for k in index.get(g, ()):
                hits.setdefault(k, []).append(i)
        hits = {k: at for k, at in hits.items() if len(at) >= known[k].hits}
        if not hits:
            return
        places = [m.span() for m in WORD.finditer(low)]
        begins = [p[0] for p in places]
        lines = [0, *(m.end() for m in re.finditer("\n", text)), len(text) + 1]
        parts = [[(a, b - 1) for a, b in zip(lines, lines[1:])],
                 [m.span() for m in PARAGRAPH.finditer(text) if "\n" in m[0]]]
        found = []

        def compare(k: int, kind: int, first: int, end: int, start: int, stop: int) -> None:
            t = known[k]
            if 2 * min(end - first, t.size) >= least * (end - first + t.size):
                shared = (Counter(grams[first:end]) & t.grams).total()
                dice = 2 * shared / (end - first + t.size)
                if dice >= least:
                    found.append((-shared * shared / t.size, kind, -dice, k, first, end, start, stop))

        for k, at in hits.items():
            for kind, ranges in enumerate(parts):
                starts = [a for a, _ in ranges]
                for r in sorted({bisect_right(starts, begins[i]) - 1 for i in at} - {-1}):
                    a, b = ranges[r]
                    compare(k, kind, bisect_left(begins, a), bisect_left(begins, b) - 1, a, b)
            for first, end in known[k].windows(grams, at):
                compare(k, 2, first, end, places[first][0], places[end][1])
        taken: list[tuple] = []
        for hit in sorted(found):
            if all(hit[5] < first or end < hit[4] for first, end, *_ in taken):
                taken.append((hit[4], hit[5], known[hit[3]].name, -hit[2], hit[6], hit[7]))
        for _, _, name, dice, a, b in sorted(taken):
            yield name, dice, bisect_right(lines, a) - 1, text[a:b]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from frames(((d, *hit) for b in batches for d, t in zip(b["doc_id"], b["text"]) for hit in notices(t or "")),
                          ["doc_id", "license", "dice", "line", "notice"])

    return map_texts(docs, run, "license string, dice double, line int, notice string")

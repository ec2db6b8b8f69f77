"""Find license notices and whole license texts in texts, also slightly changed ones.

The word runs of every template are winnowed to fingerprints, kept in an
inverted index.  The runs of a text look up where a template may lie; there
the text's words are aligned with the template's within a band of diagonals.
The alignment gives the share of the template that is present, and its span.
Where notices overlap, the one with the most matched words is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.words import blocks, hash_words, shingles

#: Words in a fingerprinted run, and runs of a template of which at least one is kept.
RUN, WINDOW = 3, 3

#: Words that tell sibling licenses apart.  Up to ``HEAD`` words into a notice, they must be the template's own.
MARKS = (
    "mit isc zlib unlicense apache bsd boost mozilla mpl artistic gpl lgpl agpl affero lesser "
    "noncommercial nc sharealike sa noderivatives nd"
)
DIGITS = "0 1 2 3 4 5 6 7 8 9"
HEAD = 60

#: Short notices that name a license, by the license's SPDX name.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": ("Released under the MIT License.",),
    "ISC": ("Released under the ISC License.",),
    "Zlib": ("Released under the zlib License.",),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}

#: Licenses of the GNU family, whose notices differ in name and version only.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

#: Creative Commons licenses, by the terms that their names list.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def license_templates() -> dict[str, tuple[str, ...]]:
    """Every known template by SPDX name: short notices, identifier tags and whole license texts.

    Whole texts are the files ``license_texts/<SPDX name>.txt``; a file added there is found, too.
    """
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for name, (title, version) in GNU.items():
        known[name] = [
            f"This work is licensed under the {title}, version {version}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{title} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
        ]
    for terms, title in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            known[f"CC-{terms}-{version}"] = [
                f"Licensed under CC {terms} {version}.",
                f"This work is licensed under a Creative Commons {title} {version} International License.",
            ]
    for file in sorted(resources.files("flightlens.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        known.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text())
    return {name: (f"SPDX-License-Identifier: {name}", *texts) for name, texts in known.items()}


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash, the last of equals, of every ``WINDOW`` hashes in a row."""
    if len(hashes) <= WINDOW:
        return np.array([len(hashes) - 1 - int(hashes[::-1].argmin())]) if len(hashes) else np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows[:, ::-1].argmin(1))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words matched in order, and the first and last text word matched.

    Template word ``i`` may match text word ``i + shift + d`` for ``|d| <= band``.
    Of equally good matches, the one that begins last and then ends first counts.
    """
    left, width, half = shift - band, 2 * band + 1, (1 << 20) - 1
    near = np.concatenate([np.zeros(max(-left, 0), np.uint64), words[max(left, 0) : max(shift + len(template) + band, 0)]])
    # Words matched, the first match and the last one counted backwards, as the bits of one number per text word.
    best = np.zeros(len(near) + 1, np.int64)
    for i, word in enumerate(template):
        at = i + np.flatnonzero(near[i : i + width] == word)
        if len(at):
            before = best[at]
            grown = np.where(before == 0, at, before >> 20) + (1 << 20)
            best[at + 1] = np.maximum(best[at + 1], (grown << 20) | (half - at))
        best[i : i + width + 1] = np.maximum.accumulate(best[i : i + width + 1])
    top = int(best.max())
    return (top >> 40, left + (top >> 20 & half), left + half - (top & half)) if top else (0, 0, -1)


class Templates:
    """The templates' words and the inverted index of their fingerprints."""

    def __init__(self, notices: dict[str, tuple[str, ...]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        hashes, _, _, first = hash_words([t.encode() for texts in notices.values() for t in texts])
        self.words = [hashes[a:b] for a, b in zip(first, first[1:])]
        self.size = np.diff(first)
        self.band = np.maximum(2, self.size // 8)
        runs, starts = shingles(hashes, first, RUN)
        prints = []
        for n, (a, b) in enumerate(zip(starts, starts[1:])):
            at = winnow(runs[a:b])
            # A run that a template repeats says little about where in it a text stands.
            values, place, times = np.unique(runs[a:b][at], return_index=True, return_counts=True)
            single = times == 1 if (times == 1).any() else times > 0
            prints.append((values[single], np.full(single.sum(), n), at[place[single]]))
        values, self.template, self.place = (np.concatenate(x) for x in zip(*prints))
        order = np.argsort(values, kind="stable")
        self.template, self.place = self.template[order], self.place[order]
        self.keys, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        self.prints = np.bincount(self.template, minlength=len(self.words))
        marks, digits = (hash_words([x.lower().encode()])[0] for x in (MARKS, DIGITS))
        self.marks, self.digits = set(marks.tolist()), set(digits.tolist())

    def same_variant(self, n: int, words: np.ndarray) -> bool:
        """Whether the text's words name the template's own license, not a sibling."""
        template, found = self.words[n], set(words[:HEAD].tolist())
        if len(template) > HEAD:
            # Whole texts number their sections, and a copy may lack the title.
            return found & self.marks <= set(template[: 2 * HEAD].tolist())
        marks = self.marks | self.digits
        return found & marks == set(template.tolist()) & marks

    def places(self, runs: np.ndarray, starts: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
        """Where a template may lie: text, template and the text word at which the template would begin.

        Every template word that a text lacks breaks up to ``RUN`` runs.  Half of the fingerprints left by
        the share ``least`` must lie within a band.
        """
        key = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[key] == runs)
        count = self.count[key[at]]
        entry = np.repeat(self.first[key[at]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text, template = np.searchsorted(starts, at, side="right") - 1, self.template[entry]
        # Text, template and shift in one sortable number.
        spot = ((text * len(self.words) + template) << 40) + (1 << 39) + at - starts[text] - self.place[entry]
        order = np.argsort(spot, kind="stable")
        spot, text, template = spot[order], text[order], template[order]
        votes = np.searchsorted(spot, spot + self.band[template], side="right") - np.arange(len(spot))
        strong = votes >= np.maximum(1, self.prints[template] * (1 - RUN * (1 - least)) / 2)
        done = None
        for s, t, n in zip(spot[strong].tolist(), text[strong].tolist(), template[strong].tolist()):
            if done is None or s - done > self.band[n]:  # the alignment at the place before covers nearer ones
                done = s
                yield t, n, (s & ((1 << 40) - 1)) - (1 << 39)

    def scan(self, texts: list[str], least: float) -> list[list[dict]]:
        """The notices in each text with at least the share ``least`` of their words."""
        raw = [t.encode() for t in texts]
        hashes, start, end, first = hash_words(raw)
        runs, starts = shingles(hashes, first, RUN)
        offsets = np.cumsum([0, *(len(t) + 1 for t in raw)])
        found: list[list[tuple]] = [[] for _ in texts]
        for text, n, shift in self.places(runs, starts, least):
            words = hashes[first[text] : first[text + 1]]
            matched, a, b = align(self.words[n], words, shift, 2 * int(self.band[n]))
            if matched >= least * self.size[n] and self.same_variant(n, words[a : b + 1]):
                # Of equally many matched words, those that fill template and text best.
                found[text].append((-matched, self.size[n] + b - a, self.names[n], a, b, matched / self.size[n]))
        out: list[list[dict]] = [[] for _ in texts]
        for text, notices in enumerate(found):
            taken = np.zeros(first[text + 1] - first[text] if notices else 0, bool)
            for _, _, name, a, b, share in sorted(notices):
                if not taken[a : b + 1].any():
                    taken[a : b + 1] = True
                    span = (start[first[text] + a], end[first[text] + b])
                    out[text].append({"license": name, "coverage": float(share), "start": span[0], "end": span[1]})
            out[text].sort(key=lambda x: x["start"])
            # From bytes of the joined texts to characters of this one.
            read, chars = offsets[text], 0
            for notice in out[text]:
                for side in ("start", "end"):
                    chars += len(raw[text][read - offsets[text] : notice[side] - offsets[text]].decode())
                    read, notice[side] = notice[side], chars
        return out


@lru_cache(maxsize=4)
def _templates(notices: tuple[tuple[str, tuple[str, ...]], ...]) -> Templates:
    return Templates(dict(notices))


def find_notices(
    docs: DataFrame,
    notices: dict[str, tuple[str, ...]] | None = None,
    least: float = 0.8,
    text: str = "text",
    out: str = "notices",
) -> DataFrame:
    """Add the license notices of each whole text, in text order.

    Each has ``license``, ``coverage`` (matched share of the template's
    words), ``start`` and ``end`` (code points, end exclusive).  Of notices
    that overlap, the one with the most matched words is reported.  ``notices``
    holds templates by license, by default those of :func:`license_templates`.
    A null or empty text has none.  Other columns pass through; a column
    ``out`` is replaced.
    """
    given = tuple((name, tuple(texts)) for name, texts in (notices or license_templates()).items())

    @F.arrow_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        templates = _templates(given)
        for texts in batches:
            yield pa.array([row for _, block in blocks(texts) for row in templates.scan(block, least)], pa.list_(kind))

    return docs.withColumn(out, scan(F.col(text)))

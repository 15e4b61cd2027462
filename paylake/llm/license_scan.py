"""License notices in texts: winnowed fingerprints pick candidates, banded alignment measures them.

The winnowed fingerprints of all templates form an inverted index. Fingerprints that a text shares with a template are chained
in order, and the words around a chain are aligned with the template inside a narrow band that follows it. A notice is so found
whole when words in it are changed or left out, or when a long name stands where the template has a short one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.bytetext import PLAIN_WORD, SpanHasher, find_words, lower_ascii, text_slices, window_hashes

_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. "
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    "copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD "
    "TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR "
    "OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)


def _gnu(kind: str, version: str = "", dated: str = "") -> tuple[str, ...]:
    """Notices of a GNU license and its heading; without a version, the sentence that states none."""
    terms = f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License"
    if not version:
        return (terms,)
    published = f"{terms} as published by the Free Software Foundation;"
    return (
        f"Licensed under the GNU {kind}General Public License, version {version}",
        f"This work is licensed under the GNU {kind}General Public License, version {version}",
        f"{published} version {version} of the License",
        f"{published} either version {version} of the License, or (at your option) any later version",
        f"GNU {kind}General Public License Version {version}, {dated}",
    )


#: License -> notices that state it: short public notices, opening sentences of longer texts, and the whole of short ones.
#: Whole texts have no numbers before their conditions, since these are written in many ways.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
        "THE SOFTWARE.",
    ),
    "ISC": ("Licensed under the ISC License", _ISC),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "GPL": _gnu(""),
    "GPL-2.0": _gnu("", "2", "June 1991"),
    "GPL-3.0": _gnu("", "3", "29 June 2007"),
    "LGPL": _gnu("Lesser "),
    "LGPL-2.0": _gnu("Library ", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007"),
    "AGPL": _gnu("Affero "),
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", _BSD + _DISCLAIMER),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        _BSD + _BSD_NAMES + _DISCLAIMER,
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("dedicated to the public domain under CC0 1.0",),
}

#: Words that tell licenses with like notices apart. A notice has those of its template and no others; numbers count where the template has any.
_VARIANTS = "lesser affero sa nc nd sharealike noncommercial noderivatives noderivs".split()
_VERSIONS = "1 2 3 4".split()

#: Any shared run of GRAM + WINDOW - 1 words shares a fingerprint.
GRAM, WINDOW = 3, 2
#: Words that a match may lie beside the fingerprints around it.
BAND = 4
#: Words that a text may add to a template, or leave out, at one place.
GAP = 40
LEAST_COVERAGE = 0.85


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the least hash of every WINDOW neighbours (the only place when there are fewer)."""
    if len(hashes) < WINDOW:
        return np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def chains(anchors: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Split (place in the text, place in the template) pairs into runs that rise in both, the longest first.

    Neighbours of a run are at most GAP words apart in both, so each pair is compared with those shortly before it only."""
    anchors = sorted(anchors)
    lengths, before, first = [], [], 0
    for k, (at, place) in enumerate(anchors):
        while anchors[first][0] < at - GAP:
            first += 1
        # Among equally long runs the one with the least shift is continued.
        best = max(
            ((lengths[j], -abs(at - place - anchors[j][0] + anchors[j][1]), j) for j in range(first, k)
             if anchors[j][0] < at and place - GAP <= anchors[j][1] < place), default=(0, 0, -1))
        lengths.append(best[0] + 1)
        before.append(best[2])
    used = [False] * len(anchors)
    for k in sorted(range(len(anchors)), key=lambda one: (-lengths[one], one)):
        run = []
        while k >= 0 and not used[k]:
            used[k] = True
            run.append(anchors[k])
            k = before[k]
        if run:
            yield run[::-1]


def banded_alignment(template: np.ndarray, words: np.ndarray, run: list[tuple[int, int]]) -> tuple[int, int, int]:
    """(matched template words, first word, end word) of the best common subsequence within BAND words of a run of anchors."""
    at, place = np.array(run).T
    nearest = np.searchsorted((place[1:] + place[:-1]) / 2, np.arange(len(template)))
    nothing = (0, -1, -1)
    # row[k]: the best match with the text's words up to low + k.
    low, row = 0, [nothing]
    upto = lambda word: nothing if word < low else row[min(word - low, len(row) - 1)]
    for k, (wanted, shift) in enumerate(zip(template.tolist(), (at - place)[nearest].tolist())):
        start, new = k + shift - BAND, []
        for word in range(start, start + 2 * BAND + 1):
            score = max(new[-1] if new else nothing, upto(word), key=lambda one: one[0])
            if 0 <= word < len(words) and words[word] == wanted:
                matched, first, _ = upto(word - 1)
                if matched + 1 > score[0]:
                    score = (matched + 1, first if matched else word, word + 1)
            new.append(score)
        low, row = start, new
    return row[-1]


def _word_hashes(text: str, hasher: SpanHasher) -> np.ndarray:
    data = lower_ascii(np.frombuffer(text.encode(), dtype=np.uint8))
    starts, ends, _ = find_words(data, np.array([0, len(data)]), PLAIN_WORD)
    return hasher.spans(hasher.prefix(data), starts, ends)


class TemplateIndex:
    """Inverted index from fingerprints to places in the templates."""

    def __init__(self, templates: dict[str, tuple[str, ...]]) -> None:
        self.names, self.words, self.places = [], [], defaultdict(list)
        hasher = SpanHasher()
        for name, notices in templates.items():
            for notice in notices:
                words = _word_hashes(notice, hasher)
                grams = window_hashes(words, min(GRAM, len(words)))
                for place in winnow(grams).tolist():
                    self.places[int(grams[place])].append((len(self.names), place))
                self.names.append(name)
                self.words.append(words)
        variants, versions = ({int(_word_hashes(word, hasher)[0]) for word in words} for words in (_VARIANTS, _VERSIONS))
        self.telling = [variants | versions if versions & set(words.tolist()) else variants for words in self.words]
        self.grams = np.array(sorted(self.places), dtype=np.uint64)

    def licenses(self, words: np.ndarray, places: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, str, float]]:
        """(first word, end word, license, coverage) of every notice, given the text's grams that are in the index."""
        anchors: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, gram in zip(places.tolist(), grams.tolist()):
            for template, place in self.places[gram]:
                anchors[template].append((at, place))
        found = []
        for template, own in anchors.items():
            wanted, telling = self.words[template], self.telling[template]
            # A notice with enough coverage shares a fingerprint for every five words of its template; half of that is asked for.
            least = (len(wanted) - 10) / 10
            if len(own) < least:
                continue
            for run in chains(own):
                if len(run) < least:
                    break
                matched, first, end = banded_alignment(wanted, words, run)
                coverage = matched / len(wanted)
                if coverage >= LEAST_COVERAGE and telling & set(words[first:end].tolist()) == telling & set(wanted.tolist()):
                    found.append((first, end, self.names[template], coverage, matched))
        # Where notices overlap, the one with the most words and then the best coverage counts.
        kept: list[tuple[int, int, str, float]] = []
        for first, end, name, coverage, _ in sorted(found, key=lambda one: (-one[4], -one[3], one[0], one[2])):
            if all(end <= a or first >= b for a, b, _, _ in kept):
                kept.append((first, end, name, coverage))
        return sorted(kept)


def license_report(documents: DataFrame, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_licenses, licenses.

    licenses lists every notice in text order: license, coverage (share of the template's words found in order), and the
    UTF-8 byte range from its first to its last word. Null, empty and wordless texts have none.
    """
    templates = templates or TEMPLATES

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hasher = TemplateIndex(templates), SpanHasher()
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, end, data, offsets in text_slices(batch):
                data = lower_ascii(data)
                starts, ends, bounds = find_words(data, offsets, PLAIN_WORD)
                words = hasher.spans(hasher.prefix(data), starts, ends)
                grams = window_hashes(words, GRAM)
                chosen = winnow(grams)
                chosen = chosen[np.isin(grams[chosen], index.grams)]
                owner = np.searchsorted(bounds, chosen, side="right") - 1
                for k in np.unique(owner).tolist():
                    low, high = bounds[k], bounds[k + 1]
                    own = chosen[(owner == k) & (chosen + GRAM <= high)]
                    for a, b, name, coverage in index.licenses(words[low:high], own - low, grams[own]):
                        span = {"start": int(starts[low + a] - offsets[k]), "end": int(ends[low + b - 1] - offsets[k])}
                        found[first + k].append({"license": name, "coverage": coverage, **span})
            kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array([len(own) for own in found], pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_licenses", "licenses"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        report, f"doc_id {kind}, n_licenses long, licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    )

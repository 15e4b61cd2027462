"""Secrets in texts: known formats, and strings whose characters look random.

Long strings without white space are candidates. A window slides over each, its Shannon entropy is kept up to date from
the character that enters and the one that leaves, and the limit depends on the characters the string is made of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind -> (pattern, group that must be long enough, its least length), in the order that spans at one place are listed.
KNOWN_FORMATS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}+"), 0, 24),
}
KINDS = (*KNOWN_FORMATS, "entropy")

WINDOW = 20
#: Class of a candidate's characters -> least entropy (bits a character) of a suspicious window. Digits alone never are.
CLASSES = (
    (re.compile(r"[0-9]+"), float("inf")),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.2),
    (re.compile(r"[a-z]+|[A-Z]+"), 3.9),
    (re.compile(r"[0-9A-Z]+|[0-9a-z]+"), 3.6),
    (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.8),
)
_CANDIDATE = re.compile(rf"[0-9A-Za-z+/_=-]{{{WINDOW},}}+")
#: Words written together: small letters, then capitalised words or capitals. Random letters change case too often for it.
_CAPITALISED = r"(?:[A-Z]++[a-z]{2,}+|An|As|At|By|Id|If|In|Is|It|No|Of|On|Or|To|Up)"
_WORDS = rf"[a-z]*+{_CAPITALISED}*+[A-Z]*+"
#: Long strings that are known to be harmless: capitalised words, UUIDs, paths and dated names.
ALLOWED = re.compile(
    rf"[a-z]*+{_CAPITALISED}++[A-Z]*+"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rf"|(?:{_WORDS}[0-9]{{0,4}}[+/_=-]++)++{_WORDS}[0-9]{{0,4}}"
)
#: Marks of strings that stand in for a secret.
PLACEHOLDER = re.compile(r"EXAMPLE|example|xxxxxx|XXXXXX")
#: Words of a path before a string; they are no part of it.
_PATH = re.compile(r"(?:(?:[A-Z]?[a-z]{2,}|[A-Z]{3,})[/_=-]+)*")

_TERM = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretch(text: str, least: float) -> tuple[int, int] | None:
    """First start and last end of the windows whose entropy is at least ``least``."""
    counts: dict[str, int] = {}
    total, found = 0.0, None
    for end, character in enumerate(text, 1):
        n = counts.get(character, 0)
        counts[character] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if end >= WINDOW:
            if log2(WINDOW) - total / WINDOW >= least:
                found = (found[0] if found else end - WINDOW, end)
            leaving = text[end - WINDOW]
            n = counts[leaving]
            counts[leaving] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    return found


def _uncovered(start: int, end: int, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of start..end that no span of ``known`` (sorted) covers."""
    for low, _, high in known:
        if low < end and start < high:
            yield start, low
            start = high
    yield start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every finding, sorted; positions count characters."""
    found = []
    for number, (pattern, group, least) in enumerate(KNOWN_FORMATS.values()):
        found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = sorted(found)
    for match in _CANDIDATE.finditer(text):
        for start, end in _uncovered(match.start(), match.end(), known):
            value = text[start:end]
            if len(value) < WINDOW or ALLOWED.fullmatch(value):
                continue
            start += _PATH.match(value).end()
            value = text[start:end]
            if len(value) < WINDOW or PLACEHOLDER.search(value):
                continue
            stretch = random_stretch(value, next(least for pattern, least in CLASSES if pattern.fullmatch(value)))
            if stretch:
                found.append((start + stretch[0], len(KNOWN_FORMATS), start + stretch[1]))
    return sorted(found)


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): counts per known format, base_sha256 and spans.

    spans lists all findings as kind:start:end, joined by commas; base_sha256 is the hash of that list without the findings
    by entropy, which skip allowed strings and whatever a known format already covers. Null texts count as empty.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = find_secrets(text.as_py() or "")
                base = [one for one in found if one[1] < len(KNOWN_FORMATS)]
                counts = [sum(one[1] == kind for one in base) for kind in range(len(KNOWN_FORMATS))]
                rows.append((*counts, sha256(_listed(base).encode()).hexdigest(), _listed(found)))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        report, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )

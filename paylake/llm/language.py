"""Language of a text by cross-parsing: the language whose sample explains the text in the fewest phrases.

A suffix automaton of labelled text per language accepts every substring of that text. A new text is read from left to
right; where the match with a language's automaton ends, a phrase ends. Text in the automaton's own language gives long
matches and few phrases (Ziv and Merhav, 1993).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.bytetext import text_slices

#: Characters of labelled text per language that an automaton is built from, and the documents they come from.
SAMPLE_CHARS = 30_000
SAMPLE_DOCUMENTS = 60
UNDETERMINED = "und"
_SEGMENT = 256
_ALPHABET = 64


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions (state x symbol, -1 where no match goes on) of the automaton of all substrings; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state != -1:
            target = following[state][symbol]
            if length[target] != length[state] + 1:
                clone = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state != -1 and following[state].get(symbol) == target:
                    following[state][symbol] = clone
                    state = link[state]
                link[target] = target = clone
            link[new] = target
        last = new
    table = np.full((len(following), _ALPHABET), -1, dtype=np.int32)
    for state, moves in enumerate(following):
        table[state, list(moves)] = list(moves.values())
    return table


class CrossParser:
    """Phrase counts of texts against every language of ``samples`` (language -> text)."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        # Each language has symbols of its own; 0 stands for a character that its sample lacks, which ends every phrase. A
        # script of many characters shares the symbols among them, the commonest ones apart.
        self._symbols = np.zeros((len(self.languages), 0x110000), dtype=np.uint8)
        self._letters = np.zeros(0x110000, dtype=bool)
        for code in range(0x110000):
            self._letters[code] = chr(code).isalpha()
        tables = []
        for name, own in zip(self.languages, self._symbols):
            text = samples[name].lower()
            for rank, (character, _) in enumerate(Counter(text).most_common()):
                for written in {character, character.upper()}:
                    if len(written) == 1:
                        own[ord(written)] = 1 + rank % (_ALPHABET - 1)
            tables.append(suffix_automaton(own[[ord(c) for c in text]].tolist()))
        # A longer sample gives longer matches of any text; phrases times the logarithm of its length compare fairly.
        self._weights = np.log2([len(samples[name]) + 2 for name in self.languages])
        self._roots = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32)
        self._moves = np.concatenate([np.where(table >= 0, table + root, -1) for table, root in zip(tables, self._roots)]).ravel().astype(np.int32)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Normalised phrases (text x language) and whether each text has a letter, for UTF-8 ``data``."""
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
        bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        lettered = np.concatenate([[0], np.cumsum(self._letters[codes])])
        symbols = self._symbols[:, codes]
        # Texts are cut into segments that are parsed side by side; each cut adds one phrase at most, for all languages alike.
        pieces = -(-np.diff(bounds) // _SEGMENT)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        start = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * _SEGMENT
        size = np.minimum(bounds[owner + 1] - start, _SEGMENT)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        roots = self._roots[:, None].astype(np.int64)
        state = np.broadcast_to(roots, (len(roots), len(owner))).copy()
        count = np.zeros(state.shape, dtype=np.int32)
        for step in range(int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(-size, -step, side="left"))
            symbol = symbols[:, start[:active] + step]
            moved = self._moves[state[:, :active] * _ALPHABET + symbol]
            ended = moved < 0
            count[:, :active] += ended
            again = self._moves[roots * _ALPHABET + symbol]
            state[:, :active] = np.where(ended, np.where(again < 0, roots, again), moved)
        total = np.stack([np.bincount(owner, weights=row, minlength=len(pieces)) for row in count], axis=1)
        return total * self._weights, lettered[bounds[1:]] > lettered[bounds[:-1]]


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of text per language from ``labelled`` (doc_id, text, lang).

    Documents are drawn by a hash of their id at a rate that gives about SAMPLE_DOCUMENTS per language. A long text gives a
    stretch that begins anywhere in it.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = labelled.groupBy("lang").count()
    drawn = labelled.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < SAMPLE_DOCUMENTS * 1_000_000
    )
    stretch = SAMPLE_CHARS // 20
    begin = 1 + F.pmod(F.xxhash64(F.lit("begin"), "doc_id"), F.greatest(F.length("text") - stretch, F.lit(0)) + 1).cast("int")
    rows = drawn.select("lang", "doc_id", F.col("text").substr(begin, F.lit(stretch)).alias("text")).collect()
    texts: dict[str, dict[str, None]] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["doc_id"])):
        texts.setdefault(row["lang"], {})[row["text"]] = None
    return {name: "\n".join(own)[:SAMPLE_CHARS] for name, own in texts.items()}


def detect_languages(documents: DataFrame, samples: dict[str, str], *keep: Column) -> DataFrame:
    """doc_id, the ``keep`` columns, lang_pred and score for every row of ``documents`` (doc_id, text).

    The whole text is parsed. score compares the winner's phrases with the runner-up's: 0.5 is a tie (the first language in
    code-point order then wins), near 1 a clear case. Texts that are null or have no letter are ``und`` with
    score 0, as is every text when there is no sample.
    """
    picked = documents.select("doc_id", *keep, F.col("text").cast("string").alias("text"))
    if not samples:
        return picked.drop("text").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    names = picked.columns[:-1]

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(samples)
        for batch in batches:
            languages, scores = [], []
            for _, _, data, offsets in text_slices(batch):
                counts, lettered = parser.phrases(data, offsets)
                order = np.argsort(counts, axis=1, kind="stable")
                best = np.take_along_axis(counts, order[:, :1], axis=1)[:, 0] + 1
                second = np.take_along_axis(counts, order[:, 1:2], axis=1)[:, 0] + 1 if counts.shape[1] > 1 else best
                languages += [parser.languages[k] if has else UNDETERMINED for k, has in zip(order[:, 0], lettered)]
                scores.append(np.where(lettered, second / (best + second), 0.0))
            scored = pa.array(np.concatenate(scores) if scores else np.empty(0))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(languages, pa.string()), scored], [*names, "lang_pred", "score"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in picked.schema.fields[:-1])
    return picked.mapInArrow(detect, f"{schema}, lang_pred string, score double")

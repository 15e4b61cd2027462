"""Surrogates for personal data: every detected entity gets a keyed replacement of its own kind.

Emails, phone, card, account and id numbers, network addresses and names after a title are replaced by values of the same
type: digits stay in the written format, names keep script, gender and capitals, a card number keeps whether its check
digit holds, and an account number stays valid. The replacement depends only on the key and the entity, so an entity reads the same in all documents.
A corpus-wide check redraws replacements that two entities share or that are real entities themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paylake.llm.worktables import unused_name, work_table

_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|госпожа|г-жа|κυρία"
_MALE = "Mr|Herr|Monsieur|Señor|Sr|Signor|господин|г-н|κύριος"
_ANY_GENDER = "Dr|Prof|Doctor|Professor|Docteur|Doktor"
_NAME = re.compile(r"[^\W\d_]++(?:['’-][^\W\d_]++)*+")
_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

#: Possessive quantifiers keep the search linear in long runs without white space.
_ENTITY = re.compile(
    rf"(?P<email>{_EMAIL})"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\+\d{1,3}[ .-]?(?:\(0\) ?)?\d(?:[ .-]?\d{2}){4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?P<gap3>[ .-])\d{3}(?P=gap3)\d{4}|0\d{2,4} \d{3,4} \d{3,4})(?!\w))"
    r"|(?P<id>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])(?:\d{15,16}|\d{4}(?P<gap4>[ -])\d{4}(?P=gap4)\d{4}(?P=gap4)\d{4}|\d{4}(?P<gap6>[ -])\d{6}(?P=gap6)\d{5})(?![\w-]))"
    r"|(?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))"
    r"|(?P<account>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<address6>(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:]))"
    rf"|(?P<title>(?<!\w)(?:(?P<female>{_FEMALE})|(?P<male>{_MALE})|{_ANY_GENDER})\.?[ ])"
)
_AT_EMAIL = re.compile(_EMAIL)
_TITLES = frozenset(f"{_FEMALE}|{_MALE}|{_ANY_GENDER}".split("|"))
#: Words of a name that are taken after a title, at most.
_NAME_WORDS = 3

#: No entity crosses a line, and only lines with one of these signs or titles can hold one.
_LINE = re.compile(r"[^\n]++")
_SIGN = re.compile(r"[\d@]")
_TITLE = re.compile(f"{_FEMALE}|{_MALE}|{_ANY_GENDER}")

#: Syllables that names are built from, by script: beginnings, then female, male and family endings.
_SYLLABLES = {
    "latin": ("ma le ro ni sa ka ti el an be da mi jo lu re vi no ha".split(), "na ria line issa".split(), "ron vid las ton".split(), "berg mann field ley".split()),
    "cyrillic": ("ма ле ро ни са ка ти ва ан бе да ми".split(), "на рия лина са".split(), "рон вид слав тон".split(), "енко ский ович ин".split()),
    "greek": ("μα λε ρο νι σα κα τι ελ αν βε δα μι".split(), "να ρια λινα σα".split(), "ρων δης τας νος".split(), "ιδης ακης ου πουλος".split()),
}
#: A given name after a title that tells no gender is of kind "given".
_NAME_KINDS = ("female", "male", "family", "given")


def _script(word: str) -> str:
    first = ord(word[0])
    return "greek" if 0x370 <= first < 0x400 else "cyrillic" if 0x400 <= first < 0x530 else "latin"


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    back = [int(digit) for digit in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in back[1::2])) % 10 == 0


def _account_holds(value: str) -> bool:
    """Whether the check digits of an account number (IBAN) hold."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _is_address(value: str) -> bool:
    try:
        return bool(IPv6Address(value))
    except ValueError:
        return False


def _titled_name(text: str, start: int, stop: int) -> list[tuple[int, int]]:
    """Places of the name's words from ``start`` on: capitalised words that are neither titles nor the start of an email."""
    words: list[tuple[int, int]] = []
    while len(words) < _NAME_WORDS:
        word = _NAME.match(text, start, stop)
        if not word or not word[0][0].isupper() or word[0] in _TITLES or _AT_EMAIL.match(text, start, stop):
            break
        possessive = word[0].endswith(("'s", "’s"))
        words.append((word.start(), word.end() - 2 * possessive))
        if possessive or text[word.end() : word.end() + 1] != " ":
            break
        start = word.end() + 1
    return words


def _further_mentions(text: str, found: list[tuple[str, str, int, int]]) -> list[tuple[str, str, int, int]]:
    """Entities for the capitalised words outside ``found`` that are a name in it. A family name goes before a given name."""
    names = {value: kind for kind, value, _, _ in sorted(found, key=lambda one: one[0] == "family") if kind in _NAME_KINDS and len(value) > 1}
    if not names:
        return []
    mentions, ends = [], [0, *(end for _, _, _, end in found)]
    for begin, stop in zip(ends, [*(start for _, _, start, _ in found), len(text)]):
        for match in _NAME.finditer(text, begin, stop):
            word = match[0].removesuffix("'s").removesuffix("’s")
            if word[0].isupper() and word.lower() in names:
                mentions.append((names[word.lower()], word.lower(), match.start(), match.start() + len(word)))
    return mentions


def find_entities(text: str) -> list[tuple[str, str, int, int]]:
    """(kind, value, start, end) of every entity, in text order; value is the same however the entity is written.

    A name counts after a title, and then wherever the text mentions it again.
    """
    found = []
    for line in _LINE.finditer(text):
        at, stop = line.span()
        if not _SIGN.search(text, at, stop) and not _TITLE.search(text, at, stop):
            continue
        while match := _ENTITY.search(text, at, stop):
            at = match.end()
            if match["title"] is None:
                kind = next(k for k in ("email", "phone", "id", "card", "address", "account", "address6") if match[k] is not None)
                value = match[0].lower() if kind in ("email", "address6") else match[0].replace(" ", "") if kind in ("address", "account") else re.sub(r"\D", "", match[0])
                if (kind == "account" and not _account_holds(value)) or (kind == "address6" and not _is_address(value)):
                    # Nothing inside was searched yet.
                    at = match.start() + 1
                    continue
                found.append((kind, value, match.start(), match.end()))
                continue
            words = _titled_name(text, at, stop)
            for place, (start, end) in enumerate(words):
                kind = "family" if place == len(words) - 1 else "female" if match["female"] else "male" if match["male"] else "given"
                found.append((kind, text[start:end].lower(), start, end))
                at = end
    return sorted(found + _further_mentions(text, found), key=lambda one: one[2])


class _Draws:
    """A stream of numbers that depends on the key, the entity and the attempt."""

    def __init__(self, key: bytes, *parts: object) -> None:
        seed = "\0".join(map(str, parts)).encode()
        self._next = lambda block: blake2b(seed + b"\0%d" % block, key=key, digest_size=64).digest()
        self._block, self._bytes = 0, b""

    def below(self, limit: int) -> int:
        if len(self._bytes) < 4:
            self._bytes, self._block = self._next(self._block), self._block + 1
        value, self._bytes = int.from_bytes(self._bytes[:4], "big"), self._bytes[4:]
        return value % limit

    def like(self, text: str) -> str:
        """Letters for letters and digits for digits."""
        return "".join(chr(97 + self.below(26)) if c.isalpha() else str(self.below(10)) if c.isdigit() else c for c in text)


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """Replacement value of an entity; each further attempt draws another one."""
    draw = _Draws(key, kind, value, attempt)
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{draw.like(local)}@{_Draws(key, 'domain', domain, attempt).like('aaaaa9')}.example.org"
    if kind == "address":
        # 240.0.0.0/4 is reserved, so no replacement names a real host.
        return ".".join(str(draw.below(limit) + low) for limit, low in ((16, 240), (256, 0), (256, 0), (254, 1)))
    if kind == "address6":
        # 2001:db8::/32 is kept for documentation.
        return "2001:db8:" + ":".join(f"{draw.below(65536):x}" for _ in range(6))
    if kind == "account":
        body = "".join(draw.like(c).upper() for c in value[4:])
        rest = int("".join(str(int(c, 36)) for c in body + value[:2] + "00")) % 97
        return f"{value[:2]}{98 - rest:02d}{body}"
    if kind in _NAME_KINDS:
        starts, *ends = _SYLLABLES[_script(value)]
        ends.append(ends[0] + ends[1])
        middle = "".join(starts[draw.below(len(starts))] for _ in range(2 + attempt // 4))
        endings = ends[_NAME_KINDS.index(kind)]
        return middle + endings[draw.below(len(endings))]
    if kind == "card":
        body = value[0] + draw.like(value[1:-1])
        fitting = [d for d in "0123456789" if _luhn(body + d) == _luhn(value)]
        return body + fitting[draw.below(len(fitting))]
    kept = max(0, len(value) - 10) if kind == "phone" else 0
    first = "9" if kind == "id" else str(2 + draw.below(8))
    return value[:kept] + first + draw.like(value[kept + 1 :])


def _written(kind: str, value: str, original: str) -> str:
    """The replacement in the format of the original."""
    if kind in ("phone", "id", "card", "account"):
        signs = iter(value)
        return "".join(next(signs) if c.isdigit() or (kind == "account" and c != " ") else c for c in original)
    if kind in _NAME_KINDS:
        return value.upper() if original.isupper() and len(original) > 1 else value[0].upper() + value[1:]
    return value.upper() if kind == "email" and original.isupper() else value


def _redrawn(entities: DataFrame, key: bytes, rounds: int = 64) -> DataFrame:
    """(kind, value, attempt) of the entities whose first replacement could not stay.

    Each round draws for the entities that are still without a replacement. One that nobody has, and that is no real value
    itself, goes to the first entity that drew it and stays with it."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("kind", "value", "attempt")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([surrogate(*row, key) for row in rows], pa.string())], [*batch.schema.names, "new"])

    waiting = entities.select("kind", "value", F.lit(0).alias("attempt"))
    taken, redrawn = entities.select("kind", F.col("value").alias("new")), waiting.where("false")
    for _ in range(rounds):
        drawn = work_table(waiting.mapInArrow(draw, "kind string, value string, attempt int, new string"), "surrogates")
        free = drawn.join(taken, ["kind", "new"], "left_anti")
        settled = work_table(free.groupBy("kind", "new").agg(F.min("value").alias("value"), F.first("attempt").alias("attempt")), "settled")
        redrawn = redrawn.unionByName(settled.where("attempt > 0").select("kind", "value", "attempt"))
        taken = taken.unionByName(settled.select("kind", "new"))
        waiting = work_table(drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value", (F.col("attempt") + 1).alias("attempt")), "waiting")
        if waiting.isEmpty():
            return redrawn
    raise RuntimeError("replacements still clash; too many entities of one kind for its format")


def _one_kind_each(mentions: DataFrame) -> DataFrame:
    """(kind, value, used): the kind that an entity is replaced as. A name has one in the whole corpus, the commonest one, so that
    "Mr John" and "Mr John Smith" stay the same John."""
    counted = mentions.groupBy("kind", "value").agg(F.count("*").alias("mentions"))
    is_name = F.col("kind").isin(*_NAME_KINDS)
    # Equally common kinds go by the alphabet; a given name of unknown gender gives way.
    rank = F.struct(F.col("kind") != "given", "mentions", "kind")
    names = counted.where(is_name).groupBy("value").agg(F.max(rank).getField("kind").alias("used"))
    return counted.where(is_name).join(names, "value").select("kind", "value", "used").unionByName(
        counted.where(~is_name).select("kind", "value", F.col("kind").alias("used")))


def with_surrogates(documents: DataFrame, key: str, count_column: str | None = None) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; other columns stay as they are.

    ``key`` decides all replacements: keep it secret, and use the same one to get the same replacements again.
    ``count_column`` adds the number of replaced entities, with an underscore behind its name if there is such a column. Two different entities never share a replacement, and no
    replacement is an entity of the corpus. Null and empty texts stay as they are. Repeated rows change alike.
    """
    secret = blake2b(key.encode()).digest()
    count_column = count_column and unused_name(documents, count_column)
    entity_doc, entity_changes = unused_name(documents, "entity_doc"), unused_name(documents, "entity_changes")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {
                (doc, kind, value)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for kind, value, _, _ in find_entities(text or "")
            }
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], ["doc_id", "kind", "value"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    mentions = work_table(documents.select("doc_id", "text").mapInArrow(collect, f"doc_id {id_type}, kind string, value string"), "mentions")
    kinds = work_table(_one_kind_each(mentions), "entity-kinds")
    redrawn = _redrawn(kinds.select(F.col("used").alias("kind"), "value").distinct(), secret)
    changed = kinds.join(redrawn.withColumnRenamed("kind", "used"), ["used", "value"], "left").where("attempt > 0 or used <> kind")
    changed = changed.select("kind", "value", F.struct("kind", "value", "used", F.coalesce("attempt", F.lit(0)).alias("attempt")).alias("change"))
    changes = mentions.join(changed, ["kind", "value"]).groupBy(F.col("doc_id").alias(entity_doc)).agg(F.collect_set("change").alias(entity_changes))
    changes = work_table(changes, "redrawn")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), []
            for row, (text, redraws) in enumerate(zip(texts, batch.column(entity_changes).to_pylist())):
                found = find_entities(text or "")
                counts.append(len(found))
                if not found:
                    continue
                drawn = {(r["kind"], r["value"]): (r["used"], r["attempt"]) for r in redraws or []}
                parts, end = [], 0
                for kind, value, start, stop in found:
                    used, attempt = drawn.get((kind, value), (kind, 0))
                    new = surrogate(used, value, attempt, secret)
                    parts += [text[end:start], _written(kind, new, text[start:stop])]
                    end = stop
                texts[row] = "".join([*parts, text[end:]])
            columns = [pa.array(texts, batch.schema.field("text").type) if name == "text" else batch.column(name) for name in own]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(counts, pa.int64())] if count_column else [])], names)

    own = documents.columns
    names = [*own, *([count_column] if count_column else [])]
    joined = documents.join(changes, F.col("doc_id").eqNullSafe(F.col(entity_doc)), "left").drop(entity_doc)
    added = [StructField(count_column, LongType())] if count_column else []
    return joined.mapInArrow(replace, StructType([*documents.schema.fields, *added]))

"""Finding personal data in texts, also where it is disguised.

Plain mail addresses, IP addresses, card and phone numbers are matched on the text
as it is.  Then two transducers rewrite the text: one turns look-alike characters
into the ASCII characters that they imitate, the other turns spelled digits and
words like "at" and "dot" into what they stand for.  Both remember what they
replaced, so whatever is found in the rewritten text is led back to the
characters of the source.

Every pattern takes time in proportion to the text, however it is made up.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters whose words are looked at together.
STRETCH = 1 << 20

#: Cyrillic and Greek letters and the Latin letters that they look like.
LOOKALIKES = dict(zip("авеіјкмнорсѕтухһԁԛԝАВЕІЈКМНОРСЅТУХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "abeijkmhopcstyxhdqwABEIJKMHOPCSTYXaikvopuABEZHIKMNOPTYX"))

#: Marks that stand for a dot or a hyphen, and characters that show nothing.
MARKS = {"·": ".", "•": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-"}
UNSEEN = "­​‌‍⁠﻿"

#: Digits from 0 as English, French, German and Spanish spell them.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(digit) for words in SPELLED for digit, word in enumerate(words.split())}


def _imitations() -> dict[int, str]:
    """Characters that imitate an ASCII character: digits of all scripts, wide and ornate letters, look-alikes."""
    table = {}
    for code in range(128, 0x20000):
        c = chr(code)
        plain = str(unicodedata.decimal(c)) if unicodedata.decimal(c, None) is not None else unicodedata.normalize("NFKC", c)
        if len(plain) == 1 and plain.isascii():
            table[code] = plain
    return table | {ord(c): plain for c, plain in (LOOKALIKES | MARKS).items()}


IMITATIONS = _imitations()
HIDDEN = re.compile(f"[{UNSEEN}]+")
NOTHING = re.compile("(?!)")

#: Words that tell of a disguise when two stand together, or one next to a number.
DOT_WORDS, AT_WORDS = frozenset(["dot", "point", "punkt", "punto"]), frozenset(["at", "arroba", "arobase"])
TELLING = DOT_WORDS | {"plus", *DIGITS}

_DIGIT = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
_AT, _DOT = (f"(?:{'|'.join(sorted(words))})" for words in (AT_WORDS, DOT_WORDS))
_BOXED = r"[ \t]{0,3}[\[({<][ \t]{0,3}%s[ \t]{0,3}[\])}>][ \t]{0,3}"

#: Disguises by what they stand for.  A bare "at" counts only before a name with a spelled dot.
DISGUISES = re.compile(
    rf"(?P<digits>\b{_DIGIT}(?:[ \t-]{_DIGIT})*+\b)"
    rf"|(?P<plus>\bplus[ \t]{{1,3}}(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<at>{_BOXED % f'(?:{_AT}|@)'}"
    rf"|(?<=[a-z0-9])[ \t]{{1,3}}{_AT}[ \t]{{1,3}}(?=[a-z0-9.-]{{1,200}}+(?:[ \t]{{1,3}}{_DOT}[ \t]|{_BOXED % _DOT})))"
    rf"|(?P<dot>{_BOXED % rf'(?:{_DOT}|\.)'}|(?<=[a-z0-9])[ \t]{{1,3}}{_DOT}[ \t]{{1,3}}(?=[a-z0-9]))"
    r"|(?P<letters>(?<=[0-9])[oil]{1,4}(?=[0-9]))",
    re.IGNORECASE,
)

#: Disguises that can be told without looking at words.
BOXED_OR_MIXED = re.compile(rf"[\[({{<][ \t]{{0,3}}(?:{_AT}|{_DOT}|[@.])[ \t]{{0,3}}[\])}}>]|[0-9][oil]{{1,4}}[0-9]", re.IGNORECASE)

#: What makes "shop at example dot com" an address: a word for mail before it.
MAIL_WORD = re.compile(r"\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt|address|adresse)\b", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _sound(kind: str, match: str) -> bool:
    """Whether a match has the numbers that its kind needs."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    return 10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and _luhn(digits)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all personal data written plainly; matches of one kind don't overlap."""
    found = [(*span, "email") for span in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if _sound(kind, m[0])]
    return found


def _may_spell(text: str) -> bool:
    """Whether :data:`DISGUISES` might reveal something: a quick look at the words, a stretch at a time."""
    if BOXED_OR_MIXED.search(text):
        return True
    for at in range(0, len(text), STRETCH):
        part = text[at : at + STRETCH + 200].lower()
        for mark in "-.,;:()+":
            part = part.replace(mark, " ")
        words = part.split()
        telling = np.fromiter(map(TELLING.__contains__, words), bool, len(words))
        if not telling.any():
            continue
        near = telling | np.fromiter(map(str.isdigit, words), bool, len(words))
        if (telling[1:] & near[:-1]).any() or (near[1:] & telling[:-1]).any():
            return True
        if not DOT_WORDS.isdisjoint(words) and ("@" in text or not AT_WORDS.isdisjoint(words)):
            return True
    return False


class Rewriting:
    """A text with the matches of a pattern replaced, which knows where each part came from."""

    def __init__(self, source: str, pattern: re.Pattern, replace: Callable[[re.Match], str]):
        self.starts, self.ends, self.came_from = [], [], []
        parts, copied, size = [], 0, 0
        for m in pattern.finditer(source):
            new = replace(m)
            size += m.start() - copied
            parts += [source[copied : m.start()], new]
            self.starts.append(size)
            size += len(new)
            self.ends.append(size)
            self.came_from.append(m.span())
            copied = m.end()
        self.text = "".join(parts) + source[copied:]

    def _place(self, at: int, side: int) -> int:
        i = bisect_right(self.starts, at) - 1
        if i < 0:
            return at + side
        if at < self.ends[i]:
            return self.came_from[i][side]
        return at - self.ends[i] + self.came_from[i][1] + side

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The part of the source that became this part of the text."""
        return self._place(start, 0), self._place(end - 1, 1)


def _meaning(m: re.Match) -> str:
    if m.lastgroup == "digits":
        return "".join(DIGITS[word] for word in re.split("[ \t-]", m[0].lower()))
    if m.lastgroup == "letters":
        return m[0].lower().translate({ord("o"): "0", ord("i"): "1", ord("l"): "1"})
    return {"plus": "+", "at": "@", "dot": "."}[m.lastgroup]


def _is_address(source: str, start: int, found: str) -> bool:
    """Whether an address with a bare "at" is meant as one: "shop at example dot com" is not."""
    local = found.split("@")[0]
    return not local.isalpha() or MAIL_WORD.search(source, max(0, start - 40), start) is not None


def disguised_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Personal data found only after undoing disguises, as spans of ``text``.

    Spans that overlap plain ones of their kind are left out.
    """
    ascii_text = text if text.isascii() else text.translate(IMITATIONS)
    shown = Rewriting(ascii_text, HIDDEN, lambda m: "")
    read = Rewriting(shown.text, DISGUISES if _may_spell(shown.text) else NOTHING, _meaning)
    if read.text == text:
        return []
    taken, found = {kind: sorted(span[:2] for span in plain if span[2] == kind) for kind in KINDS}, []
    for start, end, kind in plain_spans(read.text):
        a, b = shown.source_span(*read.source_span(start, end))
        before = bisect_right(taken[kind], (b - 1, len(text)))
        if text[a:b] == read.text[start:end] or before and taken[kind][before - 1][1] > a:
            continue
        bare = kind == "email" and re.search(rf"[ \t]{_AT}[ \t]", text[a:b], re.IGNORECASE)
        if not bare or _is_address(text, a, read.text[start:end]):
            found.append((a, b, kind))
    return found


def find_personal_data(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, found)`` of the ``text`` of every row; null and empty texts have none.

    ``found`` lists ``(kind, start, end, disguised)`` by start and kind, with offsets
    in characters, end exclusive.  Repeated rows are searched alike, and other
    columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def search(text: str) -> list[tuple]:
        plain = plain_spans(text)
        spans = [(s, KINDS.index(k), e, False) for s, e, k in plain] + [(s, KINDS.index(k), e, True) for s, e, k in disguised_spans(text, plain)]
        return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(spans)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part.column("text").cast(pa.binary())
                found = [search(t.as_py().decode("utf-8", "replace")) if t.is_valid else [] for t in texts]
                yield pa.record_batch([part.column("id"), pa.array(found, pa.list_(span))], ["id", "found"])

    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, found array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_column)


def document_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document.

    Returns ``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    n_disguised)``.  The first counts and the checksum are of plain data, ``spans``
    also lists what was disguised, as ``kind:start:end`` joined by commas.
    """
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"))

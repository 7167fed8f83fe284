"""Personal data in texts, also where it is disguised, with exact source offsets.

Four kinds are found by plain patterns: e-mail and IP addresses, card numbers
that pass their checksum, and phone numbers. A second look reads a normalised
copy: letters and digits that only look like ASCII become ASCII, invisible
characters go, spelled digits become digits, and "(at)" or "dot" become signs.
Each character of the copy knows the source characters it came from, so what is
found there is reported, and can be masked, in the original text.

Nulls and edge cases: a null or empty text has no spans and stays as it is;
repeated rows are handled alike; texts are read whole, in linear time; extra
columns pass through masking.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An IP address lies in a run of digits and dots; looking only there keeps long runs of digits linear.
NUMBERS = re.compile(r"[0-9][0-9.]*")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> list[Span]:
    """From each at sign back over the name and on over the domain."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        name = at
        while name > done and text[name - 1] in LOCAL_PART:
            name -= 1
        domain = DOMAIN.match(text, at + 1) if name < at else None
        if domain:
            found.append((name, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def ips(text: str) -> list[Span]:
    found = []
    for run in NUMBERS.finditer(text):
        if run[0].count(".") >= 3:
            for m in IP.finditer(run[0]):
                if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups()):
                    found.append((run.start() + m.start(), run.start() + m.end()))
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def cards(text: str) -> list[Span]:
    found = []
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(m.span())
    return found


def phones(text: str) -> list[Span]:
    return [m.span() for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]


FINDERS = {"email": emails, "ip": ips, "card": cards, "phone": phones}

#: Characters that look like ASCII letters, digits or signs, each with its double.
LOOKALIKES = dict(zip("аАвВеЕкКмМнНоОрРсСтТуУхХіІјЈѕЅԁԛԝαοΟρΑΒΕΖΗΙΚΜΝΡΤΥΧνı", "aABBeEkKMMHHoOpPcCTTyYxXiIjJsSdqwaoOpABEZHIKMNPTYXvi", strict=True))
#: Full-width forms of the printable ASCII characters, digits of other scripts, dots and dashes.
DOUBLES = str.maketrans(
    LOOKALIKES
    | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
    | {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
    | dict.fromkeys("․‧。｡", ".") | dict.fromkeys("‐‑‒–−", "-") | {"﹫": "@", " ": " "}
)
INVISIBLE = "­​‌‍⁠﻿"

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = f"(?:{'|'.join(DIGIT_WORDS)}|[0-9]+)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
#: Ends of domain names after which a plain "at" counts as a sign whatever stands between; before others, "at the dot there" is prose.
_ENDINGS = "com|org|net|edu|gov|info|io|co|eu|uk|us|de|fr|es|it|nl|ch|at"
#: Other ends: those of countries, which have two letters, and general ones that aren't everyday words.
_OTHER_ENDINGS = (
    "(?!(?:ah|an|eh|go|he|hi|if|oh|ok|on|or|ox|up|we)\\b)[a-z]{2}|aero|app|asia|biz|blog|cat|coop|dev|gmbh|int|jobs|llc|ltd|mil|mobi|museum|name|"
    "online|post|pro|shop|site|tech|tel|travel|website|wiki|xxx|xyz"
)
_PROSE = "the|a|an|this|that|each|every|any|some|one|no|another|which|what|my|your|his|her|its|our|their|first|last|next|polka|quantum"
_DOMAIN = rf"(?:[a-z0-9-]+{_DOT})+(?:{_ENDINGS})\b|(?!(?:{_PROSE}){_DOT})(?:[a-z0-9-]+{_DOT})+(?:{_OTHER_ENDINGS})\b"
_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
#: Digits between dots, as in IP addresses; the bound keeps long lists of numbers linear.
_PART = rf"(?:{_WORD}(?:[\s,-]+{_DIGIT}\b){{0,9}}|[0-9]+)\b"
#: What the copy rewrites: invisible characters, bracketed or spelled signs, spelled digits in runs of three or more, beside dots or at the end of a number.
DISGUISE = re.compile(
    rf"(?P<gone>[{INVISIBLE}]+)"
    rf"|(?P<at>(?<!\s)\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<=\w)\s+at\s+(?={_DOMAIN}))"
    rf"|(?P<dot>(?<=\w){_DOT}(?=\w))"
    rf"|(?P<plus>\bplus\s+(?={_DIGIT}\b))"
    rf"|(?P<dotted>\b{_PART}(?:(?:{_DOT}|\.){_PART})+)"
    rf"|(?P<digits>\b{_WORD}(?:[\s,-]+{_DIGIT}\b){{2,}}|(?<=[0-9][ -]){_WORD}(?:[ -]{_WORD}\b|(?=[.,;:!?)]|\s*$)))",
    re.IGNORECASE,
)
DIGIT_OR_DOT = re.compile(rf"(?P<dot>(?<!\s){_DOT}|\.)|{_DIGIT}", re.IGNORECASE)
ODD_CHARACTER = re.compile(f"[{INVISIBLE}{re.escape(''.join(map(chr, DOUBLES)))}]")
BRACKETED_SIGN = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]", re.IGNORECASE)

PLUS = re.compile(rf"\bplus\s+{_DIGIT}\b")


@lru_cache
def _spelled(words: tuple[str, ...]) -> re.Pattern:
    any_of = "|".join(words)
    return re.compile(rf"(?:{any_of})(?:[\s,-]+|\.)(?:{any_of}|[0-9])|[0-9][. -](?:{any_of})")


def may_hide(text: str) -> bool:
    """A quick look at the whole text for anything that the normalised copy would rewrite."""
    if not text.isascii() and ODD_CHARACTER.search(text):
        return True
    if any(c in text for c in "[({<") and BRACKETED_SIGN.search(text):
        return True
    lowered = text.lower()
    if "dot" in lowered and re.search(r"\sdot\s", lowered):
        return True
    if "plus" in lowered and PLUS.search(lowered):
        return True
    words = tuple(w for w in DIGIT_WORDS if w in lowered)
    return bool(words) and _spelled(words).search(lowered) is not None


def normalised(text: str) -> tuple[str, list[int], list[int]]:
    """The rewritten text, and for each of its characters where its source starts and ends."""
    plain = text.translate(DOUBLES)
    parts: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def copy(a: int, b: int) -> None:
        parts.append(plain[a:b])
        starts.extend(range(a, b))
        ends.extend(range(a + 1, b + 1))

    done = 0
    for m in DISGUISE.finditer(plain):
        copy(done, m.start())
        kind = m.lastgroup
        if kind in ("digits", "dotted"):
            for word in DIGIT_OR_DOT.finditer(m[0]):
                if word["dot"] or word[0].lower() in DIGIT_WORDS:
                    parts.append("." if word["dot"] else DIGIT_WORDS[word[0].lower()])
                    starts.append(m.start() + word.start())
                    ends.append(m.start() + word.end())
                else:
                    copy(m.start() + word.start(), m.start() + word.end())
        elif kind != "gone":
            parts.append({"at": "@", "dot": ".", "plus": "+"}[kind])
            starts.append(m.start())
            ends.append(m.end())
        done = m.end()
    copy(done, len(plain))
    return "".join(parts), starts, ends


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Undisguised identifiers by kind, each list in order."""
    return {kind: find(text) for kind, find in FINDERS.items()}


def all_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """The plain spans and those of the normalised copy that reach beyond each plain span of the kind."""
    if not may_hide(text):
        return plain
    copy, starts, ends = normalised(text)
    out = {}
    for kind, known in plain.items():
        taken = list(known)
        for a, b in FINDERS[kind](copy):
            span = (starts[a], ends[b - 1])
            if not any(s <= span[0] and span[1] <= e for s, e in known):
                taken.append(span)
        out[kind] = sorted(taken)
    return out


def as_text(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def masked(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names them all."""
    parts, done = [], 0
    for a, b, kind in sorted((a, b, kind) for kind in KINDS for a, b in spans[kind]):
        if a >= done:
            parts += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, b)
    return "".join(parts) + text[done:]


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for value in batch.column(1):
            text = value.as_py() or ""
            plain = plain_spans(text)
            row = [len(plain[k]) for k in KINDS] + [hashlib.sha256(as_text(plain).encode()).hexdigest(), as_text(all_spans(text, plain))]
            for column, x in zip(columns, row, strict=True):
                column.append(x)
        arrays = [pa.array(c, pa.int64() if k < 4 else pa.string()) for k, c in enumerate(columns)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def private_spans(docs: DataFrame) -> DataFrame:
    """Per document the counts of plain spans, a digest of them, and all spans."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, FOUND)


def masked_documents(docs: DataFrame) -> DataFrame:
    """The documents with all personal data masked in their text; `n_chars`, if there, follows the new text."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                texts.append(text and masked(text, all_spans(text, plain_spans(text))))
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(mask, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all documents, disguised ones included."""
    return private_spans(read_table(spark, data_dir, "documents"))

"""Personal data in texts, plain or disguised.

Identifiers are looked for in the text as it is and in a normalised copy, in which
look-alike letters, spelled digits and "at" and "dot" are put back. The
normalisation keeps, for every piece it rewrote, where that came from, so spans
found in the copy are reported as positions in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import free_name

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number is looked at from its first digit only, and never given back in part: long ones cost no more than their length.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαοερνικΑΒΕΖΗΙΚΜΝΟΡΤΧ", "aeopcyxijsdhlABEKMHOPCTXIJSaoepvikABEZHIKMNOPTX", strict=True))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
#: Fewer spelled digits in a row than this are mostly ordinary language; they count only as part of a number.
LEAST_SPELLED = 7

_DIGIT = "|".join(DIGIT_WORDS)
_SPELLED = rf"\b(?=[efnopstz])(?:plus[\s-]+)?(?:(?:{_DIGIT})[\s-]++){{{LEAST_SPELLED - 1},}}(?:{_DIGIT})\b"
#: Without brackets, "at" or "dot" alone counts only ahead of one of these.
_DOMAIN_ENDS = "com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu"
_SPELLED_DOT = r"\s++dot\s++"
_HOST = rf"[a-z0-9-]+(?:(?:{_SPELLED_DOT}|\.)[a-z0-9-]+){{0,3}}?(?:{_SPELLED_DOT}|\.)(?:{_DOMAIN_ENDS})\b|[a-z0-9-]+\s*+[\[({{<]\s*+dot\b"
_AT = rf"\s*+[\[({{<]\s*+at\s*+[\])}}>]\s*+|(?<=[a-z0-9])(?P<bare>\s++at\s++)(?={_HOST})"
_DOT = rf"\s*+[\[({{<]\s*+dot\s*+[\])}}>]\s*+|(?<=[a-z0-9]){_SPELLED_DOT}(?=(?:[a-z0-9-]+(?:{_SPELLED_DOT}|\.)){{0,3}}(?:{_DOMAIN_ENDS})\b)"
#: With both "at" and "dot" spelled out any ending will do, but "at the dot of noon" is no address.
_LABELS = r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+"
_ADDRESS = (
    r"(?:\s*+[\[({<]\s*+at\s*+[\])}>]\s*+|(?<=[a-z0-9])\s++at\s++(?!(?:the|an?|this|that|each|every|any|one|polka)\s++dot\b))"
    rf"(?P<host>{_LABELS}(?:{_SPELLED_DOT}{_LABELS})*{_SPELLED_DOT}(?:[a-z0-9-]+\.)*(?!(?:{_DIGIT})\b)[a-z]{{2,}})\b"
)
#: "Look at example.com" names a site. Ahead of a plain domain, a bare "at" needs a word before it that looks like a mailbox.
_PLAIN_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+", re.IGNORECASE)
_MAILBOX = re.compile(r"[a-z0-9][._+%-][a-z0-9]|[a-z][0-9]", re.IGNORECASE)
_WIDE = "！-～"
#: Looked for first, as most white space is followed by neither. White space is looked at once, from its first character.
_AHEAD = r"(?:(?<!\s)(?=\s)|(?=[\[({<]))(?=\s*+[\[({<]?\s*+(?:at|dot)\b)"
DISGUISE = re.compile(f"(?P<spelled>{_SPELLED})|{_AHEAD}(?:{_ADDRESS}|(?P<at>{_AT})|(?P<dot>{_DOT}))|(?P<alike>[{''.join(LOOKALIKES)}{_WIDE}])", re.IGNORECASE)
_ALIKE = re.compile(f"[{''.join(LOOKALIKES)}{_WIDE}]")
#: Without one of these, no "at" or "dot" is a disguise.
_AT_OR_DOT = re.compile(r"[\[({<]\s*+(?:at|dot)\s*+[\])}>]|\s(?:at|dot)\s", re.IGNORECASE)

#: Within numbers, every spelled digit and every "dot" ahead of a digit is put back.
_NUMBER_DOT = rf"\s*+[\[({{<]\s*+dot\s*+[\])}}>]\s*+|(?<=[a-z0-9{_WIDE}]){_SPELLED_DOT}(?=[0-9０-９]|(?:{_DIGIT})\b)"
IN_NUMBERS = re.compile(
    rf"(?P<spelled>\b(?:plus[\s-]++)?(?:(?:{_DIGIT})[\s-]++)*(?:{_DIGIT})\b|\bplus[\s-]++(?=[0-9０-９]))|(?P<host>(?!))|(?P<at>(?P<bare>(?!)))|{_AHEAD}(?P<dot>{_NUMBER_DOT})|(?P<alike>[{_WIDE}])", re.IGNORECASE
)
_BETWEEN = r"[\s().\[\]{}<>-]++"
#: In lower case: a spelled piece next to a digit, or a "dot" ahead of a spelled digit.
_MIXED_NUMBER = re.compile(
    rf"\b(?=[defnopstz])(?:{_DIGIT}|plus|dot){_BETWEEN}[0-9０-９]|[0-9０-９]{_BETWEEN}(?:{_DIGIT}|dot)\b|\bdot{_BETWEEN}(?:{_DIGIT})\b"
)


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written out, by kind and position. Matches of a kind do not overlap, and one that fails its check is not tried again further on."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(Span(0, start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    found += [Span(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(2, *m.span()))
    found += [Span(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def normalise(text: str, disguise: re.Pattern[str] = DISGUISE) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and (new start, new end, old start, old end) of each rewritten piece."""
    parts, pieces, at, length = [], [], 0, 0
    for m in disguise.finditer(text):
        if m["bare"] and _PLAIN_DOMAIN.match(text, m.end()) and not _MAILBOX.search(text[max(0, m.start() - 64) : m.start()].split()[-1]):
            continue
        if m["spelled"]:
            words = re.findall(r"[a-z]+", m[0].lower())
            new = "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in words)
        elif m["alike"]:
            new = LOOKALIKES.get(m[0]) or unicodedata.normalize("NFKC", m[0])
        elif m["host"]:
            new = "@" + re.sub(r"\s+dot\s+", ".", m["host"], flags=re.IGNORECASE)
        else:
            new = "@" if m["at"] else "."
        parts += [text[at : m.start()], new]
        length += m.start() - at
        pieces.append((length, length + len(new), *m.span()))
        length += len(new)
        at = m.end()
    return "".join([*parts, text[at:]]), pieces


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``others`` of their kind."""
    return [s for s in spans if not any(p.kind == s.kind and p.start < s.end and s.start < p.end for p in others)]


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after normalisation, as positions in the original text."""
    lower, found = text.lower(), []
    if _AT_OR_DOT.search(text) or (not text.isascii() and _ALIKE.search(text)) or sum(map(lower.count, DIGIT_WORDS)) >= LEAST_SPELLED:
        found = _spans_without(DISGUISE, text)
    if _MIXED_NUMBER.search(lower):
        found += _apart([s for s in _spans_without(IN_NUMBERS, text) if KINDS[s.kind] != "email"], found)
    return found


def _spans_without(disguise: re.Pattern[str], text: str) -> list[Span]:
    normal, pieces = normalise(text, disguise)
    if not pieces:
        return []
    starts = [p[0] for p in pieces]

    def original(position: int, end: bool) -> int:
        i = bisect_right(starts, position - end) - 1
        if i < 0:
            return position
        _, new_end, old_start, old_end = pieces[i]
        if position - end < new_end:
            return old_end if end else old_start
        return old_end + position - new_end

    found = []
    for kind, start, end in plain_spans(normal):
        i = bisect_right(starts, end - 1) - 1
        if i >= 0 and pieces[i][1] > start:  # a rewritten piece is part of it
            found.append(Span(kind, original(start, False), original(end, True)))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and disguised ones that overlap no plain span of their kind."""
    plain = plain_spans(text)
    return plain, _apart(disguised_spans(text), plain)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, start, end, disguised), sorted by kind and start.

    Positions count code points; ``end`` is exclusive. Null and empty texts have none. If
    ``docs`` has a column ``spans_col``, underscores are added to the new one.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            plain, extra = all_spans(text) if text else ((), ())
            both = sorted([(*s, False) for s in plain] + [(*s, True) for s in extra])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in both])
        return pd.Series(rows, dtype=object)

    return docs.withColumn(free_name(docs, spans_col), find(docs[text_col]))

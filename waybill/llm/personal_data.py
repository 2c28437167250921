"""Finding and masking personal identifiers in texts, plainly written or disguised."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import map_slices

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """An identifier in a text: code points from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written as such, leftmost and without overlap within a kind, by kind and start.

    Addresses are found from their ``@`` outwards and numbers from where their digits begin, so
    the time taken grows with the text's length only."""
    found, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append(Span("email", start, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 if len(p) < 4000 else not p.strip("0")
               for p in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


#: Letters of other scripts that look like the Latin letter or digit beside them.
HOMOGLYPHS = {
    "а": "a", "с": "c", "е": "e", "о": "o", "р": "p", "х": "x", "у": "y", "і": "i", "ј": "j",
    "ѕ": "s", "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "С": "C", "Е": "E",
    "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "ο": "o", "α": "a", "ν": "v", "ι": "i", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H",
    "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
}
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}


def _plain_character(c: str) -> str:
    """The ASCII character that another one stands for, or itself."""
    if c in HOMOGLYPHS:
        return HOMOGLYPHS[c]
    digit = unicodedata.digit(c, None)
    if digit is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", c)
    return folded if len(folded) == 1 and folded.isascii() else c


_FOREIGN = re.compile("[Ͱ-֏٠-٩۰-۹०-९①-⑳"
                      "！-～\U0001d400-\U0001d7ff]")
_WORD = f"(?a:{'|'.join(DIGIT_WORDS)})"
_DISGUISE = re.compile(
    rf"(?P<digits>\b{_WORD}(?:[ -]+{_WORD})*\b)"
    r"|(?P<plus>\bplus +(?=[0-9]|" + _WORD + r"\b))"
    r"|(?P<at>[ ]?[\[({<] ?(?:at|@) ?[\])}>][ ]?"
    r"|[ ]at[ ](?=[a-z0-9-]+(?:[ ]dot[ ](?!dot\b)|[ ]?[\[({<] ?(?:dot|\.) ?[\])}>])))"
    r"|(?P<dot>[ ]?[\[({<] ?(?:dot|\.) ?[\])}>][ ]?|[ ]dot[ ](?!dot\b))", re.IGNORECASE)


def undisguised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text with disguises undone, and where each stretch of it comes from.

    Look-alike characters become ASCII, runs of spelled digits become digits, and ``(at)`` and
    ``dot`` become their signs. Stretch ``i`` starts at ``starts[i]`` in the new text and at
    ``sources[i]`` in the old one; a rewritten disguise is a stretch of its own. None where there
    is nothing to undo."""
    foreign = set(_FOREIGN.findall(text))
    if foreign:
        text = text.translate({ord(c): _plain_character(c) for c in foreign})
    if not _DISGUISE.search(text):
        return (text, [0], [0]) if foreign else None
    out, starts, sources, size, at = [], [], [], 0, 0

    def add(piece: str, source: int) -> None:
        nonlocal size
        starts.append(size)
        sources.append(source)
        out.append(piece)
        size += len(piece)

    for m in _DISGUISE.finditer(text):
        if m.start() > at:
            add(text[at:m.start()], at)
        if m.lastgroup == "digits":
            for word in re.finditer("[A-Za-z]+", m[0]):
                add(DIGIT_WORDS[word[0].lower()], m.start() + word.start())
        else:
            add({"plus": "+", "at": "@", "dot": "."}[m.lastgroup], m.start())
        at = m.end()
    add(text[at:], at)
    return "".join(out), starts, [*sources, len(text)]


def _word_end(text: str, start: int, limit: int) -> int:
    while start < limit and text[start].isalpha():
        start += 1
    return start


def spans(text: str) -> list[Span]:
    """All identifiers of a text, by kind and start: plain ones as :func:`plain_spans` finds them,
    and disguised ones that overlap none of those."""
    found = plain_spans(text)
    undone = undisguised(text)
    if undone is None:
        return found
    clear, starts, sources = undone
    taken = sorted((s.start, s.end) for s in found)
    # the furthest end of all plain spans up to each one: an overlap shows without trying them all
    ends = list(accumulate((end for _, end in taken), max, initial=0))
    more = []
    for kind, start, end in plain_spans(clear):
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        first, last = sources[i] + start - starts[i], sources[j] + end - 1 - starts[j]
        # the last character may stand for a whole word
        rewritten = j + 1 < len(starts) and starts[j + 1] - starts[j] == 1
        last = max(last + 1, _word_end(text, last, sources[j + 1])) if rewritten else last + 1
        if ends[bisect_left(taken, (last,))] <= first:
            more.append(Span(kind, first, last))
    return sorted(found + more, key=lambda s: (KINDS.index(s.kind), s.start))


def masked(text: str, found: list[Span]) -> str:
    """The text with each identifier replaced by its kind in brackets; of overlapping ones the
    first and longest names the whole stretch."""
    out, at = [], 0
    for kind, start, end in sorted(found, key=lambda s: (s.start, -s.end)):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``doc_id, plain, found`` for every document: its identifiers as arrays of
    ``kind, start, end`` in code points, those plainly written and all of them.

    Whole texts are searched, in time proportional to their length. A null or empty text has
    none; repeated rows are searched each; an empty table gives no rows.
    """
    def start():
        def work(part):
            texts = [t or "" for t in part.column("text").to_pylist()]
            return (part.column("doc_id"), [[s._asdict() for s in plain_spans(t)] for t in texts],
                    [[s._asdict() for s in spans(t)] for t in texts])
        return work

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind: string, start: int, end: int>>"
    return map_slices(rows, f"doc_id {kind}, plain {span}, found {span}", start)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with every identifier in their texts masked; all other columns and null texts
    stay as they are."""
    at = docs.columns.index(text_column)

    def start():
        def work(part):
            texts = part.column(at).to_pylist()
            columns = list(part.columns)
            columns[at] = [t if t is None else masked(t, spans(t)) for t in texts]
            return columns
        return work

    return map_slices(docs, docs.schema, start)

"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones too.

Plain identifiers are found in the text as it stands.  A chain of transducers
then rewrites disguises - look-alike characters, spelled digits, "at" and
"dot" - while keeping, for every character it writes, the source characters
that it stands for.  The same detectors run over the rewritten text, and what
they find is mapped back to spans of the source.  Spans count code points.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards, so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        at = text.find("@", max(at + 1, free))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four dotted numbers of at most 255 each; longer chains are read four numbers at a time."""
    for m in _DOTTED.finditer(text):
        parts = m.group().split(".")
        start = m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p) <= 3 and int(p) <= 255 or len(q := p.lstrip("0")) <= 3 and int(q or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NO_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_NO_DIGIT.sub("", m.group())) <= 15:
            yield m.span()


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start, then kind."""
    found = [
        Span(start, kind, end)
        for kind, detect in enumerate((emails, ip_addresses, cards, phones))
        for start, end in detect(text)
    ]
    return sorted(found)


# Characters drawn like ASCII ones that compatibility folding leaves alone.
LOOK_ALIKES = {
    # Cyrillic
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "Е": "E",
    "З": "3", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "У": "Y", "Х": "X", "І": "I",
    "Ј": "J", "Ѕ": "S",
    # Greek
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "Α": "A",
    "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T",
    "Υ": "Y", "Χ": "X",
    # Latin and punctuation
    "ı": "i", "ɑ": "a", "ɡ": "g", "ⅼ": "l", "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "。": ".",
    "·": ".", "•": ".", "\xa0": " ",
    # Characters without width
    "\xad": "", "​": "", "‌": "", "‍": "", "⁠": "", "﻿": "",
}

#: Words for the digits 0 to 9, by language.
DIGIT_WORDS = (
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"),
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)
AT_WORDS = ("at", "arroba", "arobase")
DOT_WORDS = ("dot", "punkt", "point", "punto")

#: So many digit words, also with digits between them, are read as a number.
LEAST_WORDS = 3

_DIGIT_RUNS = [
    re.compile(
        rf"\b(?:(?:plus|más)[ -]+)?(?:{'|'.join(words)}|[0-9]+)\b(?:[ ,.-]{{1,3}}(?:{'|'.join(words)}|[0-9]+)\b)*+",
        re.IGNORECASE,
    )
    for words in DIGIT_WORDS
]
# Three digit words with only digits between them: starting with letters, the search skips other text quickly.
_NEAR_WORDS = [
    re.compile(
        rf"(?:{'|'.join(words)})(?:[ ,.-]{{1,3}}(?:[0-9]++[ ,.-]{{1,3}})*+(?:{'|'.join(words)})){{{LEAST_WORDS - 1}}}"
    )
    for words in DIGIT_WORDS
]
_VALUE = {word: str(n) for words in DIGIT_WORDS for n, word in enumerate(words)}
_TOKEN = re.compile(r"\w+|[ ,.-]+")

_AT, _DOT = "|".join(AT_WORDS), "|".join(DOT_WORDS)
_BRACKETED = re.compile(rf"(?<=\w)\s{{0,3}}[\[({{<]\s?(?:({_AT}|@)|(?:{_DOT}|\.))\s?[\])}}>]\s{{0,3}}(?=\w)", re.IGNORECASE)
_BARE_AT = re.compile(
    rf"(?<=[A-Za-z0-9])\s{{1,3}}(?:{_AT})\s{{1,3}}(?=[A-Za-z0-9-]{{1,63}}\s{{1,3}}(?:{_DOT})\s{{1,3}}[A-Za-z0-9])", re.IGNORECASE
)
_BARE_DOT = rf"\s{{1,3}}(?:{_DOT})\s{{1,3}}"
# "at" before a dotted host that is not itself the start of an address.
_HOST_AT = re.compile(
    rf"\s{{1,3}}(?:{_AT})\s{{1,3}}(?=(?:[A-Za-z0-9-]{{1,63}}\.){{1,5}}[A-Za-z]{{2,63}}\b)(?![A-Za-z0-9._%+-]{{1,320}}@)", re.IGNORECASE
)
_LAST_NAME = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*\Z")
_MARKED_NAME = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9._])")
# What announces an address, or spells a dot within its name.
_ANNOUNCED = re.compile(
    rf"(?:\b(?:e-?mail|mail|contact|reach|write to|kontakt|courriel|contacto|correo)(?:\s(?:to|an|à|a))?\s?:?|\w\s{{1,3}}(?:{_DOT}))\s{{1,3}}\Z",
    re.IGNORECASE,
)
#: Words between a contact word and "at" that are no names, as in "contact us at example.com".
NO_NAMES = frozenset("me us him her them it you now today here is mich uns nous moi nos form page address details".split())
_ADDRESS = re.compile(
    rf"(?:[A-Za-z0-9_+-]{{1,64}}(?:{_BARE_DOT}|\.)){{0,4}}[A-Za-z0-9_%+-]{{1,64}}@[A-Za-z0-9-]{{1,63}}"
    rf"(?:(?:{_BARE_DOT}|\.)[A-Za-z0-9-]{{1,63}}){{1,5}}"
    rf"|[0-9]{{1,3}}(?:(?:{_BARE_DOT}|\.)[0-9]{{1,3}}){{3}}",
    re.IGNORECASE,
)
_ONE_DOT = re.compile(_BARE_DOT, re.IGNORECASE)


# Neither ASCII nor a Latin-1 letter.
_UNUSUAL = re.compile(r"[^\x00-\x7fÀ-ÿ]")


class Traced:
    """A rewritten text that knows which source characters each of its characters stands for."""

    def __init__(self, text: str):
        self.text = text
        self.start = np.arange(len(text), dtype=np.int64)
        self.end = self.start + 1
        self.changed = np.zeros(len(text), bool)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace the given ranges, in order and apart; written characters stand for the whole range."""
        if not edits:
            return
        text, start, end, changed, at = [], [], [], [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:a], new]
            start += [self.start[at:a], np.full(len(new), self.start[a] if a < b else 0)]
            end += [self.end[at:a], np.full(len(new), self.end[b - 1] if a < b else 0)]
            changed += [self.changed[at:a], np.ones(len(new), bool)]
            at = b
        self.text = "".join(text)
        self.start, self.end, self.changed = map(np.concatenate, (start, end, changed))


@lru_cache(maxsize=4096)
def plain_form(c: str) -> str:
    """The ASCII text that a character looks like, or the character itself."""
    if c.isascii():
        return c
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    if unicodedata.category(c) == "Nd":
        return str(unicodedata.digit(c))
    folded = unicodedata.normalize("NFKC", c)
    return folded if folded.isascii() else c


def undo_look_alikes(t: Traced) -> None:
    if not t.text.isascii():
        t.rewrite([(*m.span(), new) for m in _UNUSUAL.finditer(t.text) if (new := plain_form(m[0])) != m[0]])


def spells_number(lower: str, language: int) -> bool:
    """Whether enough digit words of the language follow each other, digits aside, in a lower-case text."""
    enough = sum(map(lower.count, DIGIT_WORDS[language])) >= LEAST_WORDS
    return enough and bool(_NEAR_WORDS[language].search(lower))


def undo_spelled_digits(t: Traced) -> None:
    lower = t.text.lower()
    for i, run in enumerate(_DIGIT_RUNS):
        if not spells_number(lower, i):
            continue
        edits = []
        for m in run.finditer(t.text):
            if sum(word in DIGIT_WORDS[i] for word in _TOKEN.findall(m[0].lower())) < LEAST_WORDS:
                continue
            for part in _TOKEN.finditer(t.text, *m.span()):
                word = part.group().lower()
                if word in ("plus", "más"):
                    edits.append((*part.span(), "+"))
                elif word in _VALUE:
                    edits.append((*part.span(), _VALUE[word]))
                elif not word.isdigit() and part.end() < m.end():
                    edits.append((*part.span(), "" if edits and edits[-1][2] == "+" else " "))
        if edits:
            t.rewrite(edits)
            lower = t.text.lower()


def names_mailbox(text: str, end: int) -> bool:
    """Whether the word that ends at ``end`` is the name in an address: by its form, or by what stands before it."""
    before = text[max(0, end - 100) : end]
    if not (name := _LAST_NAME.search(before)):
        return False
    if _MARKED_NAME.match(name[0]):
        return True
    return name[0].lower() not in NO_NAMES and bool(_ANNOUNCED.search(before[: name.start()]))


def undo_at_and_dot(t: Traced) -> None:
    t.rewrite([(m.start(), m.end(), "@" if m[1] else ".") for m in _BRACKETED.finditer(t.text)])
    t.rewrite([(m.start(), m.end(), "@") for m in _BARE_AT.finditer(t.text)])
    t.rewrite([(m.start(), m.end(), "@") for m in _HOST_AT.finditer(t.text) if names_mailbox(t.text, m.start())])
    t.rewrite([(*d.span(), ".") for m in _ADDRESS.finditer(t.text) for d in _ONE_DOT.finditer(t.text, *m.span())])


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show once disguises are undone, as source spans beyond the plain ones."""
    if not _may_hide(text):
        return []
    t = Traced(text)
    for undo in (undo_look_alikes, undo_spelled_digits, undo_at_and_dot):
        undo(t)
    if not t.changed.any() and len(t.text) == len(text):
        return []
    found = {
        Span(int(t.start[s.start]), s.kind, int(t.end[s.end - 1]))
        for s in plain_spans(t.text)
        if t.changed[s.start : s.end].any() or t.end[s.end - 1] - t.start[s.start] != s.end - s.start
    }
    return sorted(s for s in found if not any(p.kind == s.kind and p.start <= s.start and s.end <= p.end for p in plain))


_BRACKET = re.compile(r"[\[({<]\s?(?:[.@]|at\b|arroba|arobase)", re.IGNORECASE)


def _may_hide(text: str) -> bool:
    """Whether any transducer could change the text; quick searches that miss nothing."""
    if not text.isascii() and _UNUSUAL.search(text):
        return True
    lower = text.lower()
    return (
        any(w in lower for w in DOT_WORDS)
        or any(spells_number(lower, i) for i in range(len(DIGIT_WORDS)))
        or bool(_BRACKET.search(text))
        or bool(_HOST_AT.search(text))
    )


def find_identifiers(docs: DataFrame, text: str = "text", out: str = "identifiers") -> DataFrame:
    """Add the spans of all identifiers of each whole text, by start, then kind.

    Each has ``kind``, ``start``, ``end`` (code points, end exclusive) and
    whether it was ``disguised``.  A null or empty text has none.  Other
    columns pass through; a column named ``out`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                source = value.as_py() or ""
                plain = plain_spans(source)
                hidden = disguised_spans(source, plain)
                both = sorted([(s, False) for s in plain] + [(s, True) for s in hidden])
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": d} for s, d in both])
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
            yield pa.array(rows, pa.list_(kind))

    return docs.withColumn(out, spans(F.col(text)))


def mask_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each identifier of ``text`` by its kind in brackets; identifiers that overlap become one.

    Texts without identifiers, null included, stay as they are.
    """
    found = find_identifiers(docs, text, "_identifiers")
    # The end of what is written so far is carried along, so that overlapping spans leave nothing behind.
    masked = F.expr(
        f"""aggregate(_identifiers, named_struct('done', '', 'at', 0),
            (a, s) -> named_struct(
                'done', if(s.start < a.at, a.done,
                    concat(a.done, substring(`{text}`, a.at + 1, s.start - a.at), '[', s.kind, ']')),
                'at', greatest(a.at, s.end)),
            a -> concat(a.done, substring(`{text}`, a.at + 1)))"""
    )
    return found.withColumn(text, F.when(F.size("_identifiers") > 0, masked).otherwise(F.col(text))).drop("_identifiers")

"""Secrets in texts: known forms first, then strings that look random.

Known forms are assignments to a secret's usual names, access keys and long runs of lower-case hex digits.
Beyond them, a window slides over every long run of one character class. Where the Shannon entropy of
the window's characters reaches the class's limit, the string is taken for a secret, unless it is of
a kind on the allow list. The counts and the entropy's sum are updated for the one character that
leaves the window and the one that enters it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrays import slices

#: Known forms, in the order in which spans of one start are listed.
KNOWN = ("assign", "access", "hex")
#: A text without any of these has no assignment, which spares it the slowest search.
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_ASSIGNED_CHARACTERS = 12


class CharacterClass(NamedTuple):
    """Runs of `characters` (a set as regular expressions write it) with `bits` of entropy a character over `window` characters."""

    kind: str
    characters: str
    window: int
    bits: float


#: A window of random characters from the whole class reaches the limit 19 times in 20 and words hardly ever; longer strings have more windows.
CLASSES = (CharacterClass("random_hex", "0-9A-Fa-f", 24, 3.0), CharacterClass("random_text", "A-Za-z0-9+/_=-", 24, 4.0))
#: Strings that are no secrets, however mixed: words and short numbers, joined or not, numbers, UUIDs and the alphabet in order.
ALLOWED = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+|[+/_=-]|(?<![A-Za-z0-9])[A-Za-z](?![A-Za-z0-9]))++",
    r"[0-9]+",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:.*(?:abcdefghijklm|nopqrstuvwxyz|0123456789abcdef).*)",
)


def mixed_stretches(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """The parts of a string that windows with at least `bits` of entropy a character cover, from left to right."""
    term = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts = Counter(text[:window])
    total, most = sum(term[n] for n in counts.values()), window * (log2(window) - bits) + 1e-9
    start = end = 0
    for at in range(len(text) - window + 1):
        if at:
            for character, step in ((text[at - 1], -1), (text[at + window - 1], 1)):
                n = counts[character]
                counts[character] = n + step
                total += term[n + step] - term[n]
        if total <= most:
            if at > end:
                if end:
                    yield start, end
                start = at
            end = at + window
    if end:
        yield start, end


def _blanked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """A text of the same length with blanks in place of some spans, given by start."""
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            start = max(start, at)
            parts += text[at:start], " " * (end - start)
            at = end
    return "".join([*parts, text[at:]])


class Scanner:
    """Finds the secrets of one text after another."""

    def __init__(self, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED):
        self.classes = [(c, re.compile(f"(?<![{c.characters}])[{c.characters}]{{{c.window},}}")) for c in classes]
        self.allowed = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")

    def known(self, text: str) -> list[tuple[int, int, str]]:
        """Spans (start, end, kind) of the known forms by start, then kind."""
        lower = text.lower()
        assigned = _ASSIGN.finditer(text) if any(name in lower for name in _NAMES) else ()
        found = [(*m.span(), "assign") for m in assigned if len(m[1]) >= _ASSIGNED_CHARACTERS]
        found += [(*m.span(), kind) for kind, form in (("access", _ACCESS), ("hex", _HEX)) for m in form.finditer(text)]
        return sorted(found, key=lambda span: (span[0], KNOWN.index(span[2])))

    def scan(self, text: str) -> list[tuple[int, int, str]]:
        """The known forms and, outside of them, strings that look random."""
        found = added = self.known(text)
        for of, runs in self.classes:
            text = _blanked(text, added)
            added = []
            for run in runs.finditer(text):
                if not self.allowed.fullmatch(run[0]):
                    added += [(run.start() + a, run.start() + b, of.kind) for a, b in mixed_stretches(run[0], of.window, of.bits)]
            found = found + added
        return sorted(found, key=lambda span: span[0])


def find_secrets(docs: DataFrame, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Per row of `docs` its doc_id and `secrets`, an array of (start, end, kind) in code points, `end` exclusive.

    Kinds are assign, access and hex for known forms, listed in this order where they start together, and
    the names of `classes` for strings that look random; the latter never overlap another span. A null
    or empty text has none. Rows are judged one by one, so repeated rows and ids give repeated results;
    other columns are ignored. Nothing is shuffled.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(classes, allowed)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in slices(batches, 1):
            found = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in scanner.scan(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")


def count_of(kind: str) -> Column:
    """How many of a row's `secrets` are of a kind."""
    return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")


def listed(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def known_only(secrets: Column) -> Column:
    return F.filter(secrets, lambda s: s.kind.isin(*KNOWN))

"""The secret scanner; all keys, tokens and passwords here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from clickwise.llm import secret_scan as scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _known(text):
    """The known forms exactly as stated: leftmost matches first, then the length."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_equal_their_definition():
    rng = random.Random(2)
    parts = ["token", "Secret", "API_KEY", "apikey", "paſſword", "password", '"', "'", " ", " ", ":", "=", "AKIA", "0123456789abcdef", "A1B2", "deadbeef", "é😀", "\n", "xyz", "-/."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    scanner = scan.Scanner()
    for text in texts:
        assert scanner.known(text) == _known(text)
        assert set(_known(text)) <= set(scanner.scan(text))
    assert sum(map(len, map(_known, texts))) > 1000


def test_incremental_entropy_equals_recounting():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice("aabcdefgh"[: rng.randint(1, 9)]) for _ in range(rng.randint(0, 40)))
        covered = set()
        for at in range(len(text) - 7):
            counts = Counter(text[at : at + 8]).values()
            if -sum(n / 8 * math.log2(n / 8) for n in counts) >= 2.0 - 1e-9:
                covered |= set(range(at, at + 8))
        got = list(scan.mixed_stretches(text, 8, 2.0))
        assert {i for a, b in got for i in range(a, b)} == covered
        assert all(b < c for (_, b), (c, _) in zip(got, got[1:]))


@pytest.mark.parametrize(("text", "kinds"), [
    ("key 9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B ok", ["random_hex"]),
    ("aws wJalrXUtnFEMI/K7MDENG/bPxRfiCYzq8vT2hLsw ok", ["random_text"]),
    ("see /usr/local/lib/python3/site-packages/numpy and getElementsByClassNameAndTagName2", []),
    ("id 123E4567-E89B-12D3-A456-426614174000, DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT, ABCDEFGHIJKLMNOPQRSTUVWXYZabcdef0123", []),
])
def test_random_strings_and_allowed_ones(text, kinds):
    assert [kind for *_, kind in scan.Scanner().scan(text)] == kinds


def test_find_secrets_over_odd_rows(spark):
    long = "wort é " * 400_000 + "token=abcdefabcdef0123"
    texts = [None, "", long, "secret: 0123456789abcdef", "secret: 0123456789abcdef"]
    table = spark.createDataFrame([(i % 4, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    got = Counter((r.doc_id, tuple(map(tuple, r.secrets))) for r in scan.find_secrets(table).collect())
    assert got == Counter((i % 4, tuple(_known(t or ""))) for i, t in enumerate(texts))
    assert scan.find_secrets(table.limit(0)).collect() == []

"""Importance resampling against a plain version of the same rule, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(65, 91)}


def _features(text):
    words = WORD.findall((text or "").translate(SMALL))
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _plain(docs, target, percent=5, least=20):
    """(doc_id, n_words, n_features, weight, score, rank) of each row; rows may repeat."""
    bucket = lambda feature: crc32(feature.encode()) % 10_000
    found = [(i, *_features(text)) for i, text in docs]
    s, t = (Counter(bucket(f) for fs in texts for f in fs) for texts in ([fs for *_, fs in found], [_features(x)[1] for x in target]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, features in found:
        weight = sum(gain(bucket(f)) for f in features)
        h = None if i is None else int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n, len(features), weight, None if h is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= least and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinorstÄß9") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    return [rng.choice(" .\n\x7f").join(rng.choice(words) for _ in range(rng.choice((1, 2, 3, 19, 20, 60, 400)))) for _ in range(240)]


def test_resample_equals_plain_rule(spark, texts):
    odd = [(-7, None), (1 << 40, ""), (-(1 << 62), "... !!"), (None, texts[0] * 9), (5, "one"), (6, "x" * 5000 + " y z " * 8000)]
    docs = [*odd, *enumerate(texts, 100), *enumerate(texts[:30], 100)]  # the last thirty rows are repeated
    target = [*texts[7:12], None, "ONE two"]
    table = spark.createDataFrame([(i, x, 1, "w") for i, x in docs], "doc_id long, text string, position int, weight string")
    aims = spark.createDataFrame([(x,) for x in target], "text string")
    for percent in (5, 50):
        got = resampling.resample(table, aims, percent)
        assert Counter(map(tuple, got.collect())) == _plain(docs, target, percent)


def test_resample_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resampling.resample(none, some).collect() == []
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).collect()] == [1]


def test_buckets_of_long_texts(monkeypatch, texts):
    """Texts that are split in pieces have the same features, also where one word fills several pieces."""
    long = [" ".join(texts).encode(), b"", b"w" * 999 + b" ab " + b"Q" * 70 + b"\n", "é".encode() * 300]
    whole = [crc32(f.encode()) % 977 for x in long for f in _features(x.decode())[1]]
    for piece in (1 << 20, 64):
        monkeypatch.setattr(resampling, "_PIECE", piece)
        buckets, text, n_words = resampling.feature_buckets(long, 977)
        assert Counter(buckets.tolist()) == Counter(whole)
        assert n_words.tolist() == [_features(x.decode())[0] for x in long]
        assert np.bincount(text, minlength=4).tolist() == [len(_features(x.decode())[1]) for x in long]


def test_radix_order_sorts_ties_and_wide_keys(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.choice((-3, 0, 9, 1 << 50)), rng.randrange(-99_999, 99_999)) for _ in range(3000)]
    table = spark.createDataFrame(rows, "a long, b long")
    got = resampling.radix_order(table, [F.col("a"), -F.col("b")], f"{scratch}/sort", block=100)
    got = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(len(rows)))
    assert [(r["a"], r["b"]) for r in got] == sorted(rows, key=lambda r: (r[0], -r[1]))

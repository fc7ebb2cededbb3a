"""Language labels: the best path against all paths, many languages, unknown scripts. Texts are made up."""

import itertools

import numpy as np

from clickwise.llm import language


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(5)
    sizes = [0, 1, 5, 3, 6]
    first, scores = np.append(0, np.cumsum(sizes)), rng.normal(size=(sum(sizes), 3)).astype(np.float32) * 4
    states = language.viterbi(scores, first, switch=2.0)
    worth = lambda path, rows: sum(rows[t, s] for t, s in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))
    for a, b in itertools.pairwise(first):
        best = max((worth(path, scores[a:b]) for path in itertools.product(range(3), repeat=b - a)), default=0)
        assert np.isclose(worth(states[a:b].tolist(), scores[a:b]), best, atol=1e-4)


def test_two_hundred_languages(spark):
    word = lambda k: "".join(chr(97 + k // 17**i % 17 + i) for i in range(3)) * 2
    text = lambda k: f"{word(k * 20)} {word(k * 20 + 9)} " * 6
    model = language.train(spark.createDataFrame([(text(k), f"l{k:03}") for k in range(200)], "text string, lang string"))
    found = language.identify(spark.createDataFrame([(k, text(k)) for k in range(200)], "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {k: f"l{k:03}" for k in range(200)}


def test_texts_in_unknown_scripts_get_a_learned_language_and_a_mark(spark):
    model = language.train(spark.createDataFrame([("the cat went there", "en")], "text string, lang string"))
    rows = [(1, "แมวและหมาไปที่นั่นด้วยกัน"), (2, "the cat"), (3, "12"), (4, None)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: (r.lang_pred, r.foreign) for r in found} == {1: ("en", True), 2: ("en", False), 3: ("und", False), 4: ("und", False)}

"""Corpus operators against brute force and exact round trips, on small texts made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickwise.llm import bpe, hidden_markov, language, line_runs, near_duplicates, nearest, packing, quality, quotations, repeats
from clickwise.llm.jobs import default_tokenizer
from clickwise.session import checkpoint_root
from clickwise.sources.tables import names_in

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "12 !! ##", "é日本😀 \x00x", "<|endoftext|> it's  'sx\n\n", "word " * 3000, "z" * 900]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(90)) + ".\nSame line here.\nAnd the next one." for _ in range(12)]
    near = []
    for _ in range(25):
        copy = base[0].split(" ")
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        near.append(" ".join(copy))
    return ODD + base + near + [base[1], base[1].upper(), ODD[7]]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "xx" if i % 2 else None, "band", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, bands string, component_id long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, empty, texts):
    found, library = _by_id(bpe.encode_decode(docs, default_tokenizer())), Tokenizer.from_file(default_tokenizer())
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_decode(empty, default_tokenizer()).count() == 0


def test_bpe_on_random_pieces():
    rng, library = random.Random(3), Tokenizer.from_file(default_tokenizer())
    texts = ["".join(rng.choice("aehnrst' \n1é½　_") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, bpe.vocabulary(bpe.read_definition(default_tokenizer())).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_holds_each_token_once(docs, empty, texts):
    rows = packing.pack(docs, default_tokenizer()).collect()
    encoded = Tokenizer.from_file(default_tokenizer())
    for i, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.start)), lambda r: r.doc_id):
        at = 0
        for p in pieces:
            assert p.start == at
            at += p.length
        assert at == p.doc_tokens == len(encoded.encode(texts[i] or "", add_special_tokens=False).ids) + 1
    sizes = []
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for p in pieces:
            assert p.offset == at
            at += p.length
        sizes.append(at)
    assert max(sizes) <= 1024
    assert {r.doc_id for r in rows} == set(texts)
    assert packing.pack(empty, default_tokenizer()).count() == 0


def test_differencing_balances():
    sizes = [random.Random(k).randint(1, 170) for k in range(400)]
    sums = [sum(sizes[i] for i in items) for items in packing.differencing(sizes, 40)]
    assert sum(sums) == sum(sizes)
    assert max(sums) - min(sums) <= 5


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = _by_id(near_duplicates.near_duplicates(docs, words=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), g, i == g) for i, g in group.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("crowd", [4000, 2])
def test_repeats_equal_brute_force(docs, empty, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, list] = {}
    for i, b in raw.items():
        for at in range(len(b) - 199):
            seen.setdefault(b[at : at + 200], []).append((i, at))
    gone = {i: np.zeros(len(b), bool) for i, b in raw.items()}
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                gone[i][at : at + 200] = True
    for i, r in _by_id(repeats.remove_repeats(docs)).items():
        kept = bytes(c for c, g in zip(raw[i], gone[i], strict=True) if not g)
        spans = int((np.diff(np.append(0, gone[i].astype(int))) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw[i]), gone[i].sum(), spans)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.remove_repeats(empty).count() == 0


def test_only_pieces_that_may_repeat_are_written(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(3000)) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0][:400]])), "doc_id long, text string")
    before = set(names_in(spark, f"{checkpoint_root(spark)}/work"))
    assert [r.n_removed for r in _by_id(repeats.remove_repeats(docs)).values()] == [400, 0, 0, 0, 0, 0, 400]
    (folder,) = (n for n in set(names_in(spark, f"{checkpoint_root(spark)}/work")) - before if n.startswith("repeats-"))
    pieces = spark.read.parquet(f"{checkpoint_root(spark)}/work/{folder}/pieces")
    assert {r.doc_id for r in pieces.collect()} == {0, 6}


@pytest.mark.parametrize("least", [1, 2, 3])
def test_line_runs_equal_brute_force(docs, empty, texts, least):
    seen, long, expected = set(), set(), {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        counted = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for at in range(len(counted) - least + 1):
            run = tuple(lines[k] for k in counted[at : at + least])
            if run in seen:
                gone |= set(counted[at : at + least])
            seen.add(run)
        for k in counted:
            if len(WORD.findall(lines[k])) >= 50:
                gone |= {k} if lines[k] in long else set()
                long.add(lines[k])
        expected[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert {i: r.kept_text for i, r in _by_id(line_runs.delete_repeated_runs(docs, least)).items()} == expected
    assert line_runs.delete_repeated_runs(empty).count() == 0


def test_later_copies_of_a_long_line_go_alone(spark):
    # Texts made up for the test.
    long, short = " ".join(f"w{k}" for k in range(50)), " ".join(f"w{k}" for k in range(49))
    rows = [(1, f"One.\n{long}\nTwo."), (2, long), (3, f"Three.\n{long}\nFour.\n{long}"), (4, short), (5, short)]
    found = _by_id(line_runs.delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.kept_text for i, r in found.items()} == {1: rows[0][1], 2: "", 3: "Three.\nFour.", 4: short, 5: short}
    assert [(found[i].n_deleted, found[i].n_runs) for i in (1, 2, 3)] == [(0, 0), (1, 1), (2, 2)]


def test_languages_and_spans(spark, docs, empty):
    english, german = "the cat and the dog went over there with them", "der Hund und die Katze gingen zusammen nach Hause"
    model = language.train(spark.createDataFrame([(english, "en"), (german, "de"), ("привет как дела", "ru"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    rows = [(1, english), (2, german), (3, f"{english} {english} {german}"), (4, "дела"), (5, None), (6, "12 !?"), (7, "")]
    found = _by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [found[i].lang_pred for i in range(1, 8)] == ["en", "de", "en", "ru", "und", "und", "und"]
    assert [(s.lang, s.end) for s in found[3].spans] == [("en", 91), ("de", 141)]
    assert language.identify(empty, language.train(empty)).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_texts_in_scripts_of_no_known_language_go(spark):
    # Texts made up for the test.
    english, thai = "the cat and the dog went over there", "แมวและหมาไปที่นั่นด้วยกัน"
    rows = [(1, english, "en"), (2, thai, None), (3, f"{english} {thai[:9]}", None), (4, f"the cat {thai}", None), (5, "hi 😀😀😀 😀😀😀", None), (6, english, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == dict.fromkeys([1, 3, 5, 6], "en")
    labelled = docs.union(spark.createDataFrame([(7, thai, "th")], docs.schema))
    assert _by_id(corpus_pipeline.identify_language(spark, labelled, ""))[2].lang == "th"


def test_quality_measures_and_votes(docs, empty, texts):
    for i, r in _by_id(quality.judge_quality(docs)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert r.kept == (not r.base_failed)
    assert quality.judge_quality(empty).count() == 0


def test_rules_learn_from_documents_that_fail_the_base_rules(spark):
    # Texts made up for the test: only the short ones have many symbols.
    good = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    docs = lambda texts: spark.createDataFrame(list(enumerate([good] * 20 + texts)), "doc_id long, text string")
    alone, beside = (_by_id(quality.judge_quality(docs(texts)))[0].quality for texts in ([], ["## $$ %% !!"] * 20))
    assert beside != pytest.approx(alone)


def test_votes_that_agree_mark_bad_documents():
    good, bad = dict.fromkeys(quality.RULES, 1), dict.fromkeys(quality.RULES, 1) | {"symbols": -1, "letters": -1, "marks": -1}
    accuracy, prior = quality.estimate([(good, 900), (bad, 100)])
    odds = lambda votes: np.log(prior / (1 - prior)) + sum(quality._odds(*accuracy[r], v) for r, v in votes.items())
    assert odds(good) > 0 > odds(bad)


def test_words_are_numbered_in_little_memory():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 300) % 50000) for _ in range(5000)] + ["", None]
    block = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    hidden_markov.numbered_words(block.slice(0, 1))
    tracemalloc.start()
    words, codes, sizes = hidden_markov.numbered_words(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 9 * sum(len(text or "") for text in texts)
    assert sizes.tolist() == [len((text or "").split()) + 1 for text in texts]
    tokens = [word for text in texts for word in [*(text or "").split(), None]]
    assert len(set(zip(tokens, codes.tolist()))) == len(set(tokens)) == len(words)


def test_hidden_markov_likelihood(docs, empty, texts):
    found = _by_id(hidden_markov.score_texts(docs, F.col("doc_id") % 4 == 1, states=3, turns=3))
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    train = [w for i, ws in tokens.items() if i % 4 != 1 for w in ws]
    for i, r in found.items():
        counts = [train.count(w) if len(tokens[i]) < 200 else None for w in tokens[i]]
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(tokens[i]), len(train), i % 4 == 1)
        if None not in counts:
            assert r.n_known == sum(c > 0 for c in counts)
            assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (len(train) + len(set(train)) + 1)) for c in counts))
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert hidden_markov.score_texts(empty, F.lit(False)).count() == 0


def test_text_blocks_are_scored_in_many_tasks(spark):
    docs = spark.range(0, 40, 1, 40).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))  # a block each
    found = hidden_markov.score_texts(docs, F.lit(False), states=2, turns=1)
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 40 and max(per_task) <= 10


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(2)
    share = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    p, seen = hidden_markov.Parameters(share(3), share(3, 3), share(3, 4)), np.array([1, 3, 0, 2, 2])
    total = 0.0
    for path in itertools.product(range(3), repeat=len(seen)):
        one = p.start[path[0]] * p.emit[path[0], seen[0]]
        for t in range(1, len(seen)):
            one *= p.move[path[t - 1], path[t]] * p.emit[path[t], seen[t]]
        total += one
    scale = hidden_markov._forward(p, seen, np.array([0, len(seen)]), False)[1]
    assert scale.prod() == pytest.approx(total)
    counts = hidden_markov.expected_counts(p, seen, np.array([0, len(seen)]))
    assert counts[:3].sum() == pytest.approx(1)
    assert counts[3:12].sum() == pytest.approx(len(seen) - 1)
    assert counts[12:].sum() == pytest.approx(len(seen))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 8)).astype(np.float32)
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("key", F.lit(1))
    found = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=5, reach=1.0).collect()
    x = x.astype(float)
    for q in range(0, 600, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in mine] == best
        assert [r.score for r in mine] == pytest.approx(scores[best])
    assert {r.query_id for r in found} == set(range(0, 600, 20))
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_are_mostly_found_at_the_default_reach(spark):
    x = np.random.default_rng(6).normal(size=(3000, 32)).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    found = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    best = {(q, i) for q in range(0, 3000, 20) for i in np.argsort(-(x[q] @ x.T))[:11] if i != q}
    assert len(found) == 1500 and len(best & {(r.query_id, r.vec_id) for r in found}) > 0.9 * 1500


def test_quotations_give_reply_order(spark):
    # Messages made up for the test.
    rows = [
        (1, 0, "a", "Shall we meet?\nOn Monday?"), (1, 1, "b", "> Shall we  MEET?\nYes."), (1, 2, "c", ">> Shall we meet?\n> Yes.\nFine."),
        (1, 3, "b", "> On Monday?\nNo."), (1, 4, None, None), (1, None, "a", "> Yes."), (2, 0, "a", "> Yes.\nNew."),
    ]
    schema = "conv_id long, turn long, role string, text string"
    found = {(r.conv_id, r.turn): r for r in quotations.link_replies(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.parent_turn, r.root_turn, r.depth) for k, r in found.items()} == {
        (1, 0): (None, 0, 0), (1, 1): (0, 0, 1), (1, 2): (1, 0, 2), (1, 3): (0, 0, 1), (1, 4): (None, 4, 0), (1, None): (None, None, None), (2, 0): (None, 0, 0),
    }
    assert found[1, 2].text == "Fine."
    assert found[1, 4].text is None
    assert quotations.link_replies(spark.createDataFrame([], schema)).count() == 0


def test_quotations_of_repeated_lines_lead_to_who_wrote_them_all(spark):
    # Messages made up for the test.
    texts = [
        "A\nB", "Yes.", "Yes.", "> Yes.\nWhy?", "No.", "A\nB\nC\nD", "> A\n> B\n> C\nRight.", "> B\n> C\nSo?", "A", "D",
        "> A\n> D\nBoth.", "> A\nOne.", "> Yes.\nYes.", "> A\n> E\nHalf.", "> E\nNobody.",
    ]
    rows = [(1, n, "user", text) for n, text in enumerate(texts)]
    found = quotations.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: r.parent_turn for r in found.collect() if r.parent_turn is not None} == {3: 2, 6: 5, 7: 5, 10: 5, 11: 8, 12: 2, 13: 8}


def test_tokenizer_folder_is_a_setting():
    assert default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])


def test_long_threads_lead_to_their_first_message(spark):
    # Made-up messages: each quotes the one before it.
    rows = [("c", n, "user", (f"> line {n - 1}\n" if n else "") + f"line {n}") for n in range(12)]
    found = quotations.link_replies(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert sorted((r.turn, r.root_turn, r.depth) for r in found) == [(n, 0, n) for n in range(12)]

"""The stages of the corpus pipeline on small documents made up for the tests."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = "lang_pred string, foreign boolean, carried int, kept_text string, n_removed long, n_deleted long"


def _documents(spark):
    say = lambda k, n=70: " ".join(f"word{(k * 31 + i * i * 7) % 997} and" for i in range(n)).capitalize() + "."
    shared = " ".join(f"every{i} notice" for i in range(40))  # a passage of over 200 bytes on its own line
    texts = {1: say(1), 2: say(1), 3: say(2) + "\n" + shared, 4: say(3) + "\n" + shared + "\n" + say(4), 5: say(5), 6: None, 7: "", 8: "12 34", 9: say(1).replace("word1 ", "other "), 10: "สวัสดีครับ ทุกคน"}
    rows = [(i, t, "en" if i < 5 else None, "s", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_run_keeps_clean_documents_whole(spark, scratch):
    _documents(spark).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert {1, 3, 4, 5} <= kept and not kept & {2, 6, 7, 8, 10}
    assert max(r.offset + r.length for r in packed) <= 1024


@pytest.mark.parametrize("stage", range(4))
def test_stages_return_the_columns_of_documents(spark, stage):
    """Also where a column has a name that an operator uses, and where there is no row."""
    docs = _documents(spark).selectExpr("*", *(f"cast(null as {kind}) as {name}" for name, kind in map(str.split, CLASHING.split(", "))))
    function = corpus_pipeline.STAGES[stage][1]
    found = function(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert rows[5].text == before[5].text and rows[5].n_chars == before[5].n_chars and rows[5].lang in (None, "en")
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text)
    assert function(spark, docs.limit(0), "").collect() == []


def test_packing_nothing(spark):
    assert corpus_pipeline.STAGES[4][1](spark, _documents(spark).limit(0), "").collect() == []

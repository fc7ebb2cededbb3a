from pyspark.sql import functions as F

from clickwise.functions import decimal_text, iso_seconds_to_epoch_ms, strict_int, title_key, title_key_py, unit_hash


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_keys_examples(spark):
    titles = ["Amélie", "The  MATRIX!", "8½", "ﬁn", "Straße", "ΟΔΟΣ", "?!", None]
    expected = ["amelie", "thematrix", "812", "fin", "straße", "οδοσ", "", None]
    assert _one(spark, title_key, titles) == expected
    assert [title_key_py(t) for t in titles] == expected


def test_title_key_is_idempotent(spark):
    titles = ["Amélie", "ΟΔΟΣ", "The Matrix: Reloaded (2003)"]
    keys = _one(spark, title_key, titles)
    assert _one(spark, title_key, keys) == keys


def test_strict_int(spark):
    values = [" 12 ", "+5", "-7", "5.0", "99999999999", "007", "\t3\r", "1 2", "", "NULL", None]
    assert _one(spark, strict_int, values) == [12, 5, -7, None, None, 7, 3, None, None, None, None]


def test_event_time_rule(spark):
    values = ["2026-03-04T09:05:00", "2026-3-4T9:5:0", "2026-02-30T00:00:00", "2026-03-04T24:00:00",
              "2026-03-04T10:00:00.5", "2026-03-04T10:00:00Z", "2026-03-04 10:00:00", "2026-03-04", "2017-03-01T10:00:05"]
    got = _one(spark, iso_seconds_to_epoch_ms, values)
    assert got == [1772615100000, 1772615100000, None, None, None, None, None, None, 1488362405000]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, iso_seconds_to_epoch_ms, ["2017-03-01T10:00:05"]) == [1488362405000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decimal_text_reads_back(spark):
    values = [4.0, 3.6666666666666665, 0.0005, -3.55, 12345678.5, 0.0, 1e-12]
    texts = _one(spark, decimal_text, values, "double")
    assert texts[:2] == ["4.0", "3.6666666666666665"]
    for v, t in zip(values, texts):
        assert "E" not in t and "." in t
        assert abs(float(t) - v) <= 1e-9 * max(1.0, abs(v))


def test_unit_hash_matches_md5_rule(spark):
    import hashlib
    df = spark.createDataFrame([(1, 2), (30878, 6)], "u int, i int")
    got = [r[0] for r in df.select(unit_hash(42, F.col("u"), F.col("i"))).collect()]
    want = [int(hashlib.md5(f"42:{u}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for u, i in [(1, 2), (30878, 6)]]
    assert got == want

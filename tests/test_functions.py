"""Scalar functions on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from vidlake.functions.text import clean_light, clean_strict, extract_terms, strip_unicode
from vidlake.functions.time import duration_seconds, strict_duration_seconds, to_instant
from vidlake.functions.values import join_tags, log_scale, whole_number


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


DURATIONS = [("PT45S", 45, 45), ("PT2M", 120, 120), ("PT1H2M3S", 3723, 3723), ("P0D", 0, 0),
             ("P1DT2H", 7200, 93600), ("PT1.5S", 5, 1), ("P1M", 60, None), ("junk", 0, None),
             (None, 0, None), ("pt3m10s", 0, None), ("P1W", 0, 604800), ("PT", 0, None), ("P", 0, None),
             ("P1DT", 0, None)]


@pytest.mark.parametrize("text,lenient,strict", DURATIONS)
def test_durations(spark, text, lenient, strict):
    assert one(spark, text, duration_seconds) == lenient
    assert one(spark, text, strict_duration_seconds) == strict


@pytest.mark.parametrize("text,ok", [("2025-01-03T10:00:00Z", True), ("2025-01-03T10:00:00.123Z", True),
                                      ("2025-01-03T19:00:00+09:00", True), ("2025-02-30T10:00:00Z", False),
                                      ("junk", False), ("", False), (None, False), ("2025-01-03", False),
                                      ("2025-01-03T10:00:00", False), ("2025-01-03T10:00:00Z\n", False)])
def test_to_instant(spark, text, ok):
    assert (one(spark, text, to_instant) is not None) == ok


def test_offset_is_same_instant(spark):
    a = one(spark, "2025-01-03T19:00:00+09:00", lambda c: to_instant(c).cast("long"))
    b = one(spark, "2025-01-03T10:00:00Z", lambda c: to_instant(c).cast("long"))
    assert a == b


# Cleaner cases worked out by hand from the cleaning rules; the texts are made up for the test.
CLEANERS = [
    ("いい曲<br>最高！", "いい曲最高", "いい曲 最高！"),
    ("[1:23] サビ 0:10〜0:30 好き", "サビ 好き", "[ ] サビ 好き"),
    ("a 1:23 2:34 b", "a b", "a b"),
    ("a 1:2:34 b 1:02:03", "a b", "a b"),
    ("サビ1:23最高", "サビ123最高", "サビ1:23最高"),
    ("see https://example.com/a ok", "see httpsexamplecoma ok", "see ok"),
    ("@user_1 thanks #live 🎉", "thanks live", "thanks 🎉"),
    ("【MV】新曲 配信中", "MV新曲 配信中", "新曲"),
    ("&quot;hi&quot;", "quothiquot", "&quot;hi&quot;"),
    ("❤️", "", "❤️"),
    ("a　b", "a b", "a b"),
    (None, "", ""),
    ("曲❤️ミナトリウム / 灯台 いい", "曲ミナトリウム 灯台 いい", "曲❤️ いい"),
]


@pytest.mark.parametrize("text,strict,light", CLEANERS)
def test_cleaners(spark, text, strict, light):
    assert one(spark, text, clean_strict) == strict
    assert one(spark, text, clean_light) == light


def test_strip_unicode(spark):
    assert one(spark, "　 a b\t ", strip_unicode) == "a b"


def test_terms(spark):
    got = one(spark, "東京タワーはすごいTokyo 2025年 ひらがな ラーメン", extract_terms)
    assert got == ["東京", "タワー", "Tokyo", "2025", "年", "ラーメン"]


def test_counters_and_tags(spark):
    assert one(spark, "123", whole_number) == 123
    assert one(spark, "12.5", whole_number) == 0
    assert one(spark, None, whole_number) == 0
    assert one(spark, ["a", "b"], join_tags, "v array<string>") == "a,b"
    assert one(spark, [], join_tags, "v array<string>") == ""
    assert one(spark, None, join_tags, "v array<string>") == ""
    assert one(spark, 0, log_scale, "v long") is None
    assert one(spark, None, log_scale, "v long") is None


def test_endless_durations_do_not_end_the_job(spark):
    from vidlake.functions.time import duration_seconds
    df = spark.createDataFrame([("PT9999999999999999H",), ("PT1H2M3S",)], "d string")
    assert [r[0] for r in df.select(duration_seconds("d")).collect()] == [0, 3723]

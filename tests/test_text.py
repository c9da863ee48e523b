"""Cleaners and terms against plain-Python statements of the same rules, over whole tables."""

import regex

from vidlake.functions.text import clean_light, clean_strict
from vidlake.plans.curation import current_comments
from vidlake.plans.text_analysis import (
    clean_comments_light,
    clean_comments_strict,
    comment_terms,
    term_frequency_without_stopwords,
    term_weights,
)

PY_TERMS = regex.compile(r"\p{Han}+|[\p{Katakana}ー]+|[\p{Latin}0-9]+")


def _texts(spark, tables):
    return {r["comment_id"]: r["text_display"] for r in
            current_comments(spark, tables).select("comment_id", "text_display").collect()}


# Comments made up for the test, each for one step of the cleaners, with what must be left.
STRICT = {
    "a<br>b": "ab", "x [1:23] y": "x y", "so 1:23 good": "so good", "hi @some_one there": "hi there",
    "wow!!! (really)": "wow really", "many   spaces ": "many spaces", "歌が、好き！": "歌が好き", "": "", None: "",
}
LIGHT = {
    "a<br>b": "a b", "see http://example.com/x now": "see now", "#tag song": "song", "hi @some_one there": "hi there",
    "【公式】歌": "歌", "wow!!! fine": "wow!!! fine", "全角　空白": "全角 空白", "チャンネル登録 ok": "ok", "": "", None: "",
}


def test_cleaners_step_by_step(spark):
    for cases, clean in ((STRICT, clean_strict), (LIGHT, clean_light)):
        rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", clean("t").alias("c")).collect()
        assert {r["t"]: r["c"] for r in rows} == cases


def test_terms_match_python(spark, sf001):
    strict = {r[0]: r[1] for r in clean_comments_strict(spark, sf001).collect()}
    want = {(k, i, t) for k, text in strict.items() for i, t in enumerate(PY_TERMS.findall(text))}
    got = {(r["comment_id"], r["position"], r["term"]) for r in comment_terms(spark, sf001).collect()}
    assert got == want


def test_frequency_and_weights(spark, sf001):
    strict = {r[0]: r[1] for r in clean_comments_strict(spark, sf001).collect()}
    stop = {"さん", "の", "こと", "ん", "人", "笑", "私", "です", "さ"}
    counts = {}
    for text in strict.values():
        for t in PY_TERMS.findall(text):
            if t not in stop:
                counts[t] = counts.get(t, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:30]
    got = [(r["term"], r["n_occurrences"]) for r in
           term_frequency_without_stopwords(spark, sf001).orderBy("rank").collect()]
    assert got == ranked
    top = max(counts.values())
    weights = {r["term"]: r["weight"] for r in term_weights(spark, sf001).collect()}
    assert weights == {t: c / top for t, c in counts.items()}


def test_supplied_analyzer(spark):
    from vidlake.operators.terms import terms
    df = spark.createDataFrame([("c1", "a bb a"), ("c2", None)], "comment_id string, clean_text string")
    rows = terms(df, "comment_id", "clean_text", analyzer=str.split).orderBy("position").collect()
    assert [(r["comment_id"], r["position"], r["term"]) for r in rows] == [("c1", 0, "a"), ("c1", 1, "bb"),
                                                                         ("c1", 2, "a")]


def test_run_id_from_execution():
    from vidlake.sources.landed import run_id_from
    # A made-up execution id of a workflow run.
    assert run_id_from("workflow:weekly:execution:abc-123") == "abc-123"
    assert run_id_from(None, "req-9") == "req-9"


def test_blank_profile_and_corpus_follow_the_cleaners(spark, sf001, odd):
    from vidlake.plans.exploration import blank_profile, video_comments
    from vidlake.plans.text_analysis import corpus_texts
    for tables in (sf001, odd):
        texts = list(_texts(spark, tables).values())
        cleaned = [r["clean_text"] for r in clean_comments_light(spark, tables).collect()]

        def counts(values):
            return (len(values), sum(v is None for v in values),
                    sum(v is not None and v.strip() == "" for v in values))
        got = {r["stage"]: (r["n_rows"], r["n_null"], r["n_blank"]) for r in blank_profile(spark, tables).collect()}
        assert got == {"raw": counts(texts), "cleaned": counts(cleaned)}
        joined = video_comments(spark, tables).filter("comment_id is not null and text_display is not null").select(
            "comment_id", "video_id", "title", clean_strict("text_display").alias("c")).collect()
        assert sorted(tuple(r) for r in corpus_texts(spark, tables).collect()) == sorted(
            tuple(r) for r in joined if r["c"] != "")


def test_fixed_chunks_match_python(spark, sf001):
    from vidlake.plans.documents import chunk_documents_fixed, read_sheet_documents
    docs = read_sheet_documents(spark, sf001).collect()
    want = set()
    for d in docs:
        n = len(d["text"])
        k = 0
        while n > 0 and (k == 0 or k * 1600 + 400 < n):
            want.add((d["path"], d["row_no"], k, k * 1600, d["text"][k * 1600:k * 1600 + 2000]))
            k += 1
    got = {tuple(r) for r in chunk_documents_fixed(spark, sf001).collect()}
    assert got == want

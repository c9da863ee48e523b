"""Answers and ideas by channel, and replies to images, on rows and with models made up for the test."""

import datetime as dt

from vidlake.plans import answering

VECTORS = [(1, "v1", "love it", [1.0, 0.0]), (2, "v1", " love it ", [1.0, 0.1]), (3, "v1", "too loud", [0.0, 1.0]),
           (4, "v2", "love it", [1.0, 0.0]), (5, "gone", "elsewhere", [1.0, 0.0])]
QUESTIONS = [(1, "answer", " how is it? ", [1.0, 0.0]), (2, "answer", "　", [1.0, 0.0]), (3, "answer", None, [1.0, 0.0]),
             (4, "answer", "who?", [1.0, 0.0]), (5, "answer", "fail", [1.0, 0.0]), (6, "answer", "anywhere", [1.0, 0.0])]


def tables(spark):
    vectors = spark.createDataFrame([(i, v, "t", text, "e", e) for i, v, text, e in VECTORS],
                                    "vec_id long, video_id string, title string, text string, encoder string, embedding array<float>")
    questions = spark.createDataFrame([(i, k, t, "e", e) for i, k, t, e in QUESTIONS],
                                      "question_id long, kind string, text string, encoder string, embedding array<float>")
    about = spark.createDataFrame([(1, "c1"), (2, "c1"), (3, "c1"), (4, "silent"), (5, "c2")], "question_id long, channel_id string")
    videos = spark.createDataFrame([("v1", "c1"), ("v2", "c2"), ("v3", None)], "video_id string, channel_id string")
    return questions, about, vectors, videos


def model_for(calls):
    def model(prompt, **options):
        calls.add(1)
        if "fail" in prompt:
            raise ValueError("no luck")
        return f" {prompt.count('love it')} {prompt.count('- ')} "
    return model


def test_answers_stay_on_the_channel(spark):
    calls = spark.sparkContext.accumulator(0)
    out = answering.answer_by_channel(*tables(spark), model_for(calls))
    rows = {r["question_id"]: r for r in out.collect()}
    assert {i: r["status"] for i, r in rows.items()} == {
        1: "answered", 2: "blank", 3: "blank", 4: "no_hits", 5: "error", 6: "answered"}
    assert calls.value == 3
    assert rows[1]["citations"] == [" 1. love it | sim=1.000000", " 2. too loud | sim=0.000000"]
    assert rows[1]["answer"] == "1 2" and rows[1]["n_hits"] == 2
    assert rows[2]["citations"] == [] and rows[2]["n_hits"] == 0 and rows[2]["answer"] is None
    assert "no luck" in rows[5]["error"] and rows[5]["answer"] is None and rows[5]["n_hits"] == 1
    assert rows[6]["n_hits"] == 3  # all comments, each text once


def test_ideas_come_from_the_channels_comments(spark):
    out = answering.ideas_for_channels(*tables(spark), model_for(spark.sparkContext.accumulator(0)))
    rows = {r["question_id"]: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["context"] == "love it\n love it \ntoo loud" and rows[1]["n_hits"] == 3 and rows[1]["status"] == "answered"
    assert (rows[2]["context"], rows[2]["n_hits"], rows[2]["status"]) == (None, 0, "blank")
    assert (rows[4]["context"], rows[4]["status"]) == (None, "no_hits")
    assert rows[5]["ideas"] is None and rows[5]["status"] == "error" and rows[5]["context"] == "love it"


def test_images_are_captioned_searched_and_answered(spark):
    at, image = dt.datetime(2025, 1, 1), bytearray(b"x")
    turns = [("c", 0, "user", "hi", None, at), ("c", 2, "user", "is it", image, at), ("c", 2, "user", "is it", image, at),
             ("c", 1, "assistant", "hello", None, at), ("c", 5, "user", None, image, at), ("d", 0, "assistant", "pic", image, at)]
    turns = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string, image binary, sent_at timestamp")

    def model(messages, temperature):
        assert temperature == 0.0
        texts = [m["content"][0]["text"] for m in messages]
        return "|".join(texts[1:]) + f"|{'too loud' in texts[0]}|{len(messages[-1]['content'])}"

    out = answering.answer_images(turns, tables(spark)[2], model, lambda data: " too loud", k=1)
    assert sorted((tuple(r) for r in out.collect()), key=lambda r: r[1]) == [
        ("c", 2, "is it", " too loud", "is it too loud", [3], 2, "hi|hello|is it too loud|True|2"),
        ("c", 5, None, " too loud", " too loud", [3], 3, "hi|hello|is it| too loud|True|2")]

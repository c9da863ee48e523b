"""Context, parsing, chunking, chat and model calls on hand-made rows and the faq_responses table."""

import json
import re

from vidlake.operators.chunking import chunk_by_separators, chunk_fixed, split_text
from vidlake.plans import answering
from vidlake.plans.answering import answer, parse_faq_responses
from vidlake.rag import chat as C
from vidlake.rag.context import assemble_context
from vidlake.rag.generate import generate, generate_once
from vidlake.sources.sheets import sheet_documents
from vidlake.sources.tables import read_table


def test_newline_context_is_cut(spark):
    hits = spark.createDataFrame([(1, 1, "a" * 7000), (1, 2, "b" * 7000), (2, 1, None)],
                                 "question_id long, rank int, text string")
    rows = {(r["question_id"], r["style"]): r for r in assemble_context(hits).collect()}
    assert len(rows[(1, "newline")]["context"]) == 12000
    assert len(rows[(1, "paragraph")]["context"]) == 14002
    assert rows[(1, "bullet")]["context"].startswith("- aaa")
    assert rows[(2, "newline")]["context"] == "" and rows[(2, "newline")]["n_hits"] == 1


# Model outputs made up for the test: a list, a fenced list, defaults, a lone object, prose, empty.
BODIES = [
    (1, '[{"question": "q1", "answer": "a1", "evidence": ["e"]}, {"question": 3}]'),
    (2, 'Here you go\n```json\n[{"question": "q2", "answer": "a2"}]\n```'),
    (3, "[{}]"),
    (4, '{"question": "q", "answer": "a"}'),
    (5, "no faqs today"),
    (6, "[]"),
    (7, None),
    (8, '[{"question": "q", "answer": "a"'),
    (9, json.dumps([{"question": f"q{i}"} for i in range(9)])),
]


def _python_faqs(body, n=6):
    if body is None:
        return [(None, None, None, None, None)]
    t = body.strip()
    cand = t if t.startswith("[") else None
    if cand is None:
        m = re.search(r"```json(.*?)```", body, re.S)
        if m and m.group(1).strip().startswith("["):
            cand = m.group(1).strip()
    try:
        items = json.loads(cand) if cand is not None else None
    except ValueError:
        items = None
    if not isinstance(items, list):
        return [(None, None, None, None, body)]
    out = []
    for i, it in enumerate(items[:n], start=1):
        it = it if isinstance(it, dict) else {}
        q, a, e = it.get("question"), it.get("answer"), it.get("evidence")
        out.append((i, q if isinstance(q, str) else "", a if isinstance(a, str) else "",
                    e if isinstance(e, list) else [], None))
    return out


def test_parse_matches_python_on_table(spark, sf001):
    got = sorted((r["response_id"], r["faq_no"] or 0, r["question"], r["answer"],
                  tuple(r["evidence"]) if r["evidence"] is not None else None, r["raw"])
                 for r in parse_faq_responses(spark, sf001).collect())
    want = sorted((row["response_id"], f[0] or 0, f[1], f[2], tuple(f[3]) if f[3] is not None else None, f[4])
                  for row in read_table(spark, sf001, "faq_responses").collect()
                  for f in _python_faqs(row["body"]))
    assert got == want


def test_fixed_chunks(spark):
    df = spark.createDataFrame([("p", 1, "x" * 4000), ("p", 2, ""), ("p", 3, "short")],
                               "path string, row_no int, text string")
    rows = chunk_fixed(df, ["path", "row_no"]).orderBy("row_no", "chunk_no").collect()
    assert [(r["row_no"], r["start"], len(r["text"])) for r in rows] == [
        (1, 0, 2000), (1, 1600, 2000), (1, 3200, 800), (3, 0, 5)]


def test_separator_chunks_cover_the_text():
    text = "\n\n".join(" ".join(f"w{i}x{j}" for j in range(120)) for i in range(12))
    chunks = [c for _, c in split_text(text, 300, 60)]
    assert all(text[at:at + len(c)] == c for at, c in split_text(text, 300, 60))
    assert all(len(c) <= 300 for c in chunks)
    words = set(text.split())
    assert words == set(w for c in chunks for w in c.split())
    assert [len(c) for _, c in split_text("a" * 4500, 2000, 400)] == [2000, 2000, 1300]


def test_separator_chunks_in_spark(spark):
    df = spark.createDataFrame([("p", 1, "one two three " * 300)], "path string, row_no int, text string")
    rows = chunk_by_separators(df, ["path", "row_no"], size=500, overlap=100).collect()
    assert len(rows) > 1 and all(len(r["text"]) <= 500 for r in rows)


def test_sheet_documents(spark):
    # A sheet made up for the test: byte-order mark, CRLF, quoted comma, doubled quote, line break, blank line.
    content = ('﻿name , note,extra\r\n"Aki, S","say ""hi""\nthere",x,overflow\r\n\r\nBo\r\n').encode("utf-8")
    files = spark.createDataFrame([("s.csv", bytearray(content))], "path string, content binary")
    rows = sheet_documents(files).orderBy("row_no").collect()
    assert [(r["row_no"], r["text"]) for r in rows] == [
        (1, 'name: Aki, S\nnote: say "hi"\nthere\nextra: x'), (2, "name: Bo\nnote: \nextra: ")]


# Conversation rows made up for the test; (c1, 1) is delivered twice.
TURNS = [("c1", 0, "user", "hello"), ("c1", 1, "assistant", "hi"), ("c1", 1, "assistant", "hi"),
         ("c1", 2, "user", "more"), ("c2", 5, "user", None)]


def test_history_and_transcript(spark):
    df = spark.createDataFrame(TURNS, "conv_id string, turn int, role string, text string")
    hist = {(r["conv_id"], r["turn"]): r["n_history"] for r in C.with_history(df).collect()}
    assert hist == {("c1", 0): 0, ("c1", 2): 2, ("c2", 5): 0}
    tr = {r["conv_id"]: (r["transcript"], r["n_turns"]) for r in C.transcripts(df).collect()}
    assert tr["c1"] == ("user: more\nassistant: hi\nuser: hello", 3)
    assert tr["c2"] == ("user: ", 1)


def test_messages_with_image(spark):
    df = spark.createDataFrame(
        [("c1", 2, "what is this", [], "ctx", bytearray(b"\x89PNG"))],
        "conv_id string, turn int, text string, history array<struct<turn:int,role:string,text:string>>, "
        "context string, image binary")
    msgs = C.chat_messages(df).first()["messages"]
    assert [m["role"] for m in msgs] == ["system", "user"]
    assert "ctx" in msgs[0]["content"][0]["text"]
    assert msgs[1]["content"][1]["image_url"] == "data:image/jpeg;base64,iVBORw=="


def test_generate_records_errors(spark):
    def model(prompt, **options):
        if "boom" in prompt:
            raise ValueError("bad prompt")
        return prompt.upper() + str(options.get("temperature"))
    df = spark.createDataFrame([(1, "ok"), (2, "boom"), (3, None)], "id long, prompt string")
    rows = {r["id"]: r for r in generate(df, "prompt", model, ["id"], options={"temperature": 0}).collect()}
    assert rows[1]["response"] == "OK0" and rows[1]["error"] is None
    assert rows[2]["response"] is None and "bad prompt" in rows[2]["error"]
    assert rows[3]["response"] is None and rows[3]["error"] is None


def test_generate_once_skips_answered_prompts(spark, scratch):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt, **_):
        calls.add(1)
        return prompt[::-1]
    df = spark.createDataFrame([(1, "abc"), (2, "xyz"), (3, "abc")], "id long, prompt string")
    first = generate_once(df, "prompt", model, f"{scratch}/answers", ["id"]).collect()
    before = calls.value
    again = generate_once(df, "prompt", model, f"{scratch}/answers", ["id"]).collect()
    assert before == 2 and calls.value == before
    assert sorted((r["id"], r["response"]) for r in again) == sorted((r["id"], r["response"]) for r in first)


def test_answer_skips_blank_and_hitless(spark):
    questions = spark.createDataFrame([(1, "what?", [1.0, 0.0]), (2, "  ", [1.0, 0.0]), (3, "why", [0.0, 0.0])],
                                      "question_id long, text string, embedding array<float>")
    corpus = spark.createDataFrame([(10, "good song", [1.0, 0.1])], "vec_id long, text string, embedding array<float>")
    def model(prompt, **_):
        return "answer"
    rows = {r["question_id"]: r for r in answer(questions, corpus, model).collect()}
    assert rows[1]["status"] == "answered" and rows[1]["answer"] == "answer"
    assert rows[2]["status"] == "blank_question" and rows[2]["prompt"] is None
    assert rows[3]["status"] == "no_hits" and rows[3]["answer"] is None
    assert rows[1]["citations"] == [" 1. good song | sim=" + f"{1 / (1.01 ** 0.5):.6f}"]


def test_generate_in_batches(spark):
    sizes = spark.sparkContext.accumulator(0)

    def model(prompts, **_):
        sizes.add(1)
        return [p * 2 for p in prompts]
    df = spark.createDataFrame([(i, str(i)) for i in range(7)] + [(99, None)], "id long, prompt string").coalesce(1)
    rows = {r["id"]: r["response"] for r in generate(df, "prompt", model, ["id"], batch_size=3).collect()}
    assert rows[5] == "55" and rows[99] is None and sizes.value == 3


def test_sheet_fields_may_be_long_and_hold_a_lone_carriage_return(spark):
    from vidlake.sources.sheets import sheet_records
    assert sheet_records(("a,b\n" + "x" * 200_000 + ",1\ry\n").encode()) == ["a: " + "x" * 200_000 + "\nb: 1\ry"]


def test_faqs_call_the_model_once_per_topic(spark, scratch):
    from vidlake.plans.answering import faqs

    def model(prompt, **options):
        with open(f"{scratch}/calls", "a") as f:
            f.write("x")
        return '[{"question": "q", "answer": "a"}]'
    # Topics and comment vectors made up for the test; the blank topic is not asked about.
    topics = spark.createDataFrame([(1, "faq", "t", "e", [1.0, 0.0]), (2, "faq", " ", "e", [1.0, 0.0])],
                                   "question_id long, kind string, text string, encoder string, embedding array<float>")
    vectors = spark.createDataFrame([(1, "c", "v", "title", "text", "e", [1.0, 0.0])],
                                    "vec_id long, comment_id string, video_id string, title string, text string, "
                                    "encoder string, embedding array<float>")
    rows = faqs(topics, vectors, model).collect()
    assert [(r["question_id"], r["question"], r["error"]) for r in rows] == [(1, "q", None)]
    assert open(f"{scratch}/calls").read() == "x"


def test_last_turn_gets_caption_and_history(spark):
    """A made-up chat: the caption joins the question, and only the last user turn is asked."""
    turns = spark.createDataFrame(
        [("a", 1, "user", "first", None), ("a", 2, "assistant", "reply", None), ("a", 4, "user", "what is ", bytearray(b"x")),
         ("a", 4, "user", "what is ", bytearray(b"x")), ("a", 5, "assistant", "later", None), ("b", 1, "assistant", "alone", None)],
        "conv_id string, turn int, role string, text string, image binary")
    vectors = spark.createDataFrame([(1, "a guitar"), (2, "a drum"), (3, None)], "vec_id long, text string")
    rows = answering.messages_for(turns, vectors, only_last=True, captioner=lambda image: "a guitar").collect()
    assert [(r["conv_id"], r["turn"], r["n_messages"]) for r in rows] == [("a", 4, 4)]
    texts = [m["content"][0]["text"] for m in rows[0]["messages"]]
    assert texts[1:] == ["first", "reply", "what is a guitar"]
    assert "a guitar" in texts[0]


def test_every_template_is_reachable(spark, sf001):
    plans = {"answer": {"k": 2, "template": "ideas", "style": "newline"},
             "faq": {"k": 1, "template": "summary", "style": "bullet"}}
    rows = answering.render_prompts(spark, sf001, plans).filter("prompt is not null").collect()
    endings = {r["template"]: r["prompt"].rsplit("\n", 1)[-1] for r in rows}
    assert endings == {"ideas": "Ideas:", "summary": "Summary:"}

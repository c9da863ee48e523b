"""Question answering, FAQ and suggestion jobs, and chat jobs over whole tables.

Jobs that call a model take it as an argument (a callable, see
``vidlake.rag.generate``); retrieval uses the stored question and comment
vectors, so questions are matched to comments of the same encoder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import no_text, strip_unicode
from vidlake.operators import knn as K
from vidlake.operators.embed import embed
from vidlake.plans.curation import current_videos
from vidlake.plans.retrieval import knn, retrieve_distinct, retrieve_distinct_comments
from vidlake.rag import chat as C
from vidlake.rag.context import assemble_context as _assemble
from vidlake.rag.context import cite, context_column, ordered_texts, style_context
from vidlake.rag.generate import generate
from vidlake.rag.parse import parse_faqs, parse_improvements
from vidlake.rag.prompts import render_prompt
from vidlake.session import work_dir
from vidlake.sources.tables import read_table

# Hits retrieved per question kind, and the template and context style each uses.
PLANS = {
    "answer": {"k": 8, "template": "answer", "style": "newline"},
    "faq": {"k": 15, "template": "faqs", "style": "bullet"},
    "suggest": {"k": 12, "template": "improvements", "style": "paragraph"},
}


def _questions(spark, tables_dir):
    return read_table(spark, tables_dir, "questions")


def _vectors(spark, tables_dir):
    return read_table(spark, tables_dir, "comment_vectors")


def assemble_context(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each question's ``k`` retrieved comment texts joined into context, in three styles."""
    hits = knn(_questions(spark, tables_dir), _vectors(spark, tables_dir), k)
    return _assemble(hits)


def cited_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable citation lines for each question's distinct retrieved comments."""
    return cite(retrieve_distinct_comments(spark, tables_dir))


def prompts_for(questions: DataFrame, vectors: DataFrame, n_faqs: int = 6, plans: dict = PLANS) -> DataFrame:
    """One prompt per question, by kind: an answer, FAQs as JSON, or improvements.

    ``plans`` gives each kind its number of hits, context style and template, which
    may be any of ``TEMPLATES`` (ideas and summaries too); the FAQ prompt leaves the
    topic out (it only steers retrieval).  Blank questions get no prompt.
    """
    k_max = max(p["k"] for p in plans.values())
    hits = knn(questions, vectors, k_max, digits=None)
    limits = F.create_map(*[x for kind, p in plans.items() for x in (F.lit(kind), F.lit(p["k"]))])
    asked = questions.select("question_id", "kind", strip_unicode("text").alias("question")).filter(
        F.col("kind").isin(list(plans)))
    hits = hits.join(asked.select("question_id", "kind"), "question_id").filter(
        F.col("rank") <= F.element_at(limits, F.col("kind")))
    rows = asked.join(ordered_texts(hits), "question_id", "left")
    prompt, template = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, plan in plans.items():
        question = None if plan["template"] == "faqs" else F.col("question")
        filled = render_prompt(plan["template"], question=question, context=style_context(F.col("texts"), plan["style"]), n=n_faqs)
        prompt = F.when(F.col("kind") == kind, filled).otherwise(prompt)
        template = F.when(F.col("kind") == kind, plan["template"]).otherwise(template)
    return rows.select("question_id", "kind", template.alias("template"),
                       F.coalesce(F.array_size("texts"), F.lit(0)).cast("int").alias("n_hits"),
                       F.when(F.length("question") > 0, prompt).alias("prompt"))


def render_prompts(spark: SparkSession, tables_dir: str, plans: dict = PLANS) -> DataFrame:
    """One filled prompt per question, with the template that ``plans`` names for the question's kind."""
    return prompts_for(_questions(spark, tables_dir), _vectors(spark, tables_dir), plans=plans)


def question_prompts(questions: DataFrame) -> DataFrame:
    """A plain prompt per non-blank question text, for models that answer without retrieval."""
    q = questions.select("question_id", strip_unicode("text").alias("question"))
    return q.filter(F.length("question") > 0).select(
        "question_id", render_prompt("Question: {question}\nAnswer:", question=F.col("question")).alias("prompt"))


def generate_responses(spark: SparkSession, tables_dir: str, model: Callable) -> DataFrame:
    """One model response (or error) per question prompt."""
    return generate(question_prompts(_questions(spark, tables_dir)), "prompt", model, ["question_id"])


def parse_faq_responses(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """Stored model FAQ output parsed into numbered question, answer and evidence rows."""
    return parse_faqs(read_table(spark, tables_dir, "faq_responses"), "response_id", "body", n)


def answer(questions: DataFrame, vectors: DataFrame, model: Callable | None = None, k: int = 8) -> DataFrame:
    """Answers with cited hits.  Blank questions and questions without hits never reach the model.

    Without a model the prompt and citations are returned and ``answer`` is null.
    """
    q = questions.select("question_id", strip_unicode("text").alias("question"),
                         no_text("text").alias("_blank"))
    hits = retrieve_distinct(questions, vectors, k)
    ctx = context_column(hits, style="newline")
    cites = cite(hits).groupBy("question_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "citation"))), lambda x: x["citation"])
        .alias("citations"))
    rows = q.join(ctx, "question_id", "left").join(cites, "question_id", "left")
    askable = ~F.col("_blank") & (F.coalesce("n_hits", F.lit(0)) > 0)
    rows = rows.withColumn("prompt", F.when(askable, render_prompt(
        "answer", question=F.col("question"), context=F.col("context"))))
    status = (F.when(F.col("_blank"), F.lit("blank_question"))
              .when(F.coalesce("n_hits", F.lit(0)) == 0, F.lit("no_hits")))
    if model is None:
        out = rows.withColumn("answer", F.lit(None).cast("string")).withColumn("error", F.lit(None).cast("string"))
        status = status.otherwise(F.lit("not_generated"))
    else:
        answered = generate(rows.filter(askable), "prompt", model, ["question_id"], response="answer")
        out = rows.join(answered.select("question_id", "answer", "error"), "question_id", "left")
        status = status.when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.lit("answered"))
    return out.select("question_id", "question", F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                      F.coalesce("citations", F.array().cast("array<string>")).alias("citations"),
                      "prompt", "answer", "error", status.alias("status"))


def answer_questions(spark: SparkSession, tables_dir: str, model: Callable | None = None) -> DataFrame:
    """Every question answered from its eight most similar distinct comments, with citations."""
    return answer(_questions(spark, tables_dir), _vectors(spark, tables_dir), model)


NATURAL_ANSWER = (
    "Answer the question with a short, natural summary of what the viewer comments below say about it. "
    "Use nothing but the comments.\n\nComments:\n{context}\n\nQuestion: {question}\nAnswer:")


def channel_vectors(vectors: DataFrame, videos: DataFrame) -> DataFrame:
    """Comment vectors with the channel of their video."""
    return vectors.join(videos.select("video_id", "channel_id").dropna(), "video_id")


def with_replies(questions: DataFrame, prompts: DataFrame, template: str, model: Callable, response: str) -> DataFrame:
    """Every question with the columns of its prompt, the model's reply, error and ``status``.

    ``prompts`` has a row for each question that found comments.  Status is
    ``blank`` for null or blank text, ``no_hits`` without comments, else
    ``answered`` or ``error``.  Only the last two reach the model, once each.
    """
    rows = questions.select("question_id", strip_unicode("text").alias("question"), no_text("text").alias("_blank"))
    ready = prompts.join(rows.filter("not _blank").select("question_id", "question"), "question_id")
    kept = [c for c in prompts.columns if c != "question_id"]
    ready = ready.select("question_id", *kept, render_prompt(
        template, question=F.col("question"), context=F.col("context")).alias("prompt"))
    asked = generate(ready, "prompt", model, ["question_id", *kept], response=response)
    status = (F.when(F.col("_blank"), "blank").when(F.col("n_hits").isNull(), "no_hits")
              .when(F.col("error").isNotNull(), "error").otherwise("answered"))
    out = questions.join(rows.select("question_id", "_blank"), "question_id").join(asked, "question_id", "left")
    return out.withColumn("status", status).withColumn("n_hits", F.coalesce("n_hits", F.lit(0)))


def answer_by_channel(questions: DataFrame, question_channels: DataFrame, vectors: DataFrame, videos: DataFrame,
                      model: Callable, k: int = 8) -> DataFrame:
    """Each question answered with a summary of the ``k`` most similar distinct comments on its channel.

    A question without a channel is answered from all comments.  See
    ``with_replies`` for ``status``; blank questions have no hits or citations.
    """
    about = questions.join(question_channels.select("question_id", "channel_id"), "question_id", "left")
    hits = retrieve_distinct(about.filter("channel_id is not null"), channel_vectors(vectors, videos), k, ("channel_id",))
    hits = hits.unionByName(retrieve_distinct(about.filter("channel_id is null"), vectors, k))
    lines = hits.join(cite(hits), ["question_id", "rank"]).groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "text", "citation"))).alias("h"))
    prompts = lines.select("question_id", F.size("h").cast("int").alias("n_hits"), F.col("h.citation").alias("citations"),
                           style_context(F.col("h.text"), "bullet").alias("context"))
    out = with_replies(questions, prompts, NATURAL_ANSWER, model, "answer")
    return out.select("question_id", "status", "n_hits", F.coalesce("citations", F.array().cast("array<string>")).alias("citations"),
                      F.when(F.col("status") == "answered", strip_unicode("answer")).alias("answer"), "error")


def answer_questions_rows(spark: SparkSession, tables_dir: str, model: Callable) -> DataFrame:
    """Every question of kind 'answer' with its status, citations and a summary of comments on its channel."""
    return answer_by_channel(_questions(spark, tables_dir).filter("kind = 'answer'"),
                             read_table(spark, tables_dir, "question_channels"), _vectors(spark, tables_dir),
                             current_videos(spark, tables_dir), model)


def ideas_for_channels(questions: DataFrame, question_channels: DataFrame, vectors: DataFrame, videos: DataFrame,
                       model: Callable, k: int = 8) -> DataFrame:
    """Three to six ideas per question about a channel, drawn from that channel's ``k`` most similar comments."""
    about = questions.join(question_channels.select("question_id", "channel_id"), "question_id")
    hits = knn(about, channel_vectors(vectors, videos), k, digits=None, match=("encoder", "channel_id"))
    out = with_replies(about, context_column(hits, style="newline"), "ideas", model, "ideas")
    return out.select("question_id", "channel_id", "status", "n_hits", "context",
                      F.when(F.col("status") == "answered", F.col("ideas")).alias("ideas"), "error")


def channel_ideas(spark: SparkSession, tables_dir: str, model: Callable) -> DataFrame:
    """Concrete ideas for every question about a channel, from that channel's own comments."""
    return ideas_for_channels(_questions(spark, tables_dir), read_table(spark, tables_dir, "question_channels"),
                              _vectors(spark, tables_dir), current_videos(spark, tables_dir), model)


def faqs(questions: DataFrame, vectors: DataFrame, model: Callable, k: int = 15, n: int = 6) -> DataFrame:
    """FAQ rows per topic question: retrieve ``k`` comments, prompt without the topic, parse the JSON."""
    topics = questions.filter((F.col("kind") == "faq") & ~no_text("text"))
    hits = knn(topics, vectors, k, digits=None)
    ctx = context_column(hits, style="bullet")
    prompts = topics.select("question_id").join(ctx, "question_id").select(
        "question_id", render_prompt("faqs", context=F.col("context"), n=n).alias("prompt"))
    out = generate(prompts, "prompt", model, ["question_id"])
    return parse_faqs(out, "question_id", "response", n, keep=["error"])


def generate_faqs(spark: SparkSession, tables_dir: str, model: Callable, n: int = 6) -> DataFrame:
    """Per FAQ topic, ``n`` FAQ rows written by the model from 15 retrieved comments."""
    return faqs(_questions(spark, tables_dir), _vectors(spark, tables_dir), model, 15, n)


def improvements(questions: DataFrame, vectors: DataFrame, model: Callable, k: int = 12) -> DataFrame:
    """Improvement rows per issue question from ``k`` retrieved comments."""
    issues = questions.filter((F.col("kind") == "suggest") & ~no_text("text")).select(
        "question_id", "text", "encoder", "embedding")
    hits = knn(issues, vectors, k, digits=None)
    ctx = context_column(hits, style="paragraph")
    prompts = issues.select("question_id", strip_unicode("text").alias("question")).join(
        ctx, "question_id").select("question_id", render_prompt(
            "improvements", question=F.col("question"), context=F.col("context")).alias("prompt"))
    out = generate(prompts, "prompt", model, ["question_id"])
    return parse_improvements(out, "question_id", "response", 7, keep=["error"])


def suggest_improvements(spark: SparkSession, tables_dir: str, model: Callable) -> DataFrame:
    """Per issue question, five to seven improvements with reason and action from 12 retrieved comments."""
    return improvements(_questions(spark, tables_dir), _vectors(spark, tables_dir), model)


# ---------------------------------------------------------------------------
# Chat

def _turns(spark, tables_dir):
    return read_table(spark, tables_dir, "chat_turns")


def chat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user turn with the ordered messages before it."""
    return C.with_history(_turns(spark, tables_dir))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation as 'role: text' lines, newest first."""
    return C.transcripts(_turns(spark, tables_dir))


def chunk_index(vectors: DataFrame, dim: int = 384) -> DataFrame:
    """The stored comment texts embedded with the native encoder, as a chunk index for chat."""
    texts = vectors.select("vec_id", strip_unicode("text").alias("text")).filter(F.length("text") > 0)
    return embed(texts, "text", None, dim=dim)


def chat_context(user_turns: DataFrame, chunks: DataFrame, k: int = 3, dim: int = 384) -> DataFrame:
    """(conv_id, turn, context): the ``k`` chunks nearest to each user turn's text, blank-line joined."""
    queries = embed(user_turns.select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("q")), "q", None, dim=dim)
    hits = K.top_k(queries, chunks, query_id=["conv_id", "turn"], corpus_id="vec_id", k=k, metric="l2")
    hits = hits.join(chunks.select("vec_id", "text"), "vec_id").withColumn("key", F.struct("conv_id", "turn"))
    ctx = context_column(hits, key="key", style="paragraph").select("key.*", "*").drop("key")
    return queries.select("conv_id", "turn").join(ctx, ["conv_id", "turn"], "left")


def messages_for(turns: DataFrame, vectors: DataFrame, only_last: bool = False,
                 captioner: Callable | None = None) -> DataFrame:
    """Model input messages per user turn (or only each conversation's last user turn).

    With a ``captioner`` the caption of a turn's image is appended to its text,
    for retrieval as for the model.  Captions are stored, so each is made once.
    """
    users = C.last_with_history(turns) if only_last else C.with_history(turns)
    if captioner is not None:
        asked = C.with_image_query(turns.join(users.select("conv_id", "turn"), ["conv_id", "turn"], "left_semi"), captioner)
        path = work_dir(turns.sparkSession, "captions")
        asked.select("conv_id", "turn", "question").write.parquet(path)
        users = users.join(turns.sparkSession.read.parquet(path), ["conv_id", "turn"]).withColumn("text", F.col("question")).drop("question")
    images = C.messages_once(turns).select("conv_id", F.col("turn").cast("int").alias("turn"), "image")
    users = users.join(images, ["conv_id", "turn"], "left")
    ctx = chat_context(users.select("conv_id", "turn", "text"), chunk_index(vectors))
    return C.chat_messages(users.join(ctx, ["conv_id", "turn"], "left"))


def chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user turn's model input: context from the three nearest comments, history, the message."""
    return messages_for(_turns(spark, tables_dir), _vectors(spark, tables_dir))


def image_questions(spark: SparkSession, tables_dir: str, captioner: Callable) -> DataFrame:
    """User turns with the caption of their uploaded image appended to the question."""
    return C.with_image_query(_turns(spark, tables_dir), captioner)


def chat_replies(spark: SparkSession, tables_dir: str, model: Callable, captioner: Callable | None = None) -> DataFrame:
    """The next assistant reply of every conversation, at temperature zero."""
    msgs = messages_for(_turns(spark, tables_dir), _vectors(spark, tables_dir), only_last=True, captioner=captioner)
    out = generate(msgs, "messages", model, ["conv_id", "turn"], options={"temperature": 0.0}, response="reply")
    return out.select("conv_id", "turn", "reply", "error")


def answer_images(turns: DataFrame, vectors: DataFrame, model: Callable, captioner: Callable,
                  encoder: Callable | None = None, k: int = 3) -> DataFrame:
    """A reply to every user message with an image, from the ``k`` comments nearest to text and caption.

    ``encoder`` must be the one that made the stored vectors; without it the
    comment texts and the queries are both encoded natively.  Captions are stored,
    so each is made once; earlier images are not part of the history.
    """
    spark = turns.sparkSession
    asked = C.image_turns(turns)
    path = work_dir(spark, "captions")
    C.with_image_query(turns.filter("image is not null"), captioner).select(
        "conv_id", "turn", "caption", F.coalesce("question", F.lit("")).alias("query")).write.parquet(path)
    captions = spark.read.parquet(path)
    stored = vectors if encoder is not None else chunk_index(vectors)
    hits = K.top_k(embed(captions, "query", encoder), stored, query_id=["conv_id", "turn"], corpus_id="vec_id", k=k, metric="l2")
    found = hits.join(vectors.select("vec_id", "text"), "vec_id").groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", F.coalesce("text", F.lit("")).alias("text")))).alias("h"))
    rows = asked.join(captions, ["conv_id", "turn"]).join(found, ["conv_id", "turn"], "left")
    messages = C.chat_messages(rows.select("conv_id", "turn", F.col("query").alias("text"), "history", "image",
                                           style_context(F.col("h.text"), "paragraph").alias("context")))
    replies = generate(messages, "messages", model, ["conv_id", "turn"], options={"temperature": 0.0}, response="reply")
    return rows.join(replies.select("conv_id", "turn", "reply"), ["conv_id", "turn"]).select(
        "conv_id", "turn", "text", "caption", "query",
        F.coalesce("h.vec_id", F.array().cast("array<long>")).alias("vec_ids"), "n_history", "reply")


def answer_image_turns(spark: SparkSession, tables_dir: str, model: Callable, captioner: Callable,
                       encoder: Callable | None = None) -> DataFrame:
    """Every chat turn with an uploaded image, captioned and answered from the comments found."""
    return answer_images(_turns(spark, tables_dir), _vectors(spark, tables_dir), model, captioner, encoder)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the landed tables.

def _reference_sql():
    from vidlake.plans.retrieval import KNN_COMMENTS_SQL, RETRIEVE_DISTINCT_COMMENTS_SQL
    return KNN_COMMENTS_SQL, RETRIEVE_DISTINCT_COMMENTS_SQL


_KNN_SQL, _DISTINCT_SQL = _reference_sql()
ASSEMBLE_CONTEXT_SQL = f"""
WITH h AS ({_KNN_SQL})
SELECT question_id, 'newline' AS style,
       substring(string_agg(coalesce(text, ''), chr(10) ORDER BY rank), 1, 12000) AS context,
       CAST(count(*) AS INTEGER) AS n_hits FROM h GROUP BY question_id
UNION ALL
SELECT question_id, 'bullet', string_agg('- ' || coalesce(text, ''), chr(10) ORDER BY rank),
       CAST(count(*) AS INTEGER) FROM h GROUP BY question_id
UNION ALL
SELECT question_id, 'paragraph', string_agg(coalesce(text, ''), chr(10) || chr(10) ORDER BY rank),
       CAST(count(*) AS INTEGER) FROM h GROUP BY question_id"""
CITED_HITS_SQL = f"""
SELECT question_id, rank, printf('%2d. %s | sim=%.6f', rank, substring(text, 1, 80), score) AS citation
FROM ({_DISTINCT_SQL})"""
_TURNS_SQL = "SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns"
CHAT_HISTORY_SQL = f"""
SELECT conv_id, turn, text, history, CAST(len(history) AS INTEGER) AS n_history FROM (
  SELECT conv_id, turn, role, text,
         coalesce(list({{'turn': turn, 'role': role, 'text': text}}) OVER (PARTITION BY conv_id ORDER BY turn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS history
  FROM ({_TURNS_SQL})) WHERE role = 'user'"""
CHAT_TRANSCRIPTS_SQL = f"""
SELECT conv_id, string_agg(role || ': ' || coalesce(text, ''), chr(10) ORDER BY turn DESC) AS transcript,
       CAST(count(*) AS INTEGER) AS n_turns
FROM ({_TURNS_SQL}) GROUP BY conv_id"""

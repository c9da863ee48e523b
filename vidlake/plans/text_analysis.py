"""Text jobs over current comments: the two cleaners, terms, frequencies and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import clean_light, clean_strict
from vidlake.operators import terms as TM
from vidlake.operators.profile import ranked
from vidlake.plans.curation import current_comments
from vidlake.plans.exploration import video_comments


def clean_comments_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment text reduced to letters, digits and single spaces, per current comment."""
    return current_comments(spark, tables_dir).select(
        "comment_id", clean_strict("text_display").alias("clean_text"))


def clean_comments_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment text without markup, links, tags, mentions, credits, promotion and time marks."""
    return current_comments(spark, tables_dir).select(
        "comment_id", clean_light("text_display").alias("clean_text"))


def comment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term occurrence of every strictly cleaned comment, in order."""
    return TM.terms(clean_comments_strict(spark, tables_dir), "comment_id", "clean_text")


def _top_terms(spark, tables_dir, n, stopwords):
    counts = TM.term_counts(comment_terms(spark, tables_dir), stopwords)
    out = ranked(counts, [F.col("n_occurrences").desc(), F.col("term").asc()], n)
    return out.select("rank", "term", "n_occurrences")


def term_frequency(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The ``n`` most frequent terms across current comments, counting occurrences."""
    return _top_terms(spark, tables_dir, n, ())


def term_frequency_without_stopwords(spark: SparkSession, tables_dir: str, n: int = 30,
                                     stopwords=TM.DEFAULT_STOPWORDS) -> DataFrame:
    """The ``n`` most frequent terms once the stopwords are removed."""
    return _top_terms(spark, tables_dir, n, stopwords)


def term_weights(spark: SparkSession, tables_dir: str, stopwords=TM.DEFAULT_STOPWORDS) -> DataFrame:
    """Relative weight of every term after stopword removal (the numbers behind a word cloud)."""
    return TM.term_weights(TM.term_counts(comment_terms(spark, tables_dir), stopwords))


def corpus_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, non-blank comment texts with their video and title: the corpus before embedding."""
    joined = video_comments(spark, tables_dir).filter(
        F.col("comment_id").isNotNull() & F.col("text_display").isNotNull())
    out = joined.select("comment_id", "video_id", "title", clean_strict("text_display").alias("clean_text"))
    return out.filter(F.length("clean_text") > 0)

"""Sheet and corpus jobs: CSV documents, chunks, embeddings and saved vector indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import strip_unicode
from vidlake.operators.chunking import chunk_by_separators, chunk_fixed
from vidlake.operators.embed import HASHING_ENCODER, embed
from vidlake.plans.curation import current_comments
from vidlake.plans.text_analysis import corpus_texts
from vidlake.session import work_dir
from vidlake.sources.sheets import sheet_documents
from vidlake.sources.tables import read_table
from vidlake.sources.vectors import load_index, save_index


def read_sheet_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'header: value' document per data record of every uploaded CSV sheet."""
    return sheet_documents(read_table(spark, tables_dir, "sheet_files"))


def chunk_documents_fixed(spark: SparkSession, tables_dir: str, size: int = 2000,
                          overlap: int = 400) -> DataFrame:
    """Sheet documents in fixed-stride chunks of ``size`` characters overlapping by ``overlap``."""
    return chunk_fixed(read_sheet_documents(spark, tables_dir), ["path", "row_no"], "text", size, overlap)


def chunk_documents(spark: SparkSession, tables_dir: str, size: int = 2000,
                    overlap: int = 400) -> DataFrame:
    """Sheet documents in chunks of at most ``size`` characters, broken at the coarsest separator."""
    return chunk_by_separators(read_sheet_documents(spark, tables_dir), ["path", "row_no"], "text",
                               size, overlap)


def embed_texts(spark: SparkSession, tables_dir: str, encoder=None, batch_size: int = 64,
                normalize: bool = True, dim: int = 384) -> DataFrame:
    """One vector per current comment text and per question text.

    ``encoder`` is a user-supplied function from a list of texts to an (n, d)
    array; without one, the native feature-hashing encoder is used.
    """
    comments = current_comments(spark, tables_dir).select(
        F.lit("comment").alias("source"), F.col("comment_id").alias("id"), F.col("text_display").alias("text"))
    questions = read_table(spark, tables_dir, "questions").select(
        F.lit("question").alias("source"), F.col("question_id").cast("string").alias("id"),
        strip_unicode("text").alias("text"))
    out = embed(comments.unionByName(questions), "text", encoder, batch_size, normalize, dim)
    name = HASHING_ENCODER.format(dim=dim) if encoder is None else getattr(encoder, "name", "user")
    return out.withColumn("encoder", F.lit(name))


def build_corpus(corpus: DataFrame, path: str, encoder=None, batch_size: int = 64, dim: int = 384) -> DataFrame:
    """Embed corpus texts (comment_id, video_id, title, clean_text), save them and return the saved table."""
    name = HASHING_ENCODER.format(dim=dim) if encoder is None else getattr(encoder, "name", "user")
    vectors = embed(corpus, "clean_text", encoder, batch_size, True, dim).withColumn("encoder", F.lit(name))
    save_index(vectors, path)
    return load_index(corpus.sparkSession, path)


def build_comment_corpus(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """The searchable comment corpus with one vector per text, saved as a reusable vector table."""
    return build_corpus(corpus_texts(spark, tables_dir), work_dir(spark, "comment-corpus"), encoder)


def index_documents(documents: DataFrame, path: str, encoder=None, size: int = 2000, overlap: int = 400,
                    dim: int = 384) -> DataFrame:
    """Chunk documents (path, row_no, text), embed every chunk, save and return the chunk index."""
    chunks = chunk_by_separators(documents, ["path", "row_no"], "text", size, overlap)
    name = HASHING_ENCODER.format(dim=dim) if encoder is None else getattr(encoder, "name", "user")
    vectors = embed(chunks, "text", encoder, 64, True, dim).withColumn("encoder", F.lit(name))
    save_index(vectors, path)
    return load_index(documents.sparkSession, path)


def index_sheet_files(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Uploaded sheets read, chunked, embedded and saved as a chunk index for retrieval."""
    return index_documents(read_sheet_documents(spark, tables_dir), work_dir(spark, "sheet-index"), encoder)

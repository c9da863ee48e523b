"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` puts the ``documents`` table through all stages.
Every stage takes the documents that the one before kept, written as Parquet and
read again, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidlake.llm.blocks import keep
from vidlake.llm.decontaminate import clean
from vidlake.llm.language import in_known_language, learn
from vidlake.llm.lines import without_boilerplate
from vidlake.llm.near_copies import one_of_each
from vidlake.llm.packing import pack
from vidlake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return in_known_language(docs, learn(docs))


def boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts."""
    return without_boilerplate(spark, docs).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return one_of_each(spark, docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return clean(spark, docs, read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and lay it into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("known languages", known_languages),
    ("boilerplate lines", boilerplate_lines),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

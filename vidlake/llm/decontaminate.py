"""Benchmark decontamination: which words of the documents repeat passages of benchmark items.

A prefix-filtered join.  A benchmark window can only occur where its rarest
word does, so that word alone (the prefix that full containment needs) is
joined with the documents' words.  The word's place in the window then fixes
where the window would start, which bounds it to the document's length, and
only what remains is compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.blocks import keep, unused
from vidlake.llm.words import joined_words, word_count
from vidlake.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark rows sent to every task at once; a larger benchmark is searched for in several such blocks.
BLOCK_ROWS = 500_000


def _blocks(table: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """Split a written table by ``key`` into parts small enough to broadcast."""
    n = -(-table.count() // rows)
    if n <= 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.filter(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct word windows of the items, with the ids of the items that have them.

    An item shorter than a window is one window; one without words has none.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), F.split(joined_words(F.col("text")), " ").alias("w"))
             .filter(F.col("w")[0] != ""))
    last = F.greatest(F.size("w") - size, F.lit(0))
    each = items.select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, size))).alias("words"))
    return each.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))


def _document_words(docs: DataFrame) -> DataFrame:
    """Each row with its words and two hashes that identify it by id and text."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("k2"),
        F.split(joined_words(F.col("text")), " ").alias("w"))


def hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Documents with benchmark windows in them, keyed by ``k1``, ``k2``: words hit, ids of the items, longest window."""
    wanted = keep(spark, windows(benchmark, size), "benchmark-windows")
    words = _document_words(docs)
    vocabulary = keep(spark, wanted.select(F.explode("words").alias("word")).distinct(), "benchmark-words")
    counted = [words.select(F.explode("w").alias("word")).join(part, "word").groupBy("word").count()
               for part in _blocks(vocabulary, "word", block_rows)]
    frequency = reduce(DataFrame.union, counted)
    # Every window's rarest word; a window with a word that no document has can't occur.
    ranked = (wanted.select("words", "items", F.posexplode("words").alias("place", "word"))
              .join(frequency, "word", "left")
              .groupBy("words", "items")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest"))
              .filter("rarest.count > 0"))
    anchors = keep(spark, ranked.select(
        F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"), F.size("words").alias("length"),
        F.array_join("words", " ").alias("window"), "items"), "benchmark-anchors")
    found = []
    for part in _blocks(anchors, "word", block_rows):
        near = words.select("k1", "k2", "w", F.posexplode("w").alias("at", "word")).join(part, "word")
        first = F.col("at") - F.col("place")
        found.append(near.filter((first >= 0) & (first + F.col("length") <= F.size("w")))
                     .filter(F.array_join(F.slice("w", first + 1, F.col("length")), " ") == F.col("window"))
                     .select("k1", "k2", first.alias("first"), (first + F.col("length")).alias("end"), "items"))
    spans = reduce(DataFrame.union, found).groupBy("k1", "k2").agg(
        F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    union = F.aggregate("spans", start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["hit"] + F.greatest(s["end"] - F.greatest(acc["end"], s["first"]), F.lit(0))).alias("hit")))
    longest = F.array_max(F.transform("spans", lambda s: s["end"] - s["first"]))
    return spans.select("k1", "k2", union["hit"].alias("n_hit"), "items", longest.alias("longest"))


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document of ``docs`` (doc_id, text) comes from ``benchmark`` (item_id, text).

    One row per input row: its words, the words inside any occurrence of a
    benchmark window, the number of items with occurring windows, the SHA-256
    of their ids (sorted as strings, comma-joined), and whether any word is hit.

    Null and empty texts have no words, on either side.  Windows of an item
    without an id hit words like others, but the item is not counted.  Items and
    documents may repeat: equal rows get equal results.  An empty benchmark
    leaves every document clean.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("k2"),
                       joined_words(F.col("text")).alias("t"))
    rows = rows.select("doc_id", "k1", "k2", word_count(F.col("t")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits(spark, docs, benchmark, size), ["k1", "k2"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def clean(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
          least_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark passage, with all their columns.

    A window of ``size`` words is evidence enough to drop a document.  Items with
    fewer words, such as "yes", turn up by chance: they only count where at least
    ``least_share`` of the document's words are hit.
    """
    k1, k2, hit, longest = unused(docs, "_k1", "_k2", "_hit", "_longest")
    keyed = docs.withColumns({k1: F.xxhash64("doc_id", "text"), k2: F.xxhash64(F.lit(1), "doc_id", "text")})
    dirty = hits(spark, docs, benchmark, size).select("k1", "k2", "n_hit", "longest").toDF(k1, k2, hit, longest)
    by_chance = (F.col(longest) < size) & (F.col(hit) < least_share * word_count(joined_words(F.col("text"))))
    return keyed.join(dirty, [k1, k2], "left").filter(F.col(hit).isNull() | by_chance).select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold the whole ``documents`` table against the whole ``benchmark`` table."""
    return contamination(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

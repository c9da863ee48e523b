"""Removal of boilerplate lines, told by how many sites they appear on.

Every distinct line gets a HyperLogLog sketch of its sites, built per task and
merged by aggregation, so no site list is ever gathered.  A sketch's estimate
can be off; lines whose estimate is close to the limit are counted exactly.

Not all that many sites print is boilerplate.  An article that several papers
carry is a long run of such lines: it stays in the document that had it first and
leaves the others.  Lines without letters, such as the braces of a program, are
never touched.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.blocks import keep, unused
from vidlake.sources.tables import read_table

#: Sites from which on a line counts as boilerplate: this many, and this share of all sites.
LEAST_SITES = 8
LEAST_SHARE = 0.001
#: Words from which on a run of widespread lines is a passage, which one document keeps.
PASSAGE_WORDS = 50
#: Binary logarithm of a sketch's buckets; the standard error is about 1.04 / sqrt(2 ** SKETCH).
SKETCH = 10
#: Estimates within this share of the limit are replaced by exact counts (about six standard errors).
NEAR = 0.2
HAS_LETTER = r"\p{L}"


def _row() -> dict[str, Column]:
    """Two hashes that identify a row by its id, site and text."""
    return {"_k1": F.xxhash64("doc_id", "source", "text"), "_k2": F.xxhash64(F.lit(1), "doc_id", "source", "text")}


def _line_rows(docs: DataFrame) -> DataFrame:
    """Every line with letters, its site, its document, its number and two hashes of what it says."""
    line = F.trim("line")
    return (docs.select("doc_id", *(c.alias(k) for k, c in _row().items()), F.coalesce("source", F.lit("")).alias("site"),
                        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("number", "line"))
            .filter(F.col("line").rlike(HAS_LETTER))
            .select("doc_id", "_k1", "_k2", "site", "number", F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")))


def widespread(spark: SparkSession, docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes ``h1``, ``h2`` of the lines on many sites and the ``first`` document that has each, as a written table.

    Many are ``least_sites``, or ``LEAST_SHARE`` of all sites where that is more.
    """
    sites = docs.agg(F.approx_count_distinct(F.coalesce("source", F.lit("")))).first()[0]
    least_sites = max(least_sites, math.ceil(sites * LEAST_SHARE))
    lines = _line_rows(docs)
    spread = (lines.groupBy("h1", "h2").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH))).alias("sites"),
                                            F.min(F.struct("doc_id", "_k1", "_k2")).alias("first"))
              .filter(F.col("sites") >= F.lit(least_sites * (1 - NEAR))))
    spread = keep(spark, spread, "line-spread")
    near = F.col("sites") <= F.lit(least_sites * (1 + NEAR))
    exact = (lines.select("h1", "h2", "site").join(spread.filter(near).select("h1", "h2"), ["h1", "h2"], "left_semi").distinct()
             .groupBy("h1", "h2").count().filter(F.col("count") >= least_sites).select("h1", "h2"))
    sure = spread.filter(~near).select("h1", "h2", "first")
    return keep(spark, sure.union(spread.select("h1", "h2", "first").join(exact, ["h1", "h2"])), "widespread-lines")


def taken_out(text: str, common: dict[int, bool]) -> set[int]:
    """Numbers of the lines to remove from ``text``.

    ``common`` holds the numbers of its widespread lines, and whether this
    document is the first that has them.
    """
    lines = text.split("\n")
    lettered = [i for i, line in enumerate(lines) if i in common or any(map(str.isalpha, line))]
    if len(lettered) == len(common):
        return set()  # nothing of its own: a copy as a whole, which de-duplication judges
    gone, run = set(), []
    for i in [*lettered, None]:
        if i in common:
            run.append(i)
        elif run:
            passage = sum(len(lines[j].split()) for j in run) >= PASSAGE_WORDS
            first = sum(len(lines[j]) for j in run if common[j])
            if not (passage and 2 * first >= sum(len(lines[j]) for j in run)):
                gone.update(run)
            run = []
    return gone


def _cut(text: pd.Series, common: pd.Series) -> pd.DataFrame:
    found = []
    for whole, numbers in zip(text, common):
        gone = taken_out(whole, {c["number"]: c["own"] for c in numbers}) if numbers is not None else ()
        found.append(("\n".join(x for i, x in enumerate(whole.split("\n")) if i not in gone) if gone else whole, len(gone)))
    return pd.DataFrame(found, columns=["text", "n_removed"])


def without_boilerplate(spark: SparkSession, docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with widespread lines taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``.  Widespread lines that follow each other
    and have ``PASSAGE_WORDS`` words or more together are a passage: the document
    with the smallest id among those that have it keeps it.  A document without
    any line of its own only repeats what others have: it stays whole, for
    document de-duplication to judge.

    A null text stays null and has no lines; blank lines never count, and lines
    without letters neither count as widespread nor as a document's own.  A null
    ``source`` is a site of its own.  Equal rows are treated alike, and all
    other columns are kept; one with an output's name is replaced.
    """
    own = (F.col("first._k1") == F.col("_k1")) & (F.col("first._k2") == F.col("_k2"))
    numbers = (_line_rows(docs).join(widespread(spark, docs, least_sites), ["h1", "h2"])
               .groupBy("_k1", "_k2").agg(F.collect_set(F.struct("number", own.alias("own"))).alias("_common")))
    k1, k2, common, cut = unused(docs, "_k1", "_k2", "_common", "_cut")
    keys = dict(zip((k1, k2), _row().values()))
    marked = docs.withColumns(keys).drop("n_lines", "n_removed").join(numbers.toDF(k1, k2, common), [k1, k2], "left").withColumn(
        cut, F.pandas_udf(_cut, "text string, n_removed long")("text", common))
    filled = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(line) != "")
    return marked.select(
        *(F.col(f"{cut}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.size(filled).cast("long").alias("n_lines"), F.col(f"{cut}.n_removed").alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take boilerplate lines out of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(spark, docs).select("doc_id", "n_lines", "n_removed", "text")

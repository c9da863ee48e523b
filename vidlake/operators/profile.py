"""Profiles of whole tables: summaries, null shares, histograms, correlations.

Each profile is one aggregation over the table (or over its columns
unpivoted), so the table is scanned once and only fixed-size partial results
are shuffled.  Ranked outputs carry an explicit ``rank`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.values import log_scale


def _unpivot(df: DataFrame, cols: Sequence[str], name: str = "column_name",
             value: str = "value", cast: str = "double") -> DataFrame:
    items = [F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in cols]
    return df.select(F.inline(F.array(*items)))


def ranked(df: DataFrame, order: Sequence[Column], n: int | None = None,
           rank_col: str = "rank") -> DataFrame:
    """Rows in ``order`` with a 1-based ``rank``; only the first ``n`` when given.

    With ``n`` Spark plans a top-k (each task keeps its best ``n``) before the
    single small ranking step, so no full sort happens.
    """
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                    ranges: int | None = None) -> dict:
    """Exact quantiles by linear interpolation at position p·(count−1), without one task
    ever holding a whole column.

    Values are first counted per (column, value), so a value repeated many
    times is one row.  Those pairs are range-partitioned by value; a first job
    returns each range's bounds and row count (a few numbers per range), from
    which the driver finds the range holding each wanted rank.  A second job
    ranks values only inside those ranges, each range in its own task.
    Returns ``{column: [quantile per prob]}`` (None for a column with no values).
    """
    spark = df.sparkSession
    long = _unpivot(df, cols).filter(F.col("value").isNotNull())
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = pairs.repartitionByRange(parts, "column_name", "value").withColumn("_pid", F.spark_partition_id())
    summary = (ranged.groupBy("_pid", "column_name")
               .agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("c").alias("n")).collect())
    by_col: dict = {}
    for r in summary:
        by_col.setdefault(r["column_name"], []).append((r["lo"], r["hi"], r["n"]))
    wanted = []
    for col, spans in by_col.items():
        spans.sort()
        total = sum(n for _, _, n in spans)
        offsets, acc = [], 0
        for lo, hi, n in spans:
            offsets.append((lo, hi, acc, n))
            acc += n
        for p in probs:
            pos = p * (total - 1)
            for rank in {int(pos // 1), min(int(pos // 1) + 1, total - 1)}:
                for lo, hi, start, n in offsets:
                    if start <= rank < start + n:
                        wanted.append((col, float(lo), float(hi), int(start), int(rank)))
    result = {c: [None] * len(probs) for c in cols}
    if not wanted:
        return result
    spans_df = spark.createDataFrame(sorted({w[:4] for w in wanted}),
                                     "t_col string, t_lo double, t_hi double, t_start long")
    ranks_df = spark.createDataFrame([(w[0], w[1], w[4]) for w in wanted], "r_col string, r_lo double, r_rank long")
    cand = pairs.join(F.broadcast(spans_df), (F.col("column_name") == F.col("t_col"))
                      & (F.col("value") >= F.col("t_lo")) & (F.col("value") <= F.col("t_hi")))
    w = Window.partitionBy("t_col", "t_lo").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_end", F.col("t_start") + F.sum("c").over(w))
    cand = cand.withColumn("_begin", F.col("_end") - F.col("c"))
    picked = cand.join(F.broadcast(ranks_df), (F.col("t_col") == F.col("r_col")) & (F.col("t_lo") == F.col("r_lo"))
                       & (F.col("r_rank") >= F.col("_begin")) & (F.col("r_rank") < F.col("_end")))
    at = {(r["r_col"], r["r_rank"]): r["value"] for r in picked.select("r_col", "r_rank", "value").collect()}
    for col, spans in by_col.items():
        total = sum(n for _, _, n in spans)
        values = []
        for p in probs:
            pos = p * (total - 1)
            lo_rank = int(pos // 1)
            hi_rank = min(lo_rank + 1, total - 1)
            a, b = at[(col, lo_rank)], at[(col, hi_rank)]
            values.append(a + (pos - lo_rank) * (b - a))
        result[col] = values
    return result


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """One row per column: count, mean, stddev, min, q25, q50, q75, max.

    Quartiles interpolate linearly at position p·(count−1), as pandas does,
    computed by ``exact_quantiles``.  ``approx`` uses Greenwald-Khanna
    sketches instead (values present in the column, rank error at most
    count/accuracy), one pass and fixed memory.  Nulls are ignored; an
    all-null column has only its count.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = (F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy) if approx
             else F.array(*[F.lit(None).cast("double")] * 3))
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), q.alias("_q"),
            F.max(x).alias("max")).alias(c))
    row = df.agg(*aggs)
    out = row.select(F.inline(F.array(*[F.col(c) for c in cols])))
    if not approx:
        exact = exact_quantiles(df, cols)
        spark = df.sparkSession
        qdf = spark.createDataFrame([(c, *exact[c]) for c in cols],
                                    "column_name string, e25 double, e50 double, e75 double")
        out = out.join(F.broadcast(qdf), "column_name").withColumn(
            "_q", F.array(F.col("e25"), F.col("e50"), F.col("e75")))
    return out.select(
        "column_name", "count", "mean", "stddev", "min",
        F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"), "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share of every column, ranked by share descending then name."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
             for i, c in enumerate(cols)]
    out = row.select(F.col("_n"), F.inline(F.array(*items)))
    out = out.select("column_name", "null_count",
                     F.try_divide(F.col("null_count").cast("double"), F.col("_n").cast("double"))
                     .alias("null_share"))
    return ranked(out, [F.col("null_share").desc_nulls_last(), F.col("column_name").asc()])


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = hi - lo
    raw = F.floor((x - lo) / width * F.lit(bins)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.lit(bins).cast("long"), raw)).cast("int")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30, weight: str | None = None) -> DataFrame:
    """Equal-width bin counts per column; the maximum falls in the last bin.

    Equal values are counted before they are binned, so the table is read once and
    only distinct values are shuffled.  With ``weight`` a row counts that many times.
    """
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    times = F.col(weight) if weight else F.lit(1)
    values = df.select(times.alias("_times"), F.inline(F.array(*items))).filter("value is not null").groupBy(
        "column_name", "value").agg(F.sum("_times").alias("_times"))
    bounds = values.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    binned = values.join(F.broadcast(bounds), "column_name")  # one row per column
    binned = binned.withColumn("bin", _bin(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy("column_name", "bin", "_lo", "_hi").agg(F.sum("_times").alias("n"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return counts.select(
        "column_name", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"), "n")


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10,
                 log: bool = True, weight: str | None = None) -> DataFrame:
    """2-D bin counts for each column pair (x before y in ``cols``).

    Each axis is binned as in ``histogram`` with the column's min and max over
    all its non-null values; a row counts for a pair when both are non-null,
    ``weight`` times if that column is named.
    """
    times = (F.col(weight) if weight else F.lit(1)).alias("_times")
    scaled = df.select(times, *[(log_scale(c) if log else F.col(c).cast("double")).alias(c) for c in cols])
    # The bounds are one row of 2·len(cols) numbers, computed first and used as literals.
    stats = scaled.agg(*[F.min(c).alias(f"_lo_{i}") for i, c in enumerate(cols)],
                       *[F.max(c).alias(f"_hi_{i}") for i, c in enumerate(cols)]).first()
    binned = scaled.select("_times", *[
        F.when(F.col(c).isNotNull(),
               _bin(F.col(c), F.lit(stats[f"_lo_{i}"]), F.lit(stats[f"_hi_{i}"]), bins)).alias(c)
        for i, c in enumerate(cols)])
    # Rows in the same bins of all columns are one row before they are spread over the pairs.
    binned = binned.groupBy(*cols).agg(F.sum("_times").alias("_times"))
    pairs = [F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                      F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))
             for x, y in combinations(cols, 2)]
    cells = binned.select("_times", F.inline(F.array(*pairs))).filter(
        F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return cells.groupBy("x_column", "y_column", "x_bin", "y_bin").agg(F.sum("_times").alias("n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], log: bool = True) -> DataFrame:
    """Pearson correlation for every ordered pair, each over its rows where both are non-null.

    Null when fewer than two such rows or when either side is constant there;
    the diagonal is exactly 1 where defined.  One aggregation holds the
    statistics of all pairs, so no row is multiplied.
    """
    scaled = df.select(*[(log_scale(c) if log else F.col(c).cast("double")).alias(c) for c in cols])
    stats, cells = [], []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols[i:], i):
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            name = f"_{i}_{j}"
            stats += [F.count_if(both).alias(f"n{name}"), F.covar_samp(x, y).alias(f"cov{name}"),
                      F.stddev_samp(F.when(both, F.col(x))).alias(f"x{name}"),
                      F.stddev_samp(F.when(both, F.col(y))).alias(f"y{name}")]
            n, cov, sx, sy = (F.col(f"{s}{name}") for s in ("n", "cov", "x", "y"))
            value = F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(cov, sx * sy)))
            value = F.when((n >= 2) & (sx > 0) & (sy > 0), value)
            cells += [F.struct(F.lit(p).alias("x_column"), F.lit(q).alias("y_column"), n.alias("n_pairs"),
                               value.alias("correlation")) for p, q in dict.fromkeys([(x, y), (y, x)])]
    return scaled.agg(*stats).select(F.inline(F.array(*cells)))


def first_known_by(df: DataFrame, key: str, cols: Sequence[str], order: str,
                   count_name: str | None = None) -> DataFrame:
    """Per non-null ``key``, each column's value from the row with the smallest ``order``
    among rows where that column is non-null (null if none)."""
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def reconcile_counts(parents: DataFrame, children: DataFrame, key: str, declared: str,
                     child_key: str | None = None) -> DataFrame:
    """Declared count beside the child rows actually held, and held − declared."""
    child_key = child_key or key
    held = (children.filter(F.col(child_key).isNotNull()).groupBy(child_key)
            .agg(F.count(F.lit(1)).alias("held")).withColumnRenamed(child_key, key))
    out = parents.select(key, F.col(declared).alias("declared")).join(held, key, "left")
    out = out.withColumn("held", F.coalesce(F.col("held"), F.lit(0)).cast("long"))
    return out.select(key, "declared", "held", (F.col("held") - F.col("declared")).alias("difference"))


def text_length_profile(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per non-null key: row count, rows with text, and mean/min/max length in code points."""
    n = F.char_length(F.col(text))
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_comments"), F.count(text).alias("n_with_text"),
                 F.avg(n).alias("avg_chars"), F.min(n).cast("long").alias("min_chars"),
                 F.max(n).cast("long").alias("max_chars")))


def blank_profile(df: DataFrame, col: str, stage: str) -> DataFrame:
    """Row count, null count and blank count (non-null, empty after Unicode strip)."""
    from vidlake.functions.text import is_blank
    return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col(col).isNull()).alias("n_null"),
                  F.count_if(is_blank(col)).alias("n_blank"))

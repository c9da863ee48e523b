"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text's paragraphs (long ones in pieces) are hashed.  Each digest is added to
three cells, which hold a count and two exclusive-ors.  The difference of two
sketches has only what the texts don't share; cells left with one digest give it
away, and taking it out of its other cells frees further ones.

A sketch has strata, each with half as many digests as the one before, so that
its size does not depend on the text.  ``changed_paragraphs`` retries with larger
sketches until every difference is resolved.

How alike two documents are follows from the number of digests that the
difference of their sketches gives away.  For that, ``document_fingerprints``
deals a text's digests by hash into slices of a few each, with a sketch for every
slice.  These grow with the text, so that texts of any length resolve.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.blocks import keep
from vidlake.sources.tables import read_table

#: Paragraphs longer than this many characters are hashed piece by piece.
PIECE = 64
STRATA = 8
#: Cells of each of a stratum's three tables.
CELLS = 8
ROUNDS = 10
#: Digests in a slice of two compared texts on average, and cells of each of its tables.
SLICE = 6
SLICE_CELLS = 256
#: Text that one task puts in order.
RANGE_BYTES = 32 << 20


def _digests(text: Column) -> Column:
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _stratum(digest: Column) -> Column:
    """Half of the digests are in stratum 0, half of the others in stratum 1, and so on."""
    return reduce(lambda rest, k: F.when(digest.bitwiseAND(1 << k) != 0, k).otherwise(rest), range(STRATA - 2, -1, -1), F.lit(STRATA - 1))


def _places(digest: Column, cells: int) -> list[Column]:
    """The three cells of a digest, numbered through all strata and tables."""
    return [_stratum(digest) * (3 * cells) + k * cells + F.pmod(F.shiftright(digest, 8 + 16 * k), F.lit(cells)).cast("int")
            for k in range(3)]


def _marked(texts: list[str]) -> Column:
    """The digests of all ``texts``, each with the number of its text."""
    marked = lambda v, t: F.transform(F.col(t), lambda d: F.struct(F.lit(v).alias("v"), d.alias("d")))
    return F.flatten(F.array(*(marked(v, t) for v, t in enumerate(texts))))


def _summed(cell: DataFrame, keys: list[str], signs: dict[str, Column]) -> DataFrame:
    """Digests in their cells (d, at) summed up: one row per ``keys`` with its filled cells in order.

    ``signs`` names the sketches and says whether a digest is added to one (1), taken away (-1) or neither (0).
    """
    none = F.lit(0).cast("long")
    summed = cell.withColumns({f"s_{t}": sign for t, sign in signs.items()}).groupBy(*keys, "at").agg(*(a for t in signs for a in (
        F.sum(f"s_{t}").alias(f"n_{t}"), F.bit_xor(F.when(F.col(f"s_{t}") != 0, F.col("d")).otherwise(none)).alias(f"k_{t}"),
        F.bit_xor(F.when(F.col(f"s_{t}") != 0, F.xxhash64("d")).otherwise(none)).alias(f"c_{t}"))))
    filled = summed.filter(reduce(Column.__or__, (F.col(f"{x}_{t}") != 0 for t in signs for x in "nk"), F.isnull("at")))
    return filled.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", *(f"{x}_{t}" for t in signs for x in "nkc")))).alias("cells"))


def sketches(rows: DataFrame, keys: list[str], texts: list[str], cells: int = CELLS) -> DataFrame:
    """One row per ``keys`` with the non-empty cells of all ``texts`` (digests), in order: place, then count, xor and check of each."""
    digest = rows.select(*keys, F.explode_outer(_marked(texts)).alias("x")).select(*keys, "x.v", "x.d")
    return _summed(digest.select(*keys, "v", "d", F.explode(F.array(*_places(F.col("d"), cells))).alias("at")), keys,
                   {t: F.when(F.col("v") == v, 1).otherwise(0) for v, t in enumerate(texts)})


def _difference(a: str, b: str) -> Column:
    """Cells of sketch ``a`` minus those of sketch ``b``, where anything is left."""
    left = F.transform("cells", lambda c: F.struct(
        c["at"].alias("at"), (c[f"n_{a}"] - c[f"n_{b}"]).alias("n"), c[f"k_{a}"].bitwiseXOR(c[f"k_{b}"]).alias("k"),
        c[f"c_{a}"].bitwiseXOR(c[f"c_{b}"]).alias("c")))
    return F.filter(left, _filled)


def _filled(c: Column) -> Column:
    return (c["n"] != 0) | (c["k"] != 0)


def _single(c: Column) -> Column:
    return (F.abs(c["n"]) == 1) & (F.xxhash64(c["k"]) == c["c"])


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def peel(cells: Column, size: int, rounds: int = ROUNDS) -> Column:
    """Take digests out of cells that hold a single one, again and again: what is left, and the digests found."""
    start = F.struct(cells.alias("left"), F.array().cast("array<struct<n:bigint,k:bigint>>").alias("found"))

    def without(left: Column, single: Column) -> Column:
        take = lambda c, p: F.struct(c["at"].alias("at"), (c["n"] - p["n"]).alias("n"), c["k"].bitwiseXOR(p["k"]).alias("k"),
                                     c["c"].bitwiseXOR(F.xxhash64(p["k"])).alias("c"))
        own = lambda c: F.filter(single, lambda p: F.array_contains(p["places"], c["at"]))
        return F.filter(F.transform(left, lambda c: F.aggregate(own(c), c, take)), _filled)

    def step(s: Column, _: Column) -> Column:
        pure = F.filter(s["left"], _single)
        single = F.array_distinct(F.transform(pure, lambda c: F.struct(c["n"].alias("n"), c["k"].alias("k"))))
        placed = lambda p: F.transform(p, lambda d: F.struct(
            d["n"].alias("n"), d["k"].alias("k"), F.array(*_places(d["k"], size)).alias("places")))
        return _let(single, lambda p: F.when(F.size(p) == 0, s).otherwise(F.struct(
            _let(placed(p), lambda q: without(s["left"], q)).alias("left"), F.concat(s["found"], p).alias("found"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step)


def _differing(sketch: str) -> Column:
    """How many digests only one of two texts has, by the difference of their sketches in one slice.

    Where every cell holds a single digest, there are as many as cells in one
    table.  Other differences are peeled.  Digests that share all their cells
    can't be told apart, but they can be counted: a cell that is left holds two
    at least, and as many more as its count says.
    """
    cells = F.filter(F.transform("cells", lambda c: F.struct(
        c["at"].alias("at"), *(c[f"{x}_{sketch}"].alias(x) for x in "nkc"))), _filled)
    held = lambda c: F.abs(c["n"]) + F.when(F.abs(c["n"]) < 2, 2).otherwise(0)
    first_table = lambda c: F.pmod(c["at"], F.lit(3 * SLICE_CELLS)) < SLICE_CELLS
    peeled = lambda left: _let(peel(left, SLICE_CELLS), lambda p: F.size(p["found"]) + F.aggregate(
        F.filter(p["left"], first_table), F.lit(0).cast("long"), lambda n, c: n + held(c)))
    return _let(cells, lambda left: F.when(F.forall(left, _single), F.size(left) / 3).otherwise(peeled(left)).cast("long"))


def compared(rows: DataFrame, keys: list[str], facts: list[str] = ()) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how many digests ``text`` doesn't share with ``edited`` and with ``next``.

    ``rows`` has the digests of the three texts.  A digest goes into the cells of
    its text's fingerprint (slice -1) and into those of its slice, where the
    sketches of ``edited`` and ``next`` are subtracted from that of ``text``.
    ``facts`` are columns of whole numbers to hand on.  Each takes one cell of its
    own (slice -2), as a key of every cell they would fill the tasks' memory.
    """
    slices = F.ceil((F.size("text") + F.size("next")) / SLICE).cast("int")
    known = F.array(*(F.struct(F.lit(3 + i).alias("v"), F.col(f).cast("long").alias("d")) for i, f in enumerate(facts)))
    marked = _marked(["text", "edited", "next"])
    digest = rows.select(*keys, slices.alias("slices"), F.explode_outer(F.concat(marked, known) if facts else marked).alias("x")).select(
        *keys, "slices", "x.v", "x.d")
    d, v, whole = F.col("d"), F.col("v"), F.col("slice") == -1
    at = lambda number, size: [F.struct(number.cast("int").alias("slice"), p.alias("at")) for p in _places(d, size)]
    sliced = at(F.pmod(F.hash(d), F.greatest("slices", F.lit(1))), SLICE_CELLS)
    fact = F.array(F.struct(F.lit(-2).alias("slice"), v.alias("at")))
    cells = F.when(v > 2, fact).when(v == 2, F.array(*sliced)).otherwise(F.array(*at(F.lit(-1), CELLS), *sliced))
    placed = digest.select(*keys, "v", "d", F.explode(cells).alias("c")).select(*keys, "v", "d", "c.slice", "c.at")
    signs = {"one": F.when(v == 0, 1).when(v == 1, F.when(whole, 0).otherwise(-1)).when(v == 2, 0).otherwise(1),
             "two": F.when(v == 0, F.when(whole, 0).otherwise(1)).when(v == 1, F.when(whole, 1).otherwise(0)).when(v == 2, -1).otherwise(0)}
    sliced = F.col("slice") >= 0
    found = _summed(placed, [*keys, "slice"], signs).select(
        *keys, F.when(whole, written("one")).alias("text"), F.when(whole, written("two")).alias("edited"),
        F.when(sliced, _differing("one")).otherwise(0).alias("from_edited"),
        F.when(sliced, _differing("two")).otherwise(0).alias("from_next"),
        F.when(F.col("slice") == -2, F.transform("cells", lambda c: c["k_one"])).alias("facts")).groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in ("text", "edited", "facts")), *(F.sum(c).alias(c) for c in ("from_edited", "from_next")))
    return found.select(*keys, "text", "edited", "from_edited", "from_next", *(F.col("facts")[i].alias(f) for i, f in enumerate(facts)))


def likeness(every: Column, differing: Column) -> Column:
    """Share that two texts with ``every`` digests together have in common; texts without any are alike only among themselves."""
    return F.when(every == 0, 1.0).otherwise((every - differing) / every)


def written(text: str) -> Column:
    """A sketch as text: place (2 digits), count (8) and xor (16) of its non-empty cells in hexadecimal."""
    own = F.filter("cells", lambda c: c[f"n_{text}"] != 0)
    return F.array_join(F.transform(own, lambda c: F.concat(
        F.lpad(F.hex(c["at"]), 2, "0"), F.lpad(F.hex(c[f"n_{text}"]), 8, "0"), F.lpad(F.hex(c[f"k_{text}"]), 16, "0"))), "")


def changed_paragraphs(spark: SparkSession, versions: DataFrame, cells: int = CELLS) -> DataFrame:
    """Digests of the paragraphs that only one version has: ``versions`` (id, old, new) to (id, removed, added).

    Pairs whose difference doesn't resolve are sketched again with four times the
    cells, until none is left.  Null texts are empty; ids are unique.
    """
    done, rest = [], keep(spark, versions.select("id", "old", "new").fillna("", ["old", "new"]), "versions")
    while not rest.isEmpty():
        digests = rest.select("id", *(_digests(F.col(t)).alias(t) for t in ("old", "new")))
        peeled = keep(spark, sketches(digests, ["id"], ["old", "new"], cells).select(
            "id", peel(_difference("old", "new"), cells, 3 * ROUNDS).alias("p")), "peeled")
        side = lambda n: F.transform(F.filter("p.found", lambda d: d["n"] == n), lambda d: d["k"])
        done.append(peeled.filter(F.size("p.left") == 0).select("id", side(1).alias("removed"), side(-1).alias("added")))
        rest = keep(spark, rest.join(peeled.filter(F.size("p.left") > 0).select("id"), "id", "left_semi"), "versions")
        cells *= 4
    empty = F.array().cast("array<bigint>")
    found = reduce(DataFrame.union, done) if done else versions.select("id", empty.alias("removed"), empty.alias("added"))
    return versions.select("id").join(found, "id", "left").select(
        "id", F.coalesce("removed", empty).alias("removed"), F.coalesce("added", empty).alias("added"))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next``, the text of the document with the next larger id; the first follows the last.

    Ids are cut into ranges at ids that exist.  The document at the start of a
    range is also sent to the range before, so every document meets its
    successor in one shuffle and no task sees more than its range.
    """
    size = docs.agg(F.sum(F.octet_length("text")), F.min("doc_id"), F.max("doc_id")).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, (size[0] or 0) // RANGE_BYTES, min(3 * partitions, (size[0] or 0) >> 20))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(n)], 20 * n)).first()[0] if size[1] is not None else []
    cuts = sorted({*cuts, size[1]}) if cuts else [0]
    bounds = F.array(*(F.lit(c).cast("long") for c in cuts))
    # Rows without an id come last.
    part = F.when(F.col("doc_id").isNull(), len(cuts) - 1).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))) - 1)
    guard = F.when(F.array_contains(bounds, F.col("doc_id")), F.pmod(part - 1, F.lit(len(cuts))))
    if size[1] is None:
        guard = F.lit(0)
    place = F.array(F.struct(part.alias("part"), F.lit(0).alias("copy")), F.struct(guard.alias("part"), F.lit(1).alias("copy")))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(place).alias("p")).filter("p.part is not null")
    order = Window.partitionBy("part").orderBy("copy", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    # By range, so that every task gets a part of its own; by hash some would get several and others none.
    return (placed.select("doc_id", "text", "p.part", "p.copy").repartitionByRange(len(cuts), "part")
            .withColumns({"next": F.lead("text").over(order), "row": F.row_number().over(order)})
            .filter("copy = 0").select("part", "row", "doc_id", "text", "next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the whole ``documents`` table, and each text with its last quarter taken from the next document.

    Null texts are empty.  An empty text has an empty fingerprint.
    """
    docs = with_next(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next", F.lit(1), quarter)))
    sha = F.sha2(F.col("edited").cast("binary"), 256)
    rows = docs.select("part", "row", "doc_id", n.alias("n_chars"), sha.alias("sha"), *(_digests(F.col(t)).alias(t) for t in ("text", "edited", "next")))
    # A hash travels as four whole numbers.
    quarters = {f"sha_{k}": F.conv(F.substring("sha", 1 + 16 * k, 16), 16, -10).cast("long") for k in range(4)}
    rows = rows.withColumns(quarters | {f"with_{t}": F.size("text") + F.size(t) for t in ("edited", "next")})
    return compared(rows, ["part", "row"], ["doc_id", "n_chars", "with_edited", "with_next", *quarters]).select(
        "doc_id", "n_chars", F.lower(F.concat(*(F.lpad(F.hex(q), 16, "0") for q in quarters))).alias("edited_sha256"),
        F.coalesce("text", F.lit("")).alias("fingerprint"), F.coalesce("edited", F.lit("")).alias("edited_fingerprint"),
        likeness(F.col("with_edited"), F.col("from_edited")).alias("near_edited"),
        likeness(F.col("with_next"), F.col("from_next")).alias("near_next"))

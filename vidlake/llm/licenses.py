"""Licence scan: ordered signature rules over whole texts, in native column expressions.

A rule is a regular expression over lower-case words.  It is tried only where
the text has one of the rule's keywords, so almost every text is dismissed by
the keyword search alone.  Detections that lie inside a longer one are dropped,
and of equally long ones the rule that comes first in the list wins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.words import joined_words, word_count
from vidlake.sources.tables import read_table

#: Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, first words, and what its name looks like once a text is reduced to words.
NAMES = [
    ("mit-0", "mit", r"mit (?:0|no attribution)(?: license)?"),
    ("mit", "mit x11 expat", r"(?:mit|x11|expat)(?: x11| expat)? licen[cs]e"),
    ("apache-1", "apache", r"apache (?:software )?(?:licen[cs]e )?(?:version |v )?(?:1 [01]|v1)"),
    ("apache-2", "apache asl", r"(?:apache|asl) (?:software )?(?:public )?(?:licen[cs]e )?(?:version |v )?(?:2 0|2|v2 0|v2)"),
    ("bsd-2", "bsd simplified freebsd", r"(?:bsd 2 clause|simplified bsd|freebsd)(?: licen[cs]e)?"),
    ("bsd-3", "bsd new modified revised", r"(?:bsd 3 clause|(?:new|modified|revised) bsd)(?: licen[cs]e)?"),
    ("bsd-4", "bsd original", r"(?:bsd 4 clause|original bsd)(?: licen[cs]e)?"),
    ("0bsd", "0bsd zero", r"(?:0bsd|zero clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd berkeley", r"(?:bsd(?: style)?|berkeley software distribution) licen[cs]e"),
    ("agpl-3", "gnu affero agpl", r"(?:(?:gnu )?affero general public licen[cs]e|gnu agpl|agpl)(?: version| v)?(?: v?3(?: 0)?)?"),
    ("lgpl-2.1", "gnu lesser library lgpl", r"(?:(?:gnu )?(?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl)(?: version| v)? v?2(?: [01])?"),
    ("lgpl-3", "gnu lesser lgpl", r"(?:(?:gnu )?lesser general public licen[cs]e|gnu lgpl|lgpl)(?: version| v)? v?3(?: 0)?"),
    ("lgpl", "gnu lesser lgpl", r"(?:(?:gnu )?lesser general public licen[cs]e|gnu lgpl|lgpl(?: licen[cs]e)?)"),
    ("gpl-2", "gnu general gpl gplv2", r"(?:(?:gnu )?general public licen[cs]e|gnu gpl|gpl)(?: version| v)? v?2(?: 0)?|gplv2"),
    ("gpl-3", "gnu general gpl gplv3", r"(?:(?:gnu )?general public licen[cs]e|gnu gpl|gpl)(?: version| v)? v?3(?: 0)?|gplv3"),
    ("gpl", "gnu gpl", r"gnu (?:general public licen[cs]e|gpl)|gpl licen[cs]e"),
    ("gfdl", "gnu gfdl", r"gnu free documentation licen[cs]e|gfdl"),
    ("mpl-1.1", "mozilla mpl", r"(?:mozilla public licen[cs]e|mpl)(?: version| v)? 1(?: [01])?"),
    ("mpl-2", "mozilla mpl", r"(?:mozilla public licen[cs]e|mpl)(?: version| v)?(?: 2(?: 0)?)?"),
    ("epl-1", "eclipse epl", r"(?:eclipse public licen[cs]e|epl)(?: version| v)? 1(?: 0)?"),
    ("epl-2", "eclipse epl", r"(?:eclipse public licen[cs]e|epl)(?: version| v)? 2(?: 0)?"),
    ("edl-1", "eclipse", r"eclipse distribution licen[cs]e(?: version| v)?(?: 1(?: 0)?)?"),
    ("cddl", "common cddl", r"common development and distribution licen[cs]e|cddl(?: 1 [01])?"),
    ("cpl-1", "common", r"common public licen[cs]e(?: version)?(?: 1(?: 0)?)?"),
    ("cpal-1", "common cpal", r"common public attribution licen[cs]e|cpal 1 0"),
    ("eupl", "european eupl", r"european union public licen[cs]e|eupl(?: v?1 [012])?"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e(?: version 2)?"),
    ("boost-1", "boost bsl", r"boost software licen[cs]e(?: version)?(?: 1(?: 0)?)?|bsl 1 0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl do", r"wtfpl|do what the fuck you want to public licen[cs]e"),
    ("artistic-1", "artistic", r"artistic licen[cs]e(?: version)? 1(?: 0)?"),
    ("artistic-2", "artistic", r"artistic licen[cs]e(?: version)? 2(?: 0)?"),
    ("python-2", "python psf", r"python software foundation licen[cs]e|psf licen[cs]e|python licen[cs]e 2 0"),
    ("php-3", "php", r"php licen[cs]e(?: version)?(?: 3(?: 0?1)?)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ncsa", "university ncsa", r"university of illinois ncsa(?: open source licen[cs]e)?|ncsa licen[cs]e"),
    ("upl-1", "universal upl", r"universal permissive licen[cs]e|upl 1 0"),
    ("ms-pl", "microsoft ms", r"microsoft public licen[cs]e|ms pl"),
    ("ms-rl", "microsoft ms", r"microsoft reciprocal licen[cs]e|ms rl"),
    ("osl-3", "open osl", r"open software licen[cs]e(?: version| v)?(?: 3(?: 0)?)?|osl 3 0"),
    ("afl-3", "academic afl", r"academic free licen[cs]e(?: version| v)?(?: 3(?: 0)?)?|afl 3 0"),
    ("ofl-1.1", "sil ofl", r"sil open font licen[cs]e(?: version)?(?: 1 1)?|ofl 1 1"),
    ("odbl-1", "open odbl", r"open database licen[cs]e|odbl(?: 1 0)?"),
    ("odc-by-1", "open odc", r"open data commons attribution licen[cs]e|odc by(?: 1 0)?"),
    ("pddl-1", "open public pddl", r"open data commons public domain dedication|public domain dedication and licen[cs]e|pddl"),
    ("busl-1.1", "business busl", r"business source licen[cs]e(?: 1 1)?|busl 1 1"),
    ("sspl-1", "server sspl", r"server side public licen[cs]e|sspl(?: v?1)?"),
    ("elastic-2", "elastic", r"elastic licen[cs]e(?: v?2(?: 0)?)?"),
    ("openrail", "openrail creativeml bigscience", r"(?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[cs]e)?"),
    ("cc0", "cc0 cc creative", r"cc0(?: 1 0)?|cc zero|creative commons zero"),
    ("cc-by-nc-nd", "cc creative", r"cc by nc nd(?: [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-nc-sa", "cc creative", r"cc by nc sa(?: [1-4] [05])?|creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "cc creative", r"cc by nc(?: [1-4] [05])?|creative commons attribution non ?commercial"),
    ("cc-by-nd", "cc creative", r"cc by nd(?: [1-4] [05])?|creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "cc creative", r"cc by sa(?: [1-4] [05])?|creative commons attribution share ?alike"),
    ("cc-by", "cc creative", r"cc by(?: [1-4] [05])?|creative commons attribution"),
    ("all-rights-reserved", "all", r"all rights reserved"),
    ("public-domain", "public", r"public domain"),
]

#: Identifiers that say too little alone but name a licence after an opening such as "License:".
IDENTIFIERS = {
    "mit": "mit|x11|expat", "bsd": "bsd", "gpl": "gpl", "isc": "isc", "zlib": "zlib", "libpng": "libpng(?: 2 0)?",
    "artistic-1": "artistic 1 0", "artistic-2": "artistic 2 0", "postgresql": "postgresql", "ncsa": "ncsa", "openssl": "openssl",
    "python-2": "(?:python|psf) 2 0", "php-3": "php 3 01?", "ruby": "ruby", "elastic-2": "elastic 2 0", "cpl-1": "cpl 1 0",
}

#: Names that are also ordinary words or other things' names: what they look like where no opening goes before.
BARE = {
    "mit-0": r"mit no attribution(?: license)?|mit 0 licen[cs]e",
    "apache-2": r"(?:apache|asl) (?:(?:software |public )*licen[cs]e (?:version |v )?(?:2 0|2|v2 0|v2)|(?:version |v )?(?:2 0|v2 0) licen[cs]e)",
    "apache-1": r"apache (?:software )?licen[cs]e (?:version |v )?(?:1 [01]|v1)",
    "bsd-2": r"bsd 2 clause(?: licen[cs]e)?|(?:simplified bsd|freebsd) licen[cs]e",
    "mpl-1.1": r"mozilla public licen[cs]e(?: version| v)? 1(?: [01])?|mpl(?: version| v)? 1 [01]",
    "mpl-2": r"mozilla public licen[cs]e(?: version| v)?(?: 2(?: 0)?)?|mpl(?: version| v)? 2 0",
    "epl-1": r"eclipse public licen[cs]e(?: version| v)? 1(?: 0)?|epl(?: version| v)? 1 0",
    "epl-2": r"eclipse public licen[cs]e(?: version| v)? 2(?: 0)?|epl(?: version| v)? 2 0",
    "ms-pl": r"microsoft public licen[cs]e|ms pl licen[cs]e",
    "ms-rl": r"microsoft reciprocal licen[cs]e|ms rl licen[cs]e",
    "cc-by": r"cc by [1-4] [05]|cc by licen[cs]e|creative commons attribution",
}

#: Sentences of the licences themselves, with their labels.
WORDING = [
    ("boost-1", r"permission is hereby granted free of charge to any person or organization"),
    ("ncsa", r"permission is hereby granted free of charge to any person (?:[^ ]+ ){1,14}deal with the software"),
    ("mit", r"permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("isc", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", r"redistribution and use in source and binary forms"),
    ("bsd-3", r"neither the names? of (?:[^ ]+ ){1,16}may be used to endorse"),
    ("bsd-4", r"all advertising materials mentioning features or use of this software"),
    ("zlib", r"this software is provided as is without any express or implied warranty"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
]

#: How a text brings up a licence, surest first: first words, what precedes the name, confidence.
FORMS = [
    ("spdx", r"spdx licen[cs]e identifier ", 1.0),
    ("or and", r"(?:or|and) ", 1.0),
    ("licensed released distributed", r"(?:licensed|released|distributed) under (?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?", 0.95),
    ("license licence", r"licen[cs]e (?:is |type )?(?:the )?", 0.9),
    (None, "", 0.8),
]

#: Keywords that are ordinary words count only before these.
FOLLOWED = {
    "under": "the mit license", "licensed": "under", "released": "under", "distributed": "under",
    "spdx": "licen[cs]e", "all": "(?:rights reserved|advertising materials)", "public": "domain", "do": "what the fuck", "new": "bsd",
    "modified": "bsd", "revised": "bsd", "original": "bsd", "simplified": "bsd", "zero": "clause",
    "permission": "(?:is hereby granted free|to use copy modify)", "redistribution": "and use in source", "neither": "the names? of",
    "this": "(?:software is provided as is|is free and unencumbered)",
    "general": "public", "lesser": "general", "library": "general", "common": "(?:public|development)",
    "open": "(?:software|data|database|rail)", "university": "of illinois", "server": "side public",
    "business": "source", "academic": "free", "european": "union public", "universal": "permissive",
}

#: Keywords that count only where they end this: the operators of an SPDX expression, up to 80 characters into it.
PRECEDED = {w: rf"spdx licen[cs]e identifier [a-z0-9 ]{{1,80}} {w}" for w in ("or", "and")}

#: Words of a text that a rule sees from its keyword on.
REACH = 28

#: Detections that are compared in one go.
RUN = 128


class Rule(NamedTuple):
    rank: int
    keyword: str
    pattern: str
    label: str
    confidence: float
    phrase: bool


def rules() -> list[Rule]:
    """All rules in their order: the fixed phrases, the licences' wording, then every licence name in every form, per first word."""
    found = [(p.split()[0], p, label, 0.9, True) for p, label in PHRASES.items()]
    found += [(p.split()[0], p, label, 0.95, False) for label, p in WORDING]
    for opening, before, confidence in FORMS:
        for label, first, name in NAMES:
            if opening is None:
                name = BARE.get(label, name)
            elif label in IDENTIFIERS:
                name = f"{name}|{IDENTIFIERS[label]}"
            found += [(w, f"{before}(?:{name})", label, confidence, False) for w in (opening or first).split()]
    return [Rule(rank, w, f"^(?:{p})(?![^ ])", *rest) for rank, (w, p, *rest) in enumerate(found)]


def _by_keyword(known: list[Rule]) -> Column:
    groups: dict[str, list[Column]] = {}
    for r in known:
        groups.setdefault(r.keyword, []).append(F.struct(*(F.lit(v).alias(k) for k, v in r._asdict().items())))
    return F.create_map(*(c for word, own in groups.items() for c in (F.lit(word), F.array(*own))))


def scan(docs: DataFrame) -> DataFrame:
    """Licences in every text of ``docs`` (doc_id, text), one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    fixed phrases, all places counted; ``labels`` has these and what the other
    rules found; ``score`` is the confidence of the surest detection.
    ``detections`` lists rule label, first word and end word of what was kept.

    A null or empty text has no words, no labels and score 0.  Repeated rows and
    null ids are scanned like any other; other columns are ignored.
    """
    known = rules()
    by_keyword = _by_keyword(known)
    words = sorted({r.keyword for r in known})
    places = "|".join(f"{w}(?= {FOLLOWED[w]})" if w in FOLLOWED else f"{w}(?<={PRECEDED[w]})" if w in PRECEDED else w for w in words)
    place = rf"(?<![^ ])(?=(?:{places})(?![^ ]))"

    hit = (docs.select("doc_id", joined_words(F.col("text")).alias("t"))
           .withColumn("n_words", word_count(F.col("t")))
           .withColumn("gated", F.when(F.col("t").rlike(place), F.col("t"))))
    # The same pattern finds the keywords' word numbers (as marks) and the words from there on.
    marked = F.split(F.regexp_replace("gated", place, "\u0001"), " ")
    at = F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit("\u0001")), i)), F.isnotnull)
    ahead = F.regexp_extract_all("gated", F.lit(rf"{place}(?=([^ ]+(?: [^ ]+){{0,{REACH - 1}}}))"), F.lit(1))

    def tried(place: Column) -> Column:
        own = by_keyword[F.substring_index(place["ahead"], " ", 1)]
        matched = F.transform(own, lambda r: F.struct(r.alias("r"), F.call_function(
            "regexp_extract", place["ahead"], r["pattern"], F.lit(0)).alias("m")))
        return F.transform(F.filter(matched, lambda x: x["m"] != ""), lambda x: F.struct(
            place["at"].alias("first"), (-(place["at"] + F.size(F.split(x["m"], " ")))).alias("minus_end"),
            x["r"]["rank"].alias("rank"), x["r"]["label"].alias("label"),
            x["r"]["confidence"].alias("confidence"), x["r"]["phrase"].alias("phrase")))

    hit = hit.withColumn("places", F.arrays_zip(at.alias("at"), ahead.alias("ahead")))
    hit = hit.withColumn("found", F.array_sort(F.flatten(F.transform("places", tried))))
    # In this order a detection lies inside an earlier one exactly if it ends no later than all before it.
    # Those kept are gathered run by run, so that a long list is not copied for each.
    kept_type = "array<struct<label:string,first:int,end:int>>"
    start = F.struct(F.lit(0).alias("end"), F.lit(0.0).alias("score"), F.array().cast(f"array<{kept_type}>").alias("kept"))

    def step(acc: Column, d: Column) -> Column:
        longer = -d["minus_end"] > acc["end"]
        return F.when(longer, F.struct(
            (-d["minus_end"]).alias("end"), F.greatest(acc["score"], d["confidence"]).alias("score"),
            F.concat(acc["kept"], F.array(F.struct(
                d["label"].alias("label"), d["first"].alias("first"), (-d["minus_end"]).alias("end")))).alias("kept"))).otherwise(acc)

    def run(acc: Column, at: Column) -> Column:
        fresh = F.struct(acc["end"].alias("end"), acc["score"].alias("score"), F.array().cast(kept_type).alias("kept"))
        return F.aggregate(F.slice("found", at, RUN), fresh, step, lambda own: F.struct(
            own["end"].alias("end"), own["score"].alias("score"), F.concat(acc["kept"], F.array(own["kept"])).alias("kept")))

    runs = F.when(F.size("found") > 0, F.sequence(F.lit(1), F.size("found"), F.lit(RUN)))
    best = F.aggregate(runs, start, run, lambda acc: F.struct(acc["score"].alias("score"), F.flatten(acc["kept"]).alias("kept")))

    base = F.filter("found", lambda d: d["phrase"])
    hit = hit.withColumn("base", base).withColumn("best", best)
    label_list = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return hit.select(
        "doc_id", "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["first"])).cast("long").alias("last_word"),
        F.coalesce(label_list(F.transform("base", lambda d: d["label"])), F.lit("")).alias("base_labels"),
        F.coalesce(label_list(F.concat(F.transform("base", lambda d: d["label"]),
                                       F.transform(F.col("best")["kept"], lambda d: d["label"]))), F.lit("")).alias("labels"),
        F.coalesce(F.col("best")["score"], F.lit(0.0)).alias("score"),
        F.col("best")["kept"].alias("detections"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the whole ``documents`` table for licences."""
    return scan(read_table(spark, tables_dir, "documents"))

"""Document operators against plain statements of their rules, on small rows made up here."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import (decontaminate, fingerprints, language, licenses, lines, near_copies, packing, personal_data,
                         preferences)

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "ion", "us", "é")]
SCHEMA = "doc_id long, text string, lang string, source string, _k1 string, item string"


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, empty and long texts."""
    long = prose(4000, 1)
    shared = prose(40, 2)
    found = {1: long, 2: long, 3: long.replace("ba ", "ka ", 3), 4: None, 5: "", 6: " \n ", 7: "one", 8: "one",
             9: f"{prose(50, 3)} {shared} {prose(50, 4)}", 10: f"{prose(60, 5)}\n{shared.upper()}\n{prose(20, 6)}",
             11: f"{shared} {prose(9, 7)}", 12: "a" * 3000, 13: "a" * 500, 14: "été 😀 " * 60}
    return found | {20 + i: prose(random.Random(i).randint(1, 200), 100 + i) for i in range(40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", f"s{i % 9}", "clash", "clash") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, texts, none, spark, size, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = {i: min(root[a], root[b]) if r in (root[a], root[b]) else r for i, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(spark, docs, size, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_copies.near_copies(spark, none).isEmpty()


def test_contamination_matches_every_window(docs, texts, none, spark):
    items = [(1, prose(40, 2)), (2, "One"), (3, None), (3, ""), (None, prose(12, 5)), (4, prose(40, 2))]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 9, 1 if w else 0)):
            windows.setdefault(tuple(w[k:k + 10]), set()).update({str(item)} - {"None"})
    want = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in decontaminate.contamination(spark, docs, benchmark).collect()} == want
    assert {(r["doc_id"], r["_k1"]) for r in decontaminate.clean(spark, docs, benchmark).collect()} == {
        (i, "clash") for i, w in want.items() if not w[4]}
    assert decontaminate.contamination(spark, docs, benchmark.limit(0)).filter("contaminated").isEmpty()
    assert decontaminate.contamination(spark, none, benchmark).isEmpty()


def test_licenses(spark):
    cases = {
        "Released under the MIT License.": (1, "mit", "mit"),
        "Under the MIT license, under the mit license": (2, "mit", "mit"),
        "Apache License, Version 2.0 or CC-BY-NC-SA 4.0": (2, "apache-2,cc-by-nc", "apache-2,cc-by-nc,cc-by-nc-sa"),
        "GNU Lesser General Public License v3": (0, "", "lgpl-3"), "SPDX-License-Identifier: BSD-3-Clause": (0, "", "bsd-3"),
        "a summit licensed": (0, "", ""), "": (0, "", ""), None: (0, "", "")}
    rows = licenses.scan(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_base"], r["base_labels"], r["labels"]) for r in rows] == list(cases.values())
    assert (rows[1]["first_word"], rows[1]["last_word"], rows[1]["n_words"]) == (0, 4, 8)


def test_license_identifiers_and_wording(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal"
    use = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    cases = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: MIT-0": "mit-0", "License: MIT": "mit", "licensed under MIT": "mit",
        "Licensed under the ISC": "isc", "License: Zlib": "zlib", "SPDX-License-Identifier: PostgreSQL": "postgresql", "License: NCSA": "ncsa",
        "SPDX-License-Identifier: Artistic-2.0": "artistic-2", "SPDX-License-Identifier: PHP-3.01": "php-3", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        f"{grant} in the Software without restriction": "mit", f"{grant} with the Software without restriction": "ncsa",
        f"{use}, provided that": "isc", f"{use}.": "0bsd", "Redistribution and use in source and binary forms, with or without": "bsd",
        "wir gehen mit ruby und zlib": "", "this software is new": "",
        "please cc by friday": "", "wir gewannen mit 0 punkten": "", "I run FreeBSD at home": "", "MPL players": "", "an Apache 2 server": "",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit", "SPDX-License-Identifier: MIT AND (ISC OR GPL-2.0-or-later)\nZlib": "gpl-2,isc,mit",
        "License: CC-BY": "cc-by", "under MPL 2.0": "mpl-2", "CC BY 4.0": "cc-by", "FreeBSD license": "bsd-2", "mit or isc": ""}
    rows = licenses.scan(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert dict(zip(cases, (r["labels"] for r in rows))) == cases


def test_license_scan_of_many_detections(spark):
    text = "under the MIT license, Apache License version 2.0; " * 2000
    row, = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row["n_base"], row["labels"], len(row["detections"])) == (4000, "apache-2,mit", 4000)
    # Every other detection starts where the text repeats.
    assert [d["first"] for d in row["detections"][::2]] == list(range(0, 9 * 2000, 9))


def test_personal_data_patterns_and_field(spark):
    # Addresses and numbers made up for the test.
    text = "call (743) 555-3824 or +1 (743) 555-3824, mail a.b@mail.example.com, 10.0.0.300 10.0.0.30, 4111 1111 1111 1111"
    row, empty = personal_data.detect(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    found = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row["spans"].split(","))]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
                     ("phone", "(743) 555-3824"), ("phone", "+1 (743) 555-3824")]
    assert (row["n_phone"], row["n_added"], empty["spans"]) == (1, 1, "")


def test_language_learns_from_labels_alone(spark):
    # Two made-up languages with letters of their own.
    make = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + i).choices(letters, k=5)) for i in range(30))
    rows = [(i, make("abcdef" if i % 2 else "uvwxyz", i), "p" if i % 2 else "q") for i in range(200)] + [(900, "123", None), (901, None, "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.learn(docs)).collect()
    assert all(r["lang_pred"] == r["lang"] and r["lang_accepted"] for r in found if r["doc_id"] < 900)
    assert [(r["lang_pred"], r["lang_score"], r["lang_accepted"]) for r in found if r["doc_id"] >= 900] == [("und", 0.0, False)] * 2


def test_boilerplate_lines_go(spark):
    rows = [(i, f"{prose(30, i)}\nshared line\n{prose(30, 50 + i)}", f"s{i}") for i in range(9)] + [(20, "shared line", "s1"), (21, None, None)]
    docs = spark.createDataFrame([(*r, "mine", r[0], 7) for r in rows],
                                 "doc_id long, text string, source string, _k1 string, _numbers long, n_removed int")
    found = {r["doc_id"]: r for r in lines.without_boilerplate(spark, docs).collect()}
    assert all((r["_k1"], r["_numbers"]) == ("mine", i) for i, r in found.items()) and len(found) == len(rows)
    assert lines.without_boilerplate(spark, docs.limit(0)).isEmpty()
    assert all(found[i]["text"] == rows[i][1].replace("\nshared line", "") and found[i]["n_removed"] == 1 for i in range(9))
    assert found[20]["text"] == "shared line" and found[21]["text"] is None


def test_short_pages_lose_long_boilerplate(spark):
    menu = [prose(40, 70), prose(30, 71)]
    rows = [(i, "\n".join([menu[0], f"own {i}", menu[1]]), f"s{i}") for i in range(9)] + [(20, "\n".join(menu), "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.without_boilerplate(spark, docs).collect()}
    assert found == {i: (f"own {i}", 2) for i in range(9)} | {20: ("\n".join(menu), 0)}


def test_articles_and_code_survive_line_removal(spark):
    """An article on nine sites stays in one place; braces and copies of a program stay everywhere."""
    article = "\n\n".join(prose(40, 900 + i) for i in range(6))
    code = "void run() {\n  call();\n}\n"
    rows = [(i, f"By reporter {prose(3, 950 + i)}\n{article}", f"s{i}") for i in range(3, 12)]
    rows += [(100 + i, f"{code}void f{i}() {{\n  {prose(4, 970 + i)}();\n}}", f"s{i}") for i in range(9)]
    rows += [(200, "\n".join(["menu", *(prose(30, 980 + i) for i in range(2000))]), "s1")] + [(201 + i, f"own {i}\nmenu", f"s{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in lines.without_boilerplate(spark, docs).collect()}
    assert found[3] == rows[0][1] and [found[i] for i in range(4, 12)] == [
        t.split("\n")[0] + "\n" * 5 for _, t, _ in rows[1:9]]
    assert all(found[100 + i].count("}") == 2 for i in range(9))
    assert found[200] == rows[18][1][5:] and found[203] == "own 2"


def test_line_removal_matches_a_plain_statement(spark):
    """Short widespread lines go wherever a document has lines of its own."""
    pick = random.Random(8)
    shared = [prose(3, 300 + i) for i in range(30)]
    rows = [(i, "\n".join(pick.choice([*shared, "", "---", f"own {pick.random()}"]) for _ in range(12)), f"s{pick.randrange(12)}")
            for i in range(200)]
    sites = {}
    for _, text, source in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(source)
    common = {line for line in shared if len(sites.get(line, ())) >= 8}
    want = {}
    for i, text, _ in rows:
        own = [line for line in text.split("\n") if line not in common]
        want[i] = "\n".join(own) if any(c.isalpha() for line in own for c in line) else text
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert common and {r["doc_id"]: r["text"] for r in lines.without_boilerplate(spark, docs).collect()} == want


def test_one_of_each_tells_rows_with_one_id_apart(spark):
    a, b, c = prose(60, 1), prose(60, 2), prose(60, 3)
    rows = [(1, a, "x"), (1, a, "x"), (2, a + " end", "x"), (2, b, "x"), (3, c, "x"), (4, c, "x"), (None, b + " end", "x"), (None, None, "x"),
            (None, None, "x")]
    left = near_copies.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string, _row string")).collect()
    assert sorted((r["text"] or "").removesuffix(" end") for r in left) == sorted(["", a, b, c])
    assert {r["doc_id"] for r in left if r["text"] == c} == {3}


def test_short_benchmark_items_drop_no_long_text(spark):
    docs = spark.createDataFrame([(1, f"yes {prose(150, 1)}"), (2, "Yes!"), (3, prose(30, 5)), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "Yes"), ("b", prose(12, 5))], "item_id string, text string")
    assert {r["doc_id"] for r in decontaminate.clean(spark, docs, benchmark).collect()} == {1, 4}


def test_packing_keeps_every_token(docs, texts, none):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    pieces, laid = {}, {}
    for r in packing.pack(docs, path, 256).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        laid.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids, at = np.array([*exact.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at:at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for own in laid.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:]))
        assert sum(n for _, n in own).bit_count() == 1
    # A sequence cuts one document at most.
    assert sum(map(len, pieces.values())) <= len(texts) + len(laid)
    assert packing.pack(none, path).isEmpty()


def test_fingerprints_recover_changes(spark):
    old, new = "\n".join(f"line {i}" for i in range(300)), "\n".join(f"line {i}" for i in range(40, 320))
    rows = spark.createDataFrame([(1, old, new), (2, "same", "same"), (3, None, "x")], "id long, old string, new string")
    found = {r["id"]: (len(r["removed"]), len(r["added"])) for r in fingerprints.changed_paragraphs(spark, rows).collect()}
    assert found == {1: (40, 20), 2: (0, 0), 3: (0, 1)}


def test_likeness_is_exact_however_much_differs(spark):
    lists = [([], []), ([], [5]), (range(9000), range(3000, 9000)), (range(400), range(1000, 1400)), (range(60), range(60))]
    rows = spark.createDataFrame([(i, list(a), list(b)) for i, (a, b) in enumerate(lists)], "id long, text array<long>, next array<long>")
    hashed = rows.select("id", *(F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in ("text", "next"))).withColumn("edited", F.col("text"))
    found = {r["id"]: (r["from_edited"], r["from_next"]) for r in fingerprints.compared(hashed, ["id"]).collect()}
    assert found == {i: (0, len(set(a) ^ set(b))) for i, (a, b) in enumerate(lists)}


def test_long_documents_have_fingerprints_with_whole_counts(spark, scratch):
    texts = ["\n".join(f"{name} {i}" for i in range(6000)) for name in ("line", "row")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in fingerprints.document_fingerprints(spark, scratch).collect():
        cells = [r["fingerprint"][k:k + 26] for k in range(0, len(r["fingerprint"]), 26)]
        assert sum(int(c[2:10], 16) for c in cells) == 3 * 6000
        text, other = texts[r["doc_id"]], texts[1 - r["doc_id"]]
        quarter = len(text) // 4
        a, b = set(text.split("\n")), set((text[:len(text) - quarter] + other[:quarter]).split("\n"))
        assert r["near_edited"] == pytest.approx(2 * len(a & b) / (len(a) + len(b))) and r["near_next"] == 0


def test_fingerprints_restated(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}
    order = sorted(texts)
    pieces = lambda t: set(re.findall(rf"[^\n]{{1,{fingerprints.PIECE}}}", t))
    alike = lambda a, b: 2 * len(a & b) / (len(a) + len(b)) if a or b else 1
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 4] + other[:len(text) // 4]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i]["near_edited"] == pytest.approx(alike(pieces(text), pieces(edited)))
        assert rows[i]["near_next"] == pytest.approx(alike(pieces(text), pieces(other)))
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] != rows[3]["fingerprint"]


def test_every_document_meets_the_next(docs, texts):
    order = sorted(texts)
    want = {i: texts[order[(k + 1) % len(order)]] or "" for k, i in enumerate(order)}
    assert {r["doc_id"]: r["next"] for r in fingerprints.with_next(docs).collect()} == want


def test_preference_pairs(spark):
    # Conversations made up for the test.
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None)]
    schema = "pair_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([*start, start[0], (1, 3, "assistant", "good"), (2, 0, "user", "only here")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "bad"), (1, 4, "user", "why")], schema)
    row, = preferences.format_pairs(chosen, rejected).collect()
    assert row["shared_turns"] == 3 and row["prompt"].count("<|end|>") == 3
    for side, said in (("chosen", "good"), ("rejected", "bad")):
        assert [row[side][m["start"]:m["end"]] for m in row[f"{side}_mask"]] == [f"{said}<|end|>"]

"""Personal data in texts: exact patterns, and a linear-chain conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms.  The field reads the shapes of words near digits and at
signs and finds further ones, such as phone numbers without a country code; it
is trained from a small labelled table and decoded by Viterbi in numpy batches.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vidlake.llm.blocks import bound_batches
from vidlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
RESULT = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
          "n_added long")

# Possessive repeats and starts at the beginning of a run keep these linear on any text.
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++" + _DOMAIN)
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++" + _DOMAIN)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """13 to 19 digits that pass the Luhn check."""
    d = _digits(text)
    return 13 <= len(d) <= 19 and (sum(d[-1::-2]) + sum(2 * x - 9 * (x > 4) for x in d[-2::-2])) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while m := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        yield m.span()
        at = m.end()


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind by the exact patterns, leftmost and not overlapping within a kind."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    for kind, pattern, valid in (("ip", _IP, is_ip), ("card", _CARD, is_card), ("phone", _PHONE, is_phone)):
        found[kind] = [m.span() for m in pattern.finditer(text) if valid(m[0])]
    return found


def labelled_table(rows: int = 480, seed: int = 11) -> list[tuple[list[str], list[str]]]:
    """Labelled word sequences: values written in common forms between ordinary words, all invented here."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("aeiounrtslm") for _ in range(rng.randint(2, 9)))
    shown = {
        "phone": lambda: rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}",
                                     f"{number(3)}.{number(3)}.{number(4)}", f"00{number(2)} {number(3)} {number(7)}",
                                     f"+{number(2)}/{number(3)}/{number(6)}"]),
        "card": lambda: rng.choice(["/", ".", "_"]).join("4" + number(3) if not i else number(4) for i in range(4)),
        "email": lambda: f"{word()}é.{word()}@{word()}.{rng.choice(['com', 'org', 'net'])}",
        "ip": lambda: f"[{number(2)}].[{number(2)}].[{number(2)}].[{number(2)}]",
        None: lambda: rng.choice([f"20{number(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}", f"{number(2)}.{number(2)}", number(rng.randint(1, 5)),
                                  f"v{number(1)}.{number(1)}.{number(1)}", f"${number(3)}", f"{number(2)}%", f"@{word()}",
                                  f"{number(4)} | {number(3)} | {number(4)}", f"{word()}{number(2)}", f"{number(3)},{number(3)}",
                                  number(16), number(20), f"{number(8)}{word()}{number(6)}"]),
    }
    table = []
    for i in range(rows):
        kind = [*KINDS, None, None][i % 6]
        value = shown[kind]().split(" ")
        before, after = ([word() for _ in range(rng.randint(0, 2))] for _ in range(2))
        names = ["O"] * len(value) if kind is None else [f"B-{kind}", *[f"I-{kind}"] * (len(value) - 1)]
        if after and rng.random() < 0.3:
            value[-1] += rng.choice(".,;")
        table.append(([*before, *value, *after], ["O"] * len(before) + names + ["O"] * len(after)))
    return table


LABELS = ["O", *(f"{p}-{k}" for k in KINDS for p in "BI")]
FEATURES = 1 << 12
PER_WORD = 9


@lru_cache(1 << 16)
def _shape(word: str) -> str:
    """Letters as a, digits as 9 with the length of their run, all else as it is."""
    kinds = re.sub(r"[^\W\d_]+", "a", word[:64])
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 17)}", kinds)


def features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its own shape and parts of it, and its neighbours' shapes."""
    shapes = ["^", *map(_shape, words), "$"]
    hashed = lambda *x: zlib.crc32(repr(x).encode()) % FEATURES
    out = np.empty((len(words), PER_WORD), np.int32)
    for i, word in enumerate(words):
        before, own, after = shapes[i:i + 3]
        out[i] = (hashed("s", own), hashed("b", before), hashed("a", after), hashed("bs", before, own), hashed("sa", own, after),
                  hashed("3", before, own, after), hashed("@", "@" in word, "." in word), hashed("n", min(len(_digits(word[:64])), 20)),
                  hashed("marks", re.sub(r"\w+", "", word[:64])))
    return out


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), length.max(), *sequences[0].shape[1:]), np.int32)
    for i, s in enumerate(sequences):
        out[i, :len(s)] = s
    return out, length


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(table: list[tuple[list[str], list[str]]], steps: int = 150, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Word and transition weights that make the table's labels likely (AdaGrad on the exact likelihood)."""
    x, length = _padded([features(w) for w, _ in table])
    y, _ = _padded([np.array([LABELS.index(v) for v in names]) for _, names in table])
    n, most, k = len(table), x.shape[1], len(LABELS)
    real = np.arange(most) < length[:, None]
    w, t = np.zeros((FEATURES, k)), np.zeros((k, k))
    seen_w, seen_t = np.full_like(w, 1e-6), np.full_like(t, 1e-6)
    truth = np.eye(k)[y]
    for _ in range(steps):
        score = w[x].sum(2)
        ahead, back = np.zeros((n, most, k)), np.zeros((n, most, k))
        ahead[:, 0] = score[:, 0]
        for i in range(1, most):
            step = _log_sum(ahead[:, i - 1, :, None] + t, 1) + score[:, i]
            ahead[:, i] = np.where(real[:, i, None], step, ahead[:, i - 1])
        for i in range(most - 2, -1, -1):
            step = _log_sum(t + (score[:, i + 1] + back[:, i + 1])[:, None, :], 2)
            back[:, i] = np.where(real[:, i + 1, None], step, 0)
        whole = _log_sum(ahead[:, -1], 1)
        off = (np.exp(ahead + back - whole[:, None, None]) - truth) * real[..., None]
        gradient_w = np.zeros_like(w)
        np.add.at(gradient_w, x, np.repeat(off[:, :, None], PER_WORD, 2))
        pair = np.exp(ahead[:, :-1, :, None] + t + (score + back)[:, 1:, None] - whole[:, None, None, None])
        pair -= truth[:, :-1, :, None] * truth[:, 1:, None]
        gradient_t = (pair * real[:, 1:, None, None]).sum((0, 1))
        for weights, gradient, seen in ((w, gradient_w, seen_w), (t, gradient_t, seen_t)):
            gradient = gradient / n + 1e-4 * weights
            seen += gradient ** 2
            weights -= rate * gradient / np.sqrt(seen)
    return w.astype(np.float32), t.astype(np.float32)


def decode(model: tuple[np.ndarray, np.ndarray], sequences: list[np.ndarray], cells: int = 200_000) -> list[np.ndarray]:
    """Most likely labels of each feature sequence; sequences of like length are decoded together."""
    w, t = model
    out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    while order:
        take = max(1, min(len(order), cells // len(sequences[order[-1]])))
        own, order = order[-take:], order[:-take]
        x, length = _padded([sequences[i] for i in own])
        best, came = w[x[:, 0]].sum(1), []
        for i in range(1, x.shape[1]):
            step = best[:, :, None] + t
            came.append(step.argmax(1))
            best = np.where((length > i)[:, None], step.max(1) + w[x[:, i]].sum(1), best)
        label = np.zeros(x.shape[:2], int)
        last = best.argmax(1)
        for i in range(x.shape[1] - 1, -1, -1):
            label[:, i] = last
            if i:
                last = np.where(length > i, came[i - 1][np.arange(len(own)), last], last)
        for j, i in enumerate(own):
            out[i] = label[j, :length[j]]
    return out


_WORD = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]")
_EDGES = " \t\r\n.,;:!?\"'<>|*#&$%"


def _islands(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words that hold a digit or an at sign, each with its two neighbours."""
    if not _MARKED.search(text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    marked = [i for i, (a, b) in enumerate(words) if _MARKED.search(text, a, b)]
    found, first = [], 0
    for k, i in enumerate(marked):
        if k + 1 == len(marked) or marked[k + 1] > i + 2:
            found.append(words[max(marked[first] - 1, 0):i + 2])
            first = k + 1
    return found


def _valid(kind: str, value: str) -> bool:
    if kind == "email":
        return bool(re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s.]+", value[:320]))
    if kind == "ip":
        parts = re.findall(r"[0-9]+", value)
        return len(parts) == 4 and is_ip(".".join(parts))
    return is_card(value) if kind == "card" else is_phone(value)


def find(model: tuple[np.ndarray, np.ndarray], texts: list[str]) -> list[tuple[dict, list[tuple[str, int, int]]]]:
    """For each text the pattern spans by kind, and what the field adds outside of them."""
    base = [pattern_spans(t) for t in texts]
    places = [(i, island) for i, t in enumerate(texts) for island in _islands(t)]
    labels = decode(model, [features([texts[i][a:b] for a, b in island]) for i, island in places])
    added: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    taken = [sorted(s for spans in b.values() for s in spans) for b in base]
    for (i, island), own in zip(places, labels):
        k = 0
        while k < len(own):
            name, first = LABELS[own[k]], k
            k += 1
            if name == "O":
                continue
            while k < len(own) and LABELS[own[k]] == f"I-{name[2:]}":
                k += 1
            a, b = island[first][0], island[k - 1][1]
            value = texts[i][a:b]
            a, b = a + len(value) - len(value.lstrip(_EDGES)), b - len(value) + len(value.rstrip(_EDGES))
            if a < b and _valid(name[2:], texts[i][a:b]) and not any(x < b and a < y for x, y in taken[i]):
                added[i].append((name[2:], a, b))
    return list(zip(base, added))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:])))


def detect(docs: DataFrame, table: list[tuple[list[str], list[str]]] | None = None) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text), one row per input row.

    Counts and ``base_sha256`` describe the pattern spans; ``spans`` lists these
    and the ``n_added`` spans of the field as kind:start:end in code points, by
    kind and start.  ``table`` has labelled word sequences to train on.

    Null and empty texts have no spans.  Repeated rows and null ids are kept;
    other columns are ignored.
    """
    model = train(table or labelled_table())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t or "" for t in b.column(1).to_pylist()]
            out = []
            for doc_id, (base, added) in zip(b.column(0).to_pylist(), find(model, texts)):
                plain = [(k, *s) for k in KINDS for s in base[k]]
                out.append((doc_id, *(len(base[k]) for k in KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(),
                            _listed(plain + added), len(added)))
            names = [f.split()[0] for f in RESULT.split(", ")]
            kinds = [pa.string() if f.endswith("string") else pa.int64() for f in RESULT.split(", ")]
            columns = zip(*out) if out else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    bound_batches(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, RESULT)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the whole ``documents`` table for personal data."""
    return detect(read_table(spark, tables_dir, "documents"))

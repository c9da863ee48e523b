"""Language identification from averaged subword embeddings.

A text's lower-cased bytes give 2-, 3- and 4-grams.  Each is hashed to an
embedding, the mean embedding goes through a linear softmax, and both are
trained together by stochastic gradient descent.  Probabilities are calibrated
on labelled texts that the training left out, and so is the probability below
which a text counts as in none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlake.llm.blocks import bound_batches, slices, text_bytes
from vidlake.sources.tables import read_table

UNKNOWN = "und"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled rows taken for training, per language.
ROWS_PER_LANGUAGE = 600
#: Share of correctly labelled texts that the rejection threshold lets pass.
KEPT_SHARE = 0.999

#: Everything in ASCII but letters counts as a space, so digits, markup and punctuation say nothing.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """Languages, each subword's contribution to each language's score, biases, temperature, rejection threshold."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each gram length, the bucket of the gram at every byte; the last bucket where it would leave its text."""
    b = _LETTERS[raw].astype(np.uint32)
    found, gram = [], b
    for n in range(2, max(GRAMS) + 1):
        ahead = np.zeros_like(b)
        ahead[:max(len(b) - n + 1, 0)] = b[n - 1:]
        gram = gram * np.uint32(0x01000193) ^ ahead
        if n in GRAMS:
            bucket = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32) + GRAMS.index(n) * BUCKETS
            for back in range(1, n):
                at = offsets[1:] - back
                bucket[at[at >= offsets[:-1]]] = len(GRAMS) * BUCKETS
            found.append(bucket)
    return found


def _logits(model: Model, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Scores per text and language; texts must not be empty."""
    grams = subwords(raw, offsets)
    sizes = np.diff(offsets)
    count = np.maximum(sum(np.maximum(sizes - n + 1, 0) for n in GRAMS), 1)
    total = np.stack([sum(np.add.reduceat(column[g], offsets[:-1]) for g in grams) for column in model.scores.T], 1)
    return total / count[:, None] + model.bias


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _has_letter(raw: np.ndarray) -> bool:
    return bool((raw < 128).any() and np.isin(raw, np.arange(97, 123)).any()) or any(
        c.isalpha() for c in raw.tobytes().decode("utf-8", "ignore"))


def predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and calibrated probability of each text; unknown and 0 where a text has no letter."""
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    languages, score = [UNKNOWN] * (len(offsets) - 1), np.zeros(len(offsets) - 1)
    for first, last in slices(offsets):
        full = [i for i in range(first, last) if _has_letter(raw[offsets[i]:offsets[i + 1]])]
        if not full:
            continue
        part = np.concatenate([raw[offsets[i]:offsets[i + 1]] for i in full])
        at = np.concatenate([[0], np.cumsum([offsets[i + 1] - offsets[i] for i in full])])
        p = _softmax(_logits(model, part, at) / model.temperature)
        score[full] = p.max(1)
        for i, k in zip(full, p.argmax(1)):
            languages[i] = model.languages[k]
    return languages, score


def _examples(texts: list[str], labels: list[int], rng: np.random.Generator) -> tuple[pa.Array, np.ndarray]:
    """The whole texts and, so that short texts are learned too, a few short spans of each."""
    made, kinds = list(texts), list(labels)
    for text, label in zip(texts, labels):
        for size in (12, 40, 120):
            at = int(rng.integers(0, max(len(text) - size, 1)))
            if any(c.isalpha() for c in text[at:at + size]):
                made.append(text[at:at + size])
                kinds.append(label)
    return pc.utf8_lower(pa.array(made, pa.string())), np.array(kinds)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit on labelled texts: four fifths train the embeddings and the softmax, the rest calibrates."""
    languages = sorted(set(labels))
    if not languages:
        return Model([UNKNOWN], np.zeros((len(GRAMS) * BUCKETS + 1, 1), np.float32), np.zeros(1), 1.0, 0.0)
    kinds = [languages.index(x) for x in labels]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held = set(order[:len(texts) // 5].tolist())
    fit = [i for i in range(len(texts)) if i not in held]
    column, target = _examples([texts[i] for i in fit], [kinds[i] for i in fit], rng)

    raw, offsets = text_bytes(column)
    bags = []
    for first, last in slices(offsets):
        grams = subwords(raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        for i in range(first, last):
            a, b = offsets[i] - offsets[first], offsets[i + 1] - offsets[first]
            bags.append(np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True))
    rows = len(GRAMS) * BUCKETS + 1
    embed = rng.normal(0, 0.1, (rows, DIMENSIONS)).astype(np.float32)
    embed[-1] = 0
    weight, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            known, n = bags[i]
            share = (n / max(n.sum(), 1)).astype(np.float32)
            mean = share @ embed[known]
            z = mean @ weight + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[target[i]] -= 1
            step = rate * (1 - done / steps)
            back = weight @ p
            weight -= step * np.outer(mean, p)
            bias -= 0.1 * step * p
            # Each subword moves by its share, scaled up because shares are small.
            embed[known] -= (50 * step) * share[:, None] * back
            done += 1
    embed[-1] = 0
    model = Model(languages, (embed @ weight).astype(np.float32), bias.astype(np.float64), 1.0, 0.0)
    return _calibrate(model, [texts[i] for i in sorted(held)], [kinds[i] for i in sorted(held)], rng)


def _calibrate(model: Model, texts: list[str], kinds: list[int], rng: np.random.Generator) -> Model:
    """Set the temperature with the best likelihood, then the threshold that right predictions pass."""
    usable = [i for i, t in enumerate(texts) if any(c.isalpha() for c in t)]
    if not usable:
        return model
    column, target = _examples([texts[i] for i in usable], [kinds[i] for i in usable], rng)
    raw, offsets = text_bytes(column)
    z = np.concatenate([_logits(model, raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)])
    pick = np.arange(len(target)), target
    loss = {t: -np.log(_softmax(z / t)[pick] + 1e-12).mean() for t in np.geomspace(0.25, 4, 33)}
    temperature = float(min(loss, key=loss.get))
    p = _softmax(z / temperature)
    right = p.max(1)[p.argmax(1) == target]
    return model._replace(temperature=temperature, threshold=float(np.quantile(right, 1 - KEPT_SHARE)) if len(right) else 0.0)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, told by their id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Train on about ``rows_per_language`` labelled texts of each language, spread evenly over ``docs``.

    Rows that are held out, or lack an id, text or language, are not used.
    Without any labelled row the model knows no language.
    """
    labelled = docs.filter(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()
                           & ~held_out(F.col("doc_id")))
    share = {r["lang"]: min(1.0, rows_per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return train([], [])
    wanted = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = labelled.filter(place < wanted).select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``, from ``text`` alone.

    A null text, or one without a letter, gets ``und``, 0 and is not accepted.
    Input columns stay as they are; one that has an output's name is replaced.
    """
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_accepted": pa.bool_()}
    kept = docs.drop(*added)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            languages, score = predict(model, b.column(b.schema.get_field_index("text")))
            accepted = [w != UNKNOWN and s >= model.threshold for w, s in zip(languages, score)]
            new = [pa.array(v, t) for v, t in zip((languages, score, accepted), added.values())]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], [*b.schema.names, *added])

    schema = StructType(kept.schema.fields[:])
    for name, kind in zip(added, ("string", "double", "boolean")):
        schema = schema.add(name, kind)
    bound_batches(docs.sparkSession)
    return kept.mapInArrow(rows, schema)


def in_known_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the model's languages, columns unchanged."""
    return identify(docs, model).filter("lang_accepted").select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labelled part of ``documents`` and predict the language of the whole table."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))

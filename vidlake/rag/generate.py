"""Calling a user-supplied model once per prompt.

A model is a callable ``model(prompt, **options) -> str``, where ``prompt``
is text or a list of chat messages.  For clients that are costly to create,
pass ``model_factory`` instead: it is called once per task.  Each call that
raises is recorded in the row's ``error`` column and the job goes on.

Spark may run a task again after a failure, so calls are at least once.
``generate_once`` keeps responses in a table keyed by a hash of the prompt and
only calls the model for prompts not answered yet, so reruns do not pay twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.sources.tables import path_exists


def _to_python(value):
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        return {k: _to_python(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_python(v) for v in value]
    return value


def generate(df: DataFrame, prompt: str, model: Callable | None = None, keep: Sequence[str] = (),
             model_factory: Callable | None = None, options: dict | None = None,
             response: str = "response", batch_size: int | None = None) -> DataFrame:
    """``keep`` columns, the prompt, the model's ``response`` and a per-row ``error``.

    A null prompt is not sent; its response and error stay null.  With
    ``batch_size`` the model is called with lists of up to that many prompts
    and must return a list of responses; a failing call marks every prompt
    of its batch.
    """
    if (model is None) == (model_factory is None):
        raise ValueError("pass exactly one of model or model_factory")
    keep = list(keep)
    options = dict(options or {})
    fields = [f for f in df.select(*keep, prompt).schema.fields]
    schema = T.StructType(fields + [T.StructField(response, T.StringType()),
                                    T.StructField("error", T.StringType())])

    def run(batches):
        client = model if model is not None else model_factory()
        for pdf in batches:
            if batch_size:
                out = pdf.copy()
                out[response], out["error"] = _call_in_batches(client, list(pdf[prompt]), batch_size, options)
                yield out
                continue
            responses, errors = [], []
            for value in pdf[prompt]:
                if value is None or (isinstance(value, float) and pd.isna(value)):
                    responses.append(None)
                    errors.append(None)
                    continue
                try:
                    out = client(_to_python(value), **options)
                    responses.append(out if isinstance(out, str) or out is None else json.dumps(out))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf.copy()
            out[response] = responses
            out["error"] = errors
            yield out

    return df.select(*keep, prompt).mapInPandas(run, schema)


def _call_in_batches(client, prompts: list, size: int, options: dict) -> tuple[list, list]:
    responses: list = [None] * len(prompts)
    errors: list = [None] * len(prompts)
    todo = [i for i, p in enumerate(prompts) if p is not None and not (isinstance(p, float) and pd.isna(p))]
    for start in range(0, len(todo), size):
        idx = todo[start:start + size]
        try:
            outs = client([_to_python(prompts[i]) for i in idx], **options)
            for i, out in zip(idx, outs):
                responses[i] = out if isinstance(out, str) or out is None else json.dumps(out)
        except Exception as exc:
            for i in idx:
                errors[i] = f"{type(exc).__name__}: {exc}"
    return responses, errors


def prompt_hash(prompt: str) -> F.Column:
    """A stable key for a prompt (text or messages)."""
    col = F.col(prompt)
    return F.sha2(F.when(col.isNotNull(), F.to_json(F.struct(col))), 256)


def generate_once(df: DataFrame, prompt: str, model: Callable | None, path: str,
                  keep: Sequence[str] = (), model_factory: Callable | None = None,
                  options: dict | None = None) -> DataFrame:
    """Like ``generate``, but answers are stored under ``path`` by prompt hash.

    Only prompts without a stored answer reach the model, so failed calls are
    tried again; the result is read back from storage joined to ``df``.
    """
    spark = df.sparkSession
    keyed = df.withColumn("prompt_hash", prompt_hash(prompt))
    todo = keyed
    if path_exists(spark, path):
        done = spark.read.parquet(path).filter("error is null").select("prompt_hash")
        todo = keyed.join(done, "prompt_hash", "left_anti")
    todo = todo.dropDuplicates(["prompt_hash"]).filter(F.col("prompt_hash").isNotNull())
    fresh = generate(todo, prompt, model, ["prompt_hash"], model_factory, options)
    fresh.select("prompt_hash", "response", "error").write.mode("append").parquet(path)
    # An answer goes before the errors of earlier tries.
    best = F.min_by(F.struct("response", "error"), F.col("error").isNotNull()).alias("best")
    stored = spark.read.parquet(path).groupBy("prompt_hash").agg(best).select("prompt_hash", "best.*")
    return keyed.join(stored, "prompt_hash", "left").select(*keep, prompt, "prompt_hash", "response", "error")

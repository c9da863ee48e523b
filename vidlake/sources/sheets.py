"""Uploaded CSV sheets: one text document per data record.

Sheets arrive as whole files (a binary ``content`` column, or files read with
Spark's ``binaryFile`` source).  Files have different header layouts, so each
file is parsed on its own inside ``mapInPandas`` with Python's ``csv`` module,
which handles quoted commas, doubled quotes and line breaks inside fields.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def sheet_records(content: bytes, encoding: str = "utf-8") -> list[str]:
    """The 'header: value' documents of one CSV file, in record order."""
    text = bytes(content).decode(encoding)
    if text.startswith("﻿"):
        text = text[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    # Only LF and CRLF end a record; the parser would also stop at a lone CR, so that travels as a private mark.
    lone, mark = re.compile(r"\r(?!\n)"), next(m for m in map(chr, range(0xE000, 0xF8FF)) if m not in text)
    reader = csv.reader(io.StringIO(lone.sub(mark, text), newline=""))
    header = None
    docs = []
    for record in reader:
        record = [v.replace(mark, "\r") for v in record]
        if not record:
            continue
        if header is None:
            header = [h.strip() for h in record]
            continue
        values = [v.strip() for v in record[:len(header)]]
        values += [""] * (len(header) - len(values))
        docs.append("\n".join(f"{h}: {v}" for h, v in zip(header, values)))
    return docs


def _documents(encoding: str):
    def run(batches):
        for pdf in batches:
            paths, nos, texts = [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                if content is None:
                    continue
                for i, doc in enumerate(sheet_records(content, encoding), start=1):
                    paths.append(path)
                    nos.append(i)
                    texts.append(doc)
            yield pd.DataFrame({"path": paths, "row_no": pd.array(nos, dtype="int32"), "text": texts})
    return run


def sheet_documents(files: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """(path, row_no, text) for every data record of every file in ``files`` (path, content)."""
    return files.select("path", "content").mapInPandas(_documents(encoding), DOCUMENT_SCHEMA)


def read_csv_documents(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Documents of every CSV file under ``path``, read with the ``binaryFile`` source."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    return sheet_documents(files, encoding)

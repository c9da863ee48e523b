"""Prompt templates and filling them from columns.

Five templates: a plain answer from context; three to six ideas with
reasons; a summary; ``n`` FAQs as a JSON array of question, answer and
evidence; five to seven improvements with reason and action as JSON.  The
wording is ours; placeholders are ``{question}``, ``{context}`` and ``{n}``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPLATES = {
    "answer": (
        "Answer the question using only the viewer comments below. "
        "If the comments do not contain the answer, say that you do not know.\n\n"
        "Comments:\n{context}\n\nQuestion: {question}\nAnswer:"),
    "ideas": (
        "Read the viewer comments below and propose between three and six concrete ideas that respond to "
        "the request, as a list. Give each idea a one-line reason and, where possible, one line on how to do "
        "it.\n\n"
        "Comments:\n{context}\n\nRequest: {question}\nIdeas:"),
    "summary": (
        "Summarise what the viewer comments below say, in a few sentences, staying close to the text.\n\n"
        "Comments:\n{context}\n\nSummary:"),
    "faqs": (
        "From the viewer comments below, write {n} frequently asked questions with answers. "
        "Reply with a JSON array only, one object per FAQ with the keys \"question\", \"answer\" and "
        "\"evidence\" (a list of comment excerpts that support the answer).\n\n"
        "Comments:\n{context}\n\nJSON:"),
    "improvements": (
        "Based on the viewer comments below, propose between five and seven concrete improvements for "
        "the issue. Reply with a JSON array only, one object per improvement with the keys "
        "\"improvement\", \"reason\" and \"action\".\n\n"
        "Comments:\n{context}\n\nIssue: {question}\nJSON:"),
}

_PLACEHOLDER = re.compile(r"\{(question|context|n)\}")


def render_prompt(template: str, question: Column | None = None, context: Column | None = None,
                  n: int | Column | None = None) -> Column:
    """The template with its placeholders replaced by column values, as a ``concat``.

    ``template`` is a name from ``TEMPLATES`` or template text.  Null values
    are filled with ''.
    """
    text = TEMPLATES.get(template, template)
    values = {"question": question, "context": context,
              "n": F.lit(str(n)) if isinstance(n, int) else n}
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(text):
        if m.start() > pos:
            parts.append(F.lit(text[pos:m.start()]))
        value = values[m.group(1)]
        parts.append(F.coalesce(value.cast("string"), F.lit("")) if value is not None else F.lit(""))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:]))
    return F.concat(*parts)

"""Retrieval-augmented generation over tables of questions and conversations.

Retrieved hits become prompt context, prompts are filled from templates, a
user-supplied model is called once per prompt inside ``mapInPandas`` (one
client per task, a per-row error column), and model output is parsed back
into rows.  Models are plain callables; nothing here talks to a service.
"""

"""Words of a text as native column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters separates words; all other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def joined_words(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased, one space between them; empty for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lower, SEPARATORS, " "))


def word_count(joined: Column) -> Column:
    """How many words ``joined_words`` gave."""
    spaces = F.length(joined) - F.length(F.replace(joined, F.lit(" "), F.lit("")))
    return F.when(joined == "", 0).otherwise(spaces + 1).cast("long")

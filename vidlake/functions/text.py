"""Text functions: Unicode-aware stripping, the two comment cleaners and term extraction.

Java regular expressions treat ``\\s``, ``\\w`` and ``\\d`` as ASCII, so the
Unicode classes are spelled out: whitespace is ``[\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]``
(the characters for which Python's ``str.isspace`` is true), a digit is
``\\p{Nd}``, a letter or number ``[\\p{L}\\p{N}]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as Python's str.isspace defines it.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
NOT_WS = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode whitespace (U+3000 included) at both ends."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True for non-null text that is empty after Unicode stripping."""
    c = _col(c)
    return c.isNotNull() & (F.length(strip_unicode(c)) == 0)


def no_text(c: Column | str) -> Column:
    """True for null text and for text that is empty after Unicode stripping; never null."""
    return F.length(F.coalesce(strip_unicode(c), F.lit(""))) == 0


# A time mark: once or twice 1-2 digits and a colon (ASCII or full width), then 2 digits.
_MARK = r"(?:\p{Nd}{1,2}[:：]){1,2}\p{Nd}{2}"
# A range: two marks joined by a dash or tilde, one optional whitespace each side.
_RANGE = rf"{_MARK}(?:{WS}?[-–—~〜]{WS}?{_MARK})?"


def clean_strict(c: Column | str) -> Column:
    """Reduce text to letters, digits and single spaces, for term counting.

    Steps, in order: delete each shortest ``<...>`` span within a line; a time
    mark in square brackets becomes a space; a mark or range standing alone
    between whitespace or text edges becomes a space (with the whitespace
    before it); ``http`` and the whitespace after it go; ``@`` mentions go;
    ASCII punctuation goes; then everything that is not a Unicode letter,
    number or whitespace; finally whitespace runs collapse and the ends are
    stripped.  Null gives ``""``.
    """
    s = F.coalesce(_col(c), F.lit(""))
    s = F.regexp_replace(s, r"<[^\n>]*?>", "")
    s = F.regexp_replace(s, rf"\[{_MARK}\]", " ")
    s = F.regexp_replace(s, rf"(?:^|{WS}){_RANGE}(?={WS}|$)", " ")
    s = F.regexp_replace(s, rf"http{WS}+", "")
    s = F.regexp_replace(s, r"@[A-Za-z0-9_]+", "")
    s = F.regexp_replace(s, r"\p{Punct}", "")
    s = F.regexp_replace(s, rf"[^\p{{L}}\p{{N}}\t-\r\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]", "")
    s = F.regexp_replace(s, rf"{WS}+", " ")
    return strip_unicode(s)


# Defaults of the light cleaner: the channel's artist credit and promotional phrases.
DEFAULT_ARTIST = "ミナトリウム"
DEFAULT_PHRASES = ("チャンネル登録", "高評価", "配信中", "公開中", "コメントしてね")


# A word character as Python's Unicode ``\w`` has it.  Java's ``(?U)\w`` also
# counts combining marks such as the emoji variation selector, which would hide
# a word boundary after an emoji, so boundaries are spelled as lookarounds.
_WORD = r"[\p{L}\p{N}_]"
_NOT_AFTER_WORD = rf"(?<!{_WORD})"


def _word_start(text: str) -> str:
    """The lookaround that ``\b`` stands for just before ``text``."""
    first = text[:1]
    is_word = first.isalnum() or first == "_"
    return _NOT_AFTER_WORD if is_word else rf"(?<={_WORD})"


def _literal(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def clean_light(c: Column | str, artist: str = DEFAULT_ARTIST,
                phrases: Sequence[str] = DEFAULT_PHRASES) -> Column:
    """Remove markup, links, tags, mentions, credits, promotion and time marks.

    Punctuation and emoji stay.  Steps, in order: full-width colon and space
    to ASCII; then each match becomes one space: shortest ``<...>`` spans,
    ``http`` with the non-space run after it, ``#`` tags, ``@`` mentions, 1 to
    40 characters in 『』, 【】, () or （） brackets (pairs need not match), the
    artist credit ``artist / title``, each promotional phrase, and time marks
    or ranges after a word boundary or whitespace.  Whitespace then collapses
    and the ends are stripped.  ``artist`` and ``phrases`` match literally.
    Null gives ``""``; HTML entities are kept.
    """
    s = F.coalesce(_col(c), F.lit(""))
    s = F.translate(s, "：　", ": ")
    s = F.regexp_replace(s, r"<[^\n>]*?>", " ")
    s = F.regexp_replace(s, rf"http{NOT_WS}+", " ")
    s = F.regexp_replace(s, rf"#{NOT_WS}+", " ")
    s = F.regexp_replace(s, r"@[A-Za-z0-9_]+", " ")
    s = F.regexp_replace(s, r"[『【(（][^】』)）]{1,40}[】』)）]", " ")
    if artist:
        s = F.regexp_replace(s, rf"{_word_start(artist)}{_literal(artist)}{WS}*/{WS}*[^ ]+", " ")
    if phrases:
        s = F.regexp_replace(s, "|".join(_literal(p) for p in phrases), " ")
    light_mark = r"(?:\p{Nd}{1,2}:){1,2}\p{Nd}{2}"
    s = F.regexp_replace(
        s, rf"(?:{_NOT_AFTER_WORD}|{WS}){light_mark}(?:{WS}*[-–—~〜]{WS}*{light_mark})?", " ")
    s = F.regexp_replace(s, rf"{WS}+", " ")
    return strip_unicode(s)


# Term classes: runs of Han, of Katakana (with the long-vowel mark), of Latin letters and ASCII digits.
TERM_PATTERN = r"\p{IsHan}+|[\p{IsKatakana}ー]+|[\p{IsLatin}0-9]+"


def extract_terms(c: Column | str) -> Column:
    """Terms of a text in order, with repeats, as an array of strings."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(f"({TERM_PATTERN})"), 1)

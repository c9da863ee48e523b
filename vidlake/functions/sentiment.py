"""Sentiment of short comments by a small word list, natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Praise and dislike as viewers write them, in lower case; a user's own lists may replace these.
POSITIVE = (
    "love", "good", "great", "nice", "amazing", "awesome", "beautiful", "perfect", "masterpiece", "underrated", "best",
    "chills", "goosebumps", "on repeat", "hits different", "thank you", "congratulations",
    "好き", "最高", "良い", "いい", "素敵", "素晴らし", "感動", "神曲", "泣ける", "救われ", "刺さる", "たまらな", "綺麗", "かっこい",
    "かわい", "楽し", "嬉し", "ありがと", "おめでと", "👏", "👍", "😊", "😍", "🥰", "🎉", "✨", "❤", "🔥")
NEGATIVE = (
    "bad", "boring", "hate", "worst", "terrible", "awful", "annoying", "disappointing", "disappointed", "overrated", "ugly",
    "嫌い", "最悪", "悪い", "ひどい", "つまらな", "残念", "がっかり", "下手", "うるさ", "飽き", "👎", "😡", "😠", "🤮")
# Words that turn the next English word over, and endings that do so to a Japanese one.
NEGATORS = ("not", "never", "no", "don't", "doesn't", "isn't", "wasn't", "didn't")
NEGATED_ENDINGS = ("じゃない", "ではない", "くない", "ではありません")


def _pattern(words: Sequence[str]) -> str:
    latin = [w for w in words if w.isascii()]
    other = [w for w in words if not w.isascii()]
    parts = [rf"(?<![a-z])(?:{'|'.join(latin)})(?![a-z])"] if latin else []
    return "|".join(parts + other)


def sentiment_score(text: Column | str, positive: Sequence[str] = POSITIVE, negative: Sequence[str] = NEGATIVE) -> Column:
    """(praise − dislike) / (praise + dislike), from -1 to 1, by occurrences of listed words.

    English words count as whole words, others wherever they stand.  After a word
    such as "not" (with one word between at most) or before an ending such as
    "じゃない", a listed word counts for the other side.  0 for null text and for
    text without listed words.  The lists hold plain text.
    """
    s = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    s = F.regexp_replace(F.regexp_replace(s, r"<[^\n>]*?>", " "), "’|&#39;", "'")
    before = rf"(?<![a-z])(?:{'|'.join(NEGATORS)})\s+(?:[a-z]+\s+)?"
    after = rf"(?:{'|'.join(NEGATED_ENDINGS)})"

    def count(words: Sequence[str]) -> tuple[Column, Column]:
        found = _pattern(words)
        turned = F.regexp_count(s, F.lit(rf"{before}(?:{found})|(?:{found}){after}"))
        return F.regexp_count(s, F.lit(found)) - turned, turned

    (praise, not_praise), (dislike, not_dislike) = count(positive), count(negative)
    up, down = praise + not_dislike, dislike + not_praise
    return F.coalesce(F.try_divide((up - down).cast("double"), (up + down).cast("double")), F.lit(0.0))

"""Column expressions for sentence splitting, lexicon scoring and sentiment labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lantern.functions.text import lower_ascii

# A sentence break: a run of whitespace (space, tab, LF, VT, FF, CR) right after '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?])\s+"
# A piece holding anything but whitespace is a sentence.
NON_BLANK = r"\S"
# A scoring token: a maximal run of ASCII letters, after lower-casing A-Z.
SCORE_TOKEN = "[a-z]+"

# The six sentiment labels, from the floor of the score.
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
VERY_NEGATIVE = "VERY_NEGATIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
POSITIVE = "POSITIVE"
VERY_POSITIVE = "VERY_POSITIVE"
LABELS = (NOT_UNDERSTOOD, VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE)

# Sentence classes run from 0 (very negative) to 4 (very positive); 2 is neutral.
NEUTRAL_CLASS = 2
MIN_CLASS = 0
MAX_CLASS = 4


def sentences(text: Column | str) -> Column:
    """Array of a text's sentences, in order, untrimmed; blank pieces dropped; null for null text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, SENTENCE_BREAK, -1), lambda s: s.rlike(NON_BLANK))


def score_tokens(sentence: Column) -> Column:
    """Tokens that the lexicon is matched against: ASCII-letter runs of the lower-cased sentence."""
    return F.regexp_extract_all(lower_ascii(sentence), F.lit(SCORE_TOKEN), 0)


def clamp_class(total: Column) -> Column:
    """Neutral class plus a lexicon total, clamped to the class range."""
    return F.greatest(F.lit(MIN_CLASS), F.least(F.lit(MAX_CLASS), F.lit(NEUTRAL_CLASS) + total)).cast("int")


def lexicon_class_sql(tokens: str, words_by_score: Mapping[int, Sequence[str]]) -> str:
    """SQL for the class of one sentence, from the name of its array of tokens.

    ``words_by_score`` lists the words, of a to z alone, that have each score. Spark turns the
    lists into hash sets, so a lookup takes as long with any number of words.
    """
    cases = "".join(f" WHEN word IN ({', '.join(f"'{x}'" for x in words)}) THEN {score}L" for score, words in words_by_score.items())
    score = f"CASE{cases} ELSE 0L END" if cases else "0L"
    total = f"aggregate({tokens}, 0L, (total, word) -> total + {score})"
    return f"cast(greatest({MIN_CLASS}, least({MAX_CLASS}, {NEUTRAL_CLASS} + {total})) as int)"


def weighted_score(weighted_sum: Column, length_sum: Column, n: Column) -> Column:
    """sum(class * len) / sum(len); -1 with no sentences; NaN when all lengths are 0."""
    return (
        F.when(n.isNull() | (n == 0), F.lit(-1.0))
        .when(length_sum == 0, F.lit(float("nan")))
        .otherwise(weighted_sum.cast("double") / length_sum.cast("double"))
    )


def sentiment_label(score: Column | str) -> Column:
    """One of six labels from the floor of a score.

    score <= 0, exactly 5, above 5, null or NaN give NOT_UNDERSTOOD; (0, 1) VERY_NEGATIVE;
    [1, 2) NEGATIVE; [2, 3) NEUTRAL; [3, 4) POSITIVE; [4, 5) VERY_POSITIVE.
    """
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(NOT_UNDERSTOOD))
        .when(s <= 0, F.lit(NOT_UNDERSTOOD))
        .when(s < 1, F.lit(VERY_NEGATIVE))
        .when(s < 2, F.lit(NEGATIVE))
        .when(s < 3, F.lit(NEUTRAL))
        .when(s < 4, F.lit(POSITIVE))
        .when(s < 5, F.lit(VERY_POSITIVE))
        .otherwise(F.lit(NOT_UNDERSTOOD))
    )

"""Column expressions for social posts: times, hashtags and keyword tracking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds written as a decimal integer, optionally signed.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
# Largest magnitude of epoch milliseconds that still fits a microsecond timestamp.
MAX_EPOCH_MILLIS = ((1 << 63) - 1) // 1000
# A keyword-tracking token: a maximal run of letters of any script, decimal digits and underscore.
TRACK_TOKEN = r"[\p{L}\p{Nd}_]+"


def epoch_millis_ts(text: Column | str) -> Column:
    """Timestamp from epoch milliseconds held as text; null unless a decimal integer."""
    c = F.col(text) if isinstance(text, str) else text
    ms = c.try_cast("bigint")
    ok = c.rlike(DECIMAL_INTEGER) & ms.isNotNull() & ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(ok, F.timestamp_millis(ms))


def hashtag_texts(entities: Column | str) -> Column:
    """The hashtag texts of a post's entities, in order, repeats kept; null for null entities."""
    c = F.col(entities) if isinstance(entities, str) else entities
    return F.transform(c.getField("hashtags"), lambda h: h.getField("text"))


def phrase_terms(phrases: Sequence[str]) -> list[list[str]]:
    """Lower-cased, space-separated terms of each phrase; phrases without terms are dropped."""
    out = []
    for p in phrases:
        terms = [t.lower() for t in p.split(" ") if t != ""]
        if terms:
            out.append(terms)
    return out


def track_tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text for keyword tracking."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(TRACK_TOKEN), 0), lambda t: F.lower(t))


def matches_keywords(text: Column | str, phrases: Sequence[str]) -> Column:
    """True if, for some phrase, every term equals a token of the text.

    An empty phrase list matches every row, null text included; otherwise null text
    never matches.
    """
    terms = phrase_terms(phrases)
    if not terms:
        return F.lit(True)
    tokens = track_tokens(text)
    # plain conditions outside any lambda, so the text is tokenized once for all terms
    hit = reduce(or_, (reduce(and_, (F.array_contains(tokens, t) for t in ts)) for ts in terms))
    return F.coalesce(hit, F.lit(False))

"""Column expressions for movie catalog lines and rating display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_fields(line: Column | str) -> Column:
    """Split a catalog line at every comma, quoted or not, keeping empty fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def strict_bigint(text: Column, what: str, check: Column | None = None) -> Column:
    """Cast text to bigint, failing the query on a value that is not an integer.

    The failure is explicit (``raise_error``) so it does not depend on the session's
    ANSI setting. With ``check``, only rows where ``check`` holds can fail; other rows
    get null. Tying the check to a column of a joined side (such as a file's header)
    keeps the optimizer from evaluating the cast on rows that a join removes.
    """
    parsed = text.try_cast("bigint")
    bad = parsed.isNull() if check is None else parsed.isNull() & check
    message = F.concat(F.lit(f"{what} is not an integer: "), F.coalesce(text, F.lit("NULL")))
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def middle_title(fields: Column) -> Column:
    """The fields between the first and the last, rejoined with commas, quotes removed.

    A line of one or two fields has the empty title.
    """
    middle = F.slice(fields, 2, F.greatest(F.size(fields) - 2, F.lit(0)))
    return F.regexp_replace(F.array_join(middle, ","), '"', "")


def format_rating(mean: Column | str) -> Column:
    """A mean rating with one decimal, rounding the exact double half to even.

    ``format_number`` rounds the binary value (4.25 -> 4.2, 4.35 -> 4.3, 4.45 -> 4.5),
    which ``round`` and ``bround`` do not.
    """
    c = F.col(mean) if isinstance(mean, str) else mean
    return F.format_number(c, 1)

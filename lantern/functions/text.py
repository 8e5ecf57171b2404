"""Column expressions for cleaning and tokenizing text lines.

Two tokenizers live here and they deliberately disagree:

* the *letter* tokenizer treats every character outside A-Z/a-z as a separator, so
  ``don't`` gives ``don`` and ``t``;
* the *alphanumeric* tokenizer first deletes everything except ASCII letters, digits
  and the space, so neighbours fuse (``don't`` gives ``dont``), then splits at runs
  of spaces, which can leave empty tokens at either end.

All of them are built-in Spark expressions (Java regex, evaluated in the JVM), so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of the letter tokenizer: a maximal run of ASCII letters.
LETTER_WORD = "[A-Za-z]+"
# One character (code point) that is not an ASCII letter.
NOT_LETTER = "[^A-Za-z]"
# One character that the alphanumeric cleaner deletes.
NOT_ALNUM_OR_SPACE = "[^0-9A-Za-z ]"
# A run of spaces, the separator of the alphanumeric tokenizer.
SPACE_RUN = " +"
# A line break: CRLF counts as one break, as do a lone CR or LF.
LINE_BREAK = "\r\n|\r|\n"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_non_letters(line: Column | str) -> Column:
    """Replace every code point other than A-Z and a-z by exactly one space."""
    return F.regexp_replace(_col(line), NOT_LETTER, " ")


def letter_words(line: Column | str) -> Column:
    """Array of the maximal ASCII-letter runs of a line, in order, case kept."""
    return F.regexp_extract_all(_col(line), F.lit(LETTER_WORD), 0)


def strip_non_alnum(line: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and U+0020."""
    return F.regexp_replace(_col(line), NOT_ALNUM_OR_SPACE, "")


def alnum_tokens(cleaned: Column | str) -> Column:
    """Split a cleaned line at runs of spaces, keeping empty tokens at the ends.

    An empty cleaned line gives one empty token.
    """
    return F.split(_col(cleaned), SPACE_RUN, -1)


def split_line_breaks(value: Column | str) -> Column:
    """Split a stored value at every line break; a trailing break leaves an empty piece."""
    return F.split(_col(value), LINE_BREAK, -1)


def lower_ascii(s: Column | str) -> Column:
    """Lower-case A-Z only; other characters, non-ASCII letters included, are unchanged."""
    return F.translate(_col(s), UPPER_ASCII, LOWER_ASCII)

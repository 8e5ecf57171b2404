"""Word frequency: tokenizing, counting, ranking and bucketing words of a corpus.

Every count is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
very frequent word (one that holds a third of all tokens, say) costs one row per map
task in the exchange, not one row per occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions import text as tx
from lantern.session import stored

# Words "longer than six" characters are kept by the long-word variants.
LONG_WORD_MIN_LENGTH = 7
# Default K of the top-words report.
DEFAULT_TOP_K = 10
# Number of tokens or distinct counts kept by the top-100 reports.
TOP_100 = 100


def line_pieces(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per piece of each stored value split at line breaks: line_id, piece, line."""
    return lines.select("line_id", F.posexplode(tx.split_line_breaks(line_col)).alias("piece", line_col))


def blanked_lines(lines: DataFrame) -> DataFrame:
    """line_id and the line with every non-letter replaced by one space."""
    return lines.select("line_id", tx.blank_non_letters("line").alias("blanked"))


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """line_id and the line with everything but ASCII letters, digits and spaces deleted."""
    return lines.select("line_id", tx.strip_non_alnum("line").alias("cleaned"))


def letter_token_rows(lines: DataFrame) -> DataFrame:
    """One row per ASCII-letter word occurrence: line_id, pos, word."""
    return lines.select("line_id", F.posexplode(tx.letter_words("line")).alias("pos", "word"))


def letter_word_occurrences(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per ASCII-letter word occurrence, with only the word column."""
    return lines.select(F.explode(tx.letter_words(line_col)).alias("word"))


def alnum_token_rows(lines: DataFrame) -> DataFrame:
    """One row per alphanumeric token of each line piece: line_id, piece, pos, token."""
    pieces = line_pieces(lines)
    return pieces.select(
        "line_id", "piece", F.posexplode(tx.alnum_tokens(tx.strip_non_alnum("line"))).alias("pos", "token")
    )


def alnum_token_occurrences(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per alphanumeric token occurrence, empty tokens included, as column word."""
    pieces = lines.select(F.explode(tx.split_line_breaks(line_col)).alias("piece"))
    return pieces.select(F.explode(tx.alnum_tokens(tx.strip_non_alnum("piece"))).alias("word"))


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct word: word, count (bigint)."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def long_only(words: DataFrame, min_length: int = LONG_WORD_MIN_LENGTH, word_col: str = "word") -> DataFrame:
    """Keep words of at least ``min_length`` characters."""
    return words.where(F.length(word_col) >= min_length)


def letter_word_counts(lines: DataFrame, long_words: bool = False) -> DataFrame:
    """Counts of ASCII-letter words over all lines; optionally words of 7+ letters only.

    The length filter runs before the aggregation, so short words never reach the shuffle.
    """
    words = letter_word_occurrences(lines)
    if long_words:
        words = long_only(words)
    return count_words(words)


def alnum_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of alphanumeric tokens over all line pieces, the empty token included."""
    return count_words(alnum_token_occurrences(lines))


def _word_order(count_col: str, word_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(word_col).desc()]


def top_k(counts: DataFrame, k: int = DEFAULT_TOP_K, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """The k most frequent words: rank, word, count.

    Ordered by count descending, then word descending by code point, so of tied words
    the greater ranks first. Planned as a bounded top-k (``TakeOrderedAndProject``):
    each task keeps only k rows, and only k rows are ranked.
    """
    order = _word_order(count_col, word_col)
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(word_col).alias("word"),
        F.col(count_col).alias("count"),
    )


def top_k_per_group(counts: DataFrame, group: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k most frequent words of each group: group, rank, word, count.

    Ties go to the greater word, as in ``top_k``. The ranking window is partitioned by
    the group and limited to k rows, which Spark applies per partition before the
    shuffle, so a group holding a third of all words sends at most k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*_word_order("count", "word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "count")


def distinctive_words(lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k words that set each file apart from the others: file_name, rank, word, count, score.

    The score is the word's count in the file times ln(files / files with the word), so a
    word found in every file scores 0. It is rounded to six decimals; ties go to the
    greater word. Only k rows per file and task are shuffled for the ranking.
    """
    counts = lines.select("file_name", F.explode(tx.letter_words("line")).alias("word")).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    counts = stored(counts, "file-words")
    files = counts.agg(F.count_distinct("file_name")).scalar()
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    score = F.round(F.col("count") * F.log(files / F.col("_files")), 6)
    w = Window.partitionBy("file_name").orderBy(*_word_order("score", "word"))
    ranked = counts.join(holding, "word").withColumn("score", score).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "word", "count", "score")


def frequency_buckets(counts: DataFrame) -> DataFrame:
    """One row per distinct count with all words that have it, sorted ascending.

    The bucket of count 1 typically holds about half the vocabulary and so is one
    large array; the partial aggregation builds it from per-task pieces.
    """
    return counts.groupBy("count").agg(F.array_sort(F.collect_list("word")).alias("words"))


def top_frequency_buckets(counts: DataFrame, n: int = TOP_100) -> DataFrame:
    """The n greatest distinct counts, rank 1 for the greatest, each with all its words.

    The cut is by counts, so tied words are never split. The distinct counts are found
    first (a tiny aggregate); only words whose count made the cut are collected, so the
    huge low-count buckets are never built. The joined side holds at most n rows.
    """
    top_counts = counts.select("count").distinct().orderBy(F.col("count").desc()).limit(n)
    ranked = top_counts.select(
        "count", F.row_number().over(Window.orderBy(F.col("count").desc())).cast("int").alias("rank")
    )
    members = counts.join(F.broadcast(ranked), "count")
    return members.groupBy("rank", "count").agg(F.array_sort(F.collect_list("word")).alias("words"))


# A readable partial count: optional blanks, an optional sign, ASCII digits, optional blanks.
VALID_COUNT = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
# Leading or trailing spaces and tabs around a count.
COUNT_PADDING = r"^[ \t]+|[ \t]+$"


def parse_count(count: Column) -> Column:
    """A partial count as bigint, or null when it is unreadable or outside 64 bits."""
    trimmed = F.regexp_replace(count, COUNT_PADDING, "")
    return F.when(count.rlike(VALID_COUNT), trimmed.try_cast("bigint"))


def merge_partial_counts(partials: DataFrame) -> DataFrame:
    """One total per word; a word with any unreadable or null count is dropped entirely.

    Read as text, so a bad value never fails the job. The result is independent of how
    the partial counts were sharded.
    """
    parsed = partials.select("word", parse_count(F.col("count")).alias("value"))
    merged = parsed.groupBy("word").agg(
        F.bool_and(F.col("value").isNotNull()).alias("readable"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
    )
    # summed beyond 64 bits, so the order of the counts cannot matter
    return merged.where("readable").select("word", F.col("total").try_cast("bigint").alias("total"))


def bucket_lines(buckets: DataFrame) -> DataFrame:
    """Text form of buckets: count, a tab, then ['w1', 'w2'] with the words in order."""
    quoted = F.transform("words", lambda w: F.concat(F.lit("'"), w, F.lit("'")))
    return buckets.select(
        F.concat(F.col("count").cast("string"), F.lit("\t["), F.array_join(quoted, ", "), F.lit("]")).alias("line")
    )


def count_lines(counts: DataFrame) -> DataFrame:
    """Text form of counts: the word, a tab, the count in decimal."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line"))


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """Text form of a word ranking: rank and 'Word: w, count: n'."""
    return ranking.select(
        "rank", F.concat(F.lit("Word: "), F.col("word"), F.lit(", count: "), F.col("count").cast("string")).alias("line")
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct ASCII-letter words."""
    return letter_word_occurrences(lines).agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


#: The sketch is off by at most 3.5 parts of all occurrences in the 4/3 of the words it tracks.
#: So many words, divided by the least share, keep every reported count within 5%.
TRACKED_WORDS = 98
#: Sketches of the tasks are merged in so many groups before they meet in one task.
MERGE_GROUPS = 256


def heavy_hitters(words: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Words that make up ``min_share`` of all occurrences, with estimated counts: word, est_count.

    Takes one row per occurrence (column ``word``). Every task keeps a frequent-items sketch of a
    fixed size, and only sketches are shuffled, however large the vocabulary is. No word
    of ``min_share`` is missed, none of less than half of it is reported, and estimates are
    within 5%.
    """
    tracked, least = math.ceil(TRACKED_WORDS / min_share), 0.75 * min_share
    sketch = F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(tracked))
    parts = words.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy("_group").agg(sketch.alias("sketch"), F.count(F.lit(1)).alias("n"))
    # grouped by a constant, so that no input gives no row
    whole = parts.groupBy(F.lit("all")).agg(F.call_function("approx_top_k_combine", F.col("sketch")).alias("sketch"), F.sum("n").alias("n"))
    found = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(1 / least)))
    items = whole.select("n", F.explode(found).alias("_found"))
    return items.where(F.col("_found.count") >= least * F.col("n")).select(F.col("_found.item").alias("word"), F.col("_found.count").cast("double").alias("est_count"))

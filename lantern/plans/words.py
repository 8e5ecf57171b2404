"""Word frequency queries and jobs over a tables folder.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame; the jobs also write
their files under ``out_dir`` (a fresh folder under the checkpoint root by default).
The ``*_SQL`` constants state the same results in DuckDB SQL, over views named after
the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.functions import text as tx
from lantern.operators import words as wo
from lantern.session import new_work_dir
from lantern.sources import files
from lantern.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def corpus_line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of each stored line split at line breaks: line_id, piece, line."""
    return wo.line_pieces(_lines(spark, tables_dir)).select("line_id", F.col("piece").cast("int"), "line")


def blank_non_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with every non-letter replaced by one space: line_id, blanked."""
    return wo.blanked_lines(_lines(spark, tables_dir))


def letter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ASCII-letter word occurrence: line_id, pos, word."""
    return wo.letter_token_rows(_lines(spark, tables_dir)).select("line_id", F.col("pos").cast("int"), "word")


def strip_non_alnum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with everything but ASCII letters, digits and spaces deleted: line_id, cleaned."""
    return wo.cleaned_lines(_lines(spark, tables_dir))


def alnum_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alphanumeric token of each line piece: line_id, piece, pos, token."""
    rows = wo.alnum_token_rows(_lines(spark, tables_dir))
    return rows.select("line_id", F.col("piece").cast("int"), F.col("pos").cast("int"), "token")


def letter_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every ASCII-letter word: word, count."""
    return wo.letter_word_counts(_lines(spark, tables_dir))


def long_letter_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every ASCII-letter word of 7 or more letters: word, count."""
    return wo.letter_word_counts(_lines(spark, tables_dir), long_words=True)


def alnum_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every alphanumeric token, the empty token included: word, count."""
    return wo.alnum_word_counts(_lines(spark, tables_dir))


def merge_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved partial counts merged per word, dropping words with any unreadable count."""
    return wo.merge_partial_counts(read_table(spark, tables_dir, "partial_counts"))


def frequency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct count with the sorted words having it: count, words."""
    return wo.frequency_buckets(wo.letter_word_counts(_lines(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str, k: int = wo.DEFAULT_TOP_K) -> DataFrame:
    """The k most frequent ASCII-letter words: rank, word, count."""
    return wo.top_k(wo.letter_word_counts(_lines(spark, tables_dir)), k)


def top_alnum_words(spark: SparkSession, tables_dir: str, n: int = wo.TOP_100) -> DataFrame:
    """The n most frequent non-empty alphanumeric tokens: rank, word, count."""
    counts = wo.alnum_word_counts(_lines(spark, tables_dir)).where(F.col("word") != "")
    return wo.top_k(counts, n)


def top_long_alnum_words(spark: SparkSession, tables_dir: str, n: int = wo.TOP_100) -> DataFrame:
    """The n most frequent alphanumeric tokens of 7 or more characters: rank, word, count."""
    return wo.top_k(wo.long_only(wo.alnum_word_counts(_lines(spark, tables_dir))), n)


def top_frequency_buckets(spark: SparkSession, tables_dir: str, n: int = wo.TOP_100) -> DataFrame:
    """The n greatest distinct word counts, each with all its words: rank, count, words."""
    counts = wo.letter_word_counts(_lines(spark, tables_dir))
    return wo.top_frequency_buckets(counts, n).select("rank", "count", "words")


def top_long_frequency_buckets(spark: SparkSession, tables_dir: str, n: int = wo.TOP_100) -> DataFrame:
    """As top_frequency_buckets, over words of 7 or more letters only."""
    counts = wo.letter_word_counts(_lines(spark, tables_dir), long_words=True)
    return wo.top_frequency_buckets(counts, n).select("rank", "count", "words")


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = wo.DEFAULT_TOP_K) -> DataFrame:
    """The k most frequent ASCII-letter words of each corpus file: file_name, rank, word, count."""
    lines = _lines(spark, tables_dir)
    words = lines.select("file_name", F.explode(tx.letter_words("line")).alias("word"))
    counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    return wo.top_k_per_group(counts, "file_name", k)


def distinctive_words_per_file(spark: SparkSession, tables_dir: str, k: int = wo.DEFAULT_TOP_K) -> DataFrame:
    """The k words that tell what each corpus file is about: file_name, rank, word, count, score."""
    return wo.distinctive_words(_lines(spark, tables_dir), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct ASCII-letter words: distinct_words."""
    return wo.approx_distinct_words(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Words making up at least 0.1% of all occurrences, with estimated counts: word, est_count."""
    return wo.heavy_hitters(wo.letter_word_occurrences(_lines(spark, tables_dir)), min_share)


def write_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the vocabulary as word<TAB>count text files; return the lines read back."""
    out = out_dir or new_work_dir(spark, "word-counts")
    files.write_lines(wo.count_lines(wo.letter_word_counts(_lines(spark, tables_dir))), out, mode)
    return files.read_lines(spark, out)


def write_frequency_buckets(spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write every count bucket as "count<TAB>['w1', 'w2']"; return the lines read back."""
    out = out_dir or new_work_dir(spark, "frequency-buckets")
    buckets = wo.frequency_buckets(wo.letter_word_counts(_lines(spark, tables_dir)))
    files.write_lines(wo.bucket_lines(buckets), out, mode)
    return files.read_lines(spark, out)


# Parses a ranking line back into word and count.
RANKING_LINE = r"^Word: (.*), count: ([0-9]+)$"


def write_top_words_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = wo.DEFAULT_TOP_K, mode: str = "errorifexists") -> DataFrame:
    """Write the top-k ranking as one text file in rank order; return rank and line read back."""
    out = out_dir or new_work_dir(spark, "top-words-ranking")
    ranking = wo.top_k(wo.letter_word_counts(_lines(spark, tables_dir)), k)
    files.write_ordered_lines(wo.ranking_lines(ranking), "rank", out, mode)
    return _ranked_file_lines(spark, out).select("rank", "line")


def _ranked_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a small ranking file with their rank, taken from their order in the file."""
    lines = files.read_lines(spark, path).withColumn("_pos", F.monotonically_increasing_id())
    word = F.regexp_extract("line", RANKING_LINE, 1)
    count = F.regexp_extract("line", RANKING_LINE, 2).cast("bigint")
    return lines.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("rank"), "line", word.alias("word"), count.alias("count")
    )


def letter_top_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = wo.DEFAULT_TOP_K) -> DataFrame:
    """Whole word job: read all corpus lines, count letter words, write the top-k ranking file.

    Returns the ranking parsed back from the written file: rank, word, count.
    """
    out = out_dir or new_work_dir(spark, "letter-top-words")
    ranking = wo.top_k(wo.letter_word_counts(_lines(spark, tables_dir)), k)
    files.write_ordered_lines(wo.ranking_lines(ranking), "rank", f"{out}/ranking")
    return _ranked_file_lines(spark, f"{out}/ranking").select("rank", "word", "count")


# A bucket line: the count, a tab, then the bracketed word list.
BUCKET_LINE = r"^([0-9]+)\t\[(.*)\]$"
# A quoted word of a bucket line.
BUCKET_WORD = r"'([A-Za-z]+)'"


def word_frequency_buckets_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, long_only: bool = False, n: int = wo.TOP_100) -> DataFrame:
    """Whole two-phase count job, as files between phases.

    Phase one counts letter words (optionally 7+ letters only) and writes the
    vocabulary as word<TAB>count. Phase two reads that vocabulary back, groups words by
    count and writes every bucket line. The n bucket lines with the greatest counts are
    the final result file, in rank order. Returns rank, count, words parsed from it.
    """
    out = out_dir or new_work_dir(spark, "word-frequency-buckets")
    counts = wo.letter_word_counts(_lines(spark, tables_dir), long_words=long_only)
    files.write_lines(wo.count_lines(counts), f"{out}/counts")

    saved = files.read_counts_tsv(spark, f"{out}/counts")
    vocabulary = saved.select("word", F.col("count").cast("bigint").alias("count"))
    files.write_lines(wo.bucket_lines(wo.frequency_buckets(vocabulary)), f"{out}/buckets")

    bucket_text = files.read_lines(spark, f"{out}/buckets")
    bucket_count = F.regexp_extract("line", BUCKET_LINE, 1).cast("bigint")
    top = bucket_text.select(bucket_count.alias("count"), "line").orderBy(F.col("count").desc()).limit(n)
    ranked = top.select(F.row_number().over(_count_window()).cast("int").alias("rank"), "line")
    files.write_ordered_lines(ranked, "rank", f"{out}/top")

    final = files.read_lines(spark, f"{out}/top")
    count = F.regexp_extract("line", BUCKET_LINE, 1).cast("bigint")
    words = F.regexp_extract_all(F.regexp_extract("line", BUCKET_LINE, 2), F.lit(BUCKET_WORD), 1)
    parsed = final.select(count.alias("count"), words.alias("words"))
    return parsed.select(F.row_number().over(_count_window()).cast("int").alias("rank"), "count", "words")


def _count_window() -> Window:
    return Window.orderBy(F.col("count").desc())


def alnum_word_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str = "lantern_words", n: int = wo.TOP_100) -> DataFrame:
    """Whole SQL word job.

    Registers the corpus lines as a view, stores a table of cleaned line pieces and the
    complete alphanumeric count table (empty token included) as Parquet tables, then
    reports the top n non-empty tokens ('all') and top n tokens of 7+ characters
    ('long'): list, rank, word, count.
    """
    out = out_dir or new_work_dir(spark, "alnum-word-tables")
    _lines(spark, tables_dir).createOrReplaceTempView("corpus_lines_view")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/db'")
    for table in ("cleaned_lines", "word_counts"):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    spark.sql(
        f"""
        CREATE TABLE {database}.cleaned_lines USING parquet LOCATION '{out}/cleaned_lines' AS
        SELECT line_id, piece, regexp_replace(text, '[^0-9A-Za-z ]', '') AS cleaned
        FROM corpus_lines_view
        LATERAL VIEW posexplode(split(line, '\\r\\n|\\r|\\n', -1)) pieces AS piece, text
        """
    )
    spark.sql(
        f"""
        CREATE TABLE {database}.word_counts USING parquet LOCATION '{out}/word_counts' AS
        SELECT word, count(1) AS count
        FROM {database}.cleaned_lines LATERAL VIEW explode(split(cleaned, ' +', -1)) tokens AS word
        GROUP BY word
        """
    )
    return spark.sql(
        f"""
        SELECT 'all' AS list, CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INT) AS rank, word, count
        FROM (SELECT word, count FROM {database}.word_counts WHERE word != ''
              ORDER BY count DESC, word DESC LIMIT {n})
        UNION ALL
        SELECT 'long' AS list, CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INT) AS rank, word, count
        FROM (SELECT word, count FROM {database}.word_counts WHERE length(word) > 6
              ORDER BY count DESC, word DESC LIMIT {n})
        """
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.
# ---------------------------------------------------------------------------

LETTER_WORDS_CTE = """
letter_words AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM corpus_lines),
letter_counts AS (SELECT word, count(*)::BIGINT AS count FROM letter_words GROUP BY word)
"""

ALNUM_COUNTS_CTE = """
pieces AS (SELECT unnest(string_split_regex(line, '\\r\\n|\\r|\\n')) AS piece FROM corpus_lines),
alnum_words AS (
  SELECT unnest(string_split_regex(regexp_replace(piece, '[^0-9A-Za-z ]', '', 'g'), ' +')) AS word FROM pieces),
alnum_counts AS (SELECT word, count(*)::BIGINT AS count FROM alnum_words GROUP BY word)
"""

LETTER_WORD_COUNTS_SQL = f"WITH {LETTER_WORDS_CTE} SELECT word, count FROM letter_counts"

LONG_LETTER_WORD_COUNTS_SQL = f"WITH {LETTER_WORDS_CTE} SELECT word, count FROM letter_counts WHERE length(word) >= 7"

ALNUM_WORD_COUNTS_SQL = f"WITH {ALNUM_COUNTS_CTE} SELECT word, count FROM alnum_counts"

TOP_WORDS_SQL = f"""WITH {LETTER_WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM letter_counts ORDER BY count DESC, word DESC LIMIT 10"""

TOP_ALNUM_WORDS_SQL = f"""WITH {ALNUM_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM alnum_counts WHERE word <> '' ORDER BY count DESC, word DESC LIMIT 100"""

TOP_LONG_ALNUM_WORDS_SQL = f"""WITH {ALNUM_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM alnum_counts WHERE length(word) > 6 ORDER BY count DESC, word DESC LIMIT 100"""

ALNUM_WORD_TABLES_SQL = f"""WITH {ALNUM_COUNTS_CTE},
a AS (SELECT 'all' AS list, CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
      FROM alnum_counts WHERE word <> ''),
l AS (SELECT 'long' AS list, CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
      FROM alnum_counts WHERE length(word) > 6)
SELECT * FROM a WHERE rank <= 100 UNION ALL SELECT * FROM l WHERE rank <= 100"""

FREQUENCY_BUCKETS_SQL = f"""WITH {LETTER_WORDS_CTE}
SELECT count, list_sort(list(word)) AS words FROM letter_counts GROUP BY count"""

TOP_FREQUENCY_BUCKETS_SQL = f"""WITH {LETTER_WORDS_CTE},
b AS (SELECT count, list_sort(list(word)) AS words FROM letter_counts GROUP BY count)
SELECT CAST(row_number() OVER (ORDER BY count DESC) AS INTEGER) AS rank, count, words
FROM b ORDER BY count DESC LIMIT 100"""

TOP_LONG_FREQUENCY_BUCKETS_SQL = f"""WITH {LETTER_WORDS_CTE},
b AS (SELECT count, list_sort(list(word)) AS words FROM letter_counts WHERE length(word) >= 7 GROUP BY count)
SELECT CAST(row_number() OVER (ORDER BY count DESC) AS INTEGER) AS rank, count, words
FROM b ORDER BY count DESC LIMIT 100"""

LETTER_TOKENS_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
FROM (SELECT line_id, regexp_extract_all(line, '[A-Za-z]+') AS words FROM corpus_lines),
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)"""

BLANK_NON_LETTERS_SQL = "SELECT line_id, regexp_replace(line, '[^A-Za-z]', ' ', 'g') AS blanked FROM corpus_lines"

STRIP_NON_ALNUM_SQL = "SELECT line_id, regexp_replace(line, '[^0-9A-Za-z ]', '', 'g') AS cleaned FROM corpus_lines"

CORPUS_LINE_SPLIT_SQL = """
SELECT line_id, CAST(i - 1 AS INTEGER) AS piece, parts[i] AS line
FROM (SELECT line_id, string_split_regex(line, '\\r\\n|\\r|\\n') AS parts FROM corpus_lines),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)"""

ALNUM_TOKENS_SQL = """
WITH p AS (
  SELECT line_id, CAST(i - 1 AS INTEGER) AS piece,
         string_split_regex(regexp_replace(parts[i], '[^0-9A-Za-z ]', '', 'g'), ' +') AS toks
  FROM (SELECT line_id, string_split_regex(line, '\\r\\n|\\r|\\n') AS parts FROM corpus_lines),
       LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i))
SELECT line_id, piece, CAST(j - 1 AS INTEGER) AS pos, toks[j] AS token
FROM p, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS j)"""

MERGE_PARTIAL_COUNTS_SQL = """
WITH p AS (
  SELECT word,
         CASE WHEN regexp_full_match(count, '[ \\t]*[+-]?[0-9]+[ \\t]*')
              THEN TRY_CAST(trim(count, ' \t') AS BIGINT) END AS value
  FROM partial_counts)
SELECT word, CAST(sum(value) AS BIGINT) AS total FROM p GROUP BY word HAVING bool_and(value IS NOT NULL)"""

WRITE_WORD_COUNTS_SQL = f"WITH {LETTER_WORDS_CTE} SELECT word || chr(9) || CAST(count AS VARCHAR) AS line FROM letter_counts"

WRITE_FREQUENCY_BUCKETS_SQL = f"""WITH {LETTER_WORDS_CTE},
b AS (SELECT count, list_sort(list(word)) AS words FROM letter_counts GROUP BY count)
SELECT CAST(count AS VARCHAR) || chr(9) || '[' || array_to_string(list_transform(words, lambda w: '''' || w || ''''), ', ') || ']' AS line
FROM b"""

WRITE_TOP_WORDS_RANKING_SQL = f"""WITH {LETTER_WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank,
       'Word: ' || word || ', count: ' || CAST(count AS VARCHAR) AS line
FROM letter_counts ORDER BY count DESC, word DESC LIMIT 10"""

TOP_WORDS_PER_FILE_SQL = """
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM corpus_lines),
c AS (SELECT file_name, word, count(*)::BIGINT AS count FROM w GROUP BY ALL),
r AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word DESC) AS INTEGER) AS rank,
             word, count FROM c)
SELECT file_name, rank, word, count FROM r WHERE rank <= 10"""

DISTINCTIVE_WORDS_PER_FILE_SQL = """
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM corpus_lines),
c AS (SELECT file_name, word, count(*)::BIGINT AS count FROM w GROUP BY ALL),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word DESC) AS INTEGER) AS rank FROM s)
SELECT file_name, rank, word, count, score FROM r WHERE rank <= 10"""

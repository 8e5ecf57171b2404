"""Text-file and table sinks, and their readers.

Writers never delete anything by default: they fail if the output folder exists.
Pass ``mode="overwrite"`` to replace earlier output in a folder you own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.functions import catalog as cat
from lantern.session import stored

# The header line of rating CSV files.
RATINGS_HEADER = "userId,movieId,rating,timestamp"


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column DataFrame of text as plain text part files, one value per line."""
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode(mode).text(path)


def write_ordered_lines(lines: DataFrame, order_col: str, path: str, mode: str = "errorifexists") -> None:
    """Write a small, bounded result as one text file whose lines follow ``order_col``.

    Only for results of a bounded size (a top-k report): they are gathered into one task.
    """
    value = [c for c in lines.columns if c != order_col][0]
    one = lines.repartition(1).sortWithinPartitions(order_col)
    one.select(F.col(value).alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under a path (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_counts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Saved word<TAB>count pairs, read as text so bad counts survive: word, count (string).

    Each line is split at its first tab; an empty word stays the empty string.
    """
    fields = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(fields.getItem(0).alias("word"), fields.getItem(1).alias("count"))


def split_document_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line of each document value (column ``line``), splitting at any line break."""
    from lantern.functions.text import split_line_breaks

    return docs.select(F.explode(split_line_breaks(text_col)).alias("line"))


def register_lines_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a folder of text files as a SQL table with one ``line`` column per line.

    The table is external: dropping it leaves the files in place.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (line STRING) USING text LOCATION '{path}'")
    return spark.table(name)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Catalog CSV files as lines: file_name, line_no (1-based) and the raw line.

    Lines are split at newlines only, so a trailing carriage return stays part of its
    line, as header comparison needs; a final newline does not add an empty line. Large
    files are read in parallel splits: a line's number is its place in its split plus the
    lines of the file's earlier splits.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    # written once, so that rows keep their numbers
    lines = stored(lines, "catalog-lines")
    splits = lines.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_split")) - F.col("_lines")
    splits = splits.select("file_name", "_split", (before + 1 - F.col("_first")).alias("_shift"))
    return lines.join(splits, ["file_name", "_split"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def _strict_double(text, what: str):
    parsed = text.try_cast("double")
    message = F.concat(F.lit(f"{what} is not a number: "), F.coalesce(text, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def read_ratings_csv(spark: SparkSession, path: str, header: str = RATINGS_HEADER) -> DataFrame:
    """Rating CSV files as the ratings table: user_id, movie_id, rating, rated_at.

    Every line equal to ``header`` is dropped, wherever it occurs; each other line is
    split at commas and its fields cast, a malformed number failing the job. Lines are
    read in parallel splits, so files of any size work.
    """
    lines = spark.read.text(path).where(F.col("value") != header)
    f = F.split(F.regexp_replace("value", "\r$", ""), ",", -1)
    return lines.select(
        cat.strict_bigint(f.getItem(0), "user id").alias("user_id"),
        cat.strict_bigint(f.getItem(1), "movie id").alias("movie_id"),
        _strict_double(f.getItem(2), "rating").alias("rating"),
        cat.strict_bigint(f.getItem(3), "timestamp").alias("rated_at"),
    )

"""Fixed schemas and readers for the input tables.

Every input is read with an explicit schema, never inferred, so a malformed or
numeric-looking value cannot change a column's type. A *tables folder* holds one
Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PARTIAL_COUNTS = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.StringType()),
    ]
)

MOVIE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

POSTS_RAW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
        T.StructField(
            "entities",
            T.StructType(
                [T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))]
            ),
        ),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POST_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SENTENCE_CLASSES = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("len", T.IntegerType()),
        T.StructField("class", T.IntegerType()),
    ]
)

LEXICON = T.StructType([T.StructField("word", T.StringType()), T.StructField("score", T.IntegerType())])

SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": CORPUS_LINES,
    "partial_counts": PARTIAL_COUNTS,
    "movie_lines": MOVIE_LINES,
    "ratings": RATINGS,
    "posts_raw": POSTS_RAW,
    "post_messages": POST_MESSAGES,
    "sentence_classes": SENTENCE_CLASSES,
    "lexicon": LEXICON,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a tables folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one input table as a stream with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)

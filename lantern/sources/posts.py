"""Post sources and sinks: relay JSON messages, and the per-topic, per-window post store.

JSON messages are parsed once per row into Spark's ``VARIANT`` type
(``try_parse_json``), so malformed, truncated or blank values become null instead of
failing the job, and every field is read from the parsed value without reparsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.functions import posts as pf

# Variant types that hold a JSON integer within the signed 64-bit range.
INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
STRING_VARIANT = "STRING"

TOPIC_POSTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("language", T.StringType()),
    ]
)
TOPIC_POST_COLUMNS = [f.name for f in TOPIC_POSTS.fields]
# The partition column of the post store that names a topic's folder.
TOPIC_FOLDER = "topic_folder"


def _field(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "variant")


def _field_type(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(_field(parsed, path))


def parsed_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_json``, the message parsed as a variant (null when it is not valid JSON).

    JSON allows an object to repeat a key, and the last value counts. Spark refuses such
    objects unless the session allows them, which this sets.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return messages.withColumn("_json", F.try_parse_json(F.col(value_col)))


def has_text(parsed: Column) -> Column:
    """True when the parsed message is a JSON object whose top-level 'text' is a string."""
    return F.coalesce(
        F.schema_of_variant(parsed).startswith("OBJECT") & (_field_type(parsed, "$.text") == STRING_VARIANT),
        F.lit(False),
    )


def is_post(parsed: Column) -> Column:
    """True when the parsed message is an object with an integer 'id' and a string 'text'."""
    return has_text(parsed) & F.coalesce(_field_type(parsed, "$.id").isin(INTEGER_VARIANTS), F.lit(False))


def message_texts(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """The ``keep`` columns and decoded text of every message that carries a string 'text'.

    Invalid JSON, blanks, arrays, notices without text and ``"text": null`` yield no row.
    """
    parsed = parsed_messages(messages)
    return parsed.where(has_text(F.col("_json"))).select(
        *keep, F.try_variant_get("_json", "$.text", "string").alias("text")
    )


def message_posts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split relay messages into posts and a quarantine of everything else.

    Returns ``(posts, quarantine)``: posts have msg_id, post_id, ts, user_name, text,
    hashtags and language; the quarantine keeps msg_id and the raw value of every
    message that is not a readable post. Both come from one parse of each message.
    """
    parsed = parsed_messages(messages).withColumn("_is_post", is_post(F.col("_json")))
    j = F.col("_json")
    tags = F.try_variant_get(j, "$.entities.hashtags", "array<struct<text:string>>")
    posts = parsed.where("_is_post").select(
        "msg_id",
        F.try_variant_get(j, "$.id", "bigint").alias("post_id"),
        pf.epoch_millis_ts(F.try_variant_get(j, "$.timestamp_ms", "string")).alias("ts"),
        F.try_variant_get(j, "$.user.screen_name", "string").alias("user_name"),
        F.try_variant_get(j, "$.text", "string").alias("text"),
        F.transform(tags, lambda h: h.getField("text")).alias("hashtags"),
        F.try_variant_get(j, "$.lang", "string").alias("language"),
    )
    quarantine = parsed.where(~F.col("_is_post")).select("msg_id", "value")
    return posts, quarantine


def write_topic_posts(posts: DataFrame, path: str) -> None:
    """Store topic posts as Parquet partitioned by topic and window_start.

    The topic is also kept as a data column, since an empty folder name reads back as null.
    Rows of a partition are gathered first, so it has few files; Spark splits large ones.

    Only the (topic, window) partitions present in ``posts`` are replaced, so a tag
    that wins again later never overwrites its earlier windows, and writing the same
    result twice leaves the same rows.
    """
    (
        posts.select(*TOPIC_POST_COLUMNS, F.col("topic").alias(TOPIC_FOLDER))
        .hint("rebalance", TOPIC_FOLDER, "window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(TOPIC_FOLDER, "window_start")
        .parquet(path)
    )


def read_topic_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the topic post store with its explicit schema (numeric-looking tags stay text)."""
    return spark.read.schema(f"{TOPIC_POSTS.toDDL()}, {TOPIC_FOLDER} string").parquet(path).select(*TOPIC_POST_COLUMNS)

"""Exact duplicates without hashing: every text gets one collision-free name.

A text is cut into blocks of a fixed size. The blocks that occur more than once are
dealt out and sorted, and their place is their integer name. Then each two adjacent names
are sorted and named in the same way, which halves the sequence, until one name stands
for the whole text. Two texts are equal if and only if their names are. A block or pair
that occurs once makes its text unique, so it needs no name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.storage import saved, small_or_plain

BLOCK_BYTES = 2048
_ROW = ["doc_id", "text_key"]


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _named(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Integer names for the values of ``keys`` that occur more than once.

    Equal values meet in one partition. There they are sorted, and the name is the number of
    the partition followed by the place in it, so no value has to be sent to the driver.
    """
    repeated = groups.groupBy(*keys).agg(F.sum("rows").alias("rows")).where("rows > 1").select(*keys)
    return saved(repeated.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), "block-names")


def _text_names(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``level`` and ``name`` of the texts that occur more than once."""
    last = F.greatest(F.ceil(F.octet_length("text") / BLOCK_BYTES), F.lit(1)).cast("int")
    cut = F.expr(f"transform(sequence(0, blocks - 1), i -> substring(bytes, i * {BLOCK_BYTES} + 1, {BLOCK_BYTES}))")
    blocks = (
        texts.select(*_ROW, last.alias("blocks"), F.col("text").cast("binary").alias("bytes"))
        .select(*_ROW, "blocks", F.posexplode(cut).alias("at", "block"))
        .withColumn("rows", F.lit(1).cast("long"))
    )
    nodes = saved(blocks.join(_named(blocks, ["block"]), "block", "left").drop("block"), "block-nodes")
    roots, level = None, 0
    while True:
        whole = nodes.where("blocks = 1 and name is not null").select(*_ROW, F.lit(level).alias("level"), "name").distinct()
        roots = whole if roots is None else roots.union(whole)
        rest = nodes.where("blocks > 1")
        if rest.isEmpty():
            return roots
        name = F.col("name")
        right = F.col("at") % 2 == 1
        pairs = rest.groupBy(*_ROW, F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(~right, name)).alias("left"),
            # the last name of an odd sequence has no partner
            F.coalesce(F.max(F.when(right, name)), F.lit(-1)).alias("right"),
            F.bool_and(name.isNotNull()).alias("known"),
            F.sum(F.when(~right, F.col("rows")).otherwise(0)).alias("rows"),
        )
        names = _named(pairs.where("known"), ["left", "right"]).withColumn("known", F.lit(True))
        nodes = saved(pairs.join(names, ["left", "right", "known"], "left").select(*_ROW, "blocks", "at", "rows", "name"), "block-nodes")
        level += 1


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal after lower-casing A-Z only.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as the
    empty text, and all empty texts are equal. Of equal texts the row with the greatest id
    is kept; rows that repeat both id and text are all marked alike. A row without an id is
    kept only if no equal text has one.

    Returns for every row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the text as compared.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    texts = texts.select(F.col("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    # a missing id takes part as the least one
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    names = saved(_text_names(texts), "text-names")
    rows = saved(texts.select(*_ROW, F.sha2("text", 256).alias("text_sha256")).join(small_or_plain(names), _ROW, "left"), "text-rows")
    groups = rows.where("name is not null").groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    keep = F.coalesce("keep_id", "doc_id")
    ident = lambda column: F.when(column > -(1 << 63), column)
    return rows.join(small_or_plain(groups), ["level", "name"], "left").select(
        ident(F.col("doc_id")).alias("doc_id"), ident(keep).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (F.col("doc_id") == keep).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))

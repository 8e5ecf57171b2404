"""Token counts with a cache that outlives the job.

A count belongs to the digest of a text and the digest of the tokenizer's file. Texts whose
pair is in the cache are not encoded again; of the others each distinct text is encoded
once, and its count is appended to the cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.storage import saved, small_or_plain
from lantern.llm.tokenizer import TokenizerFile
from lantern.llm.words import chunks
from lantern.session import new_work_dir

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


def _counts(file: TokenizerFile) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file.encoder()
        for rows, data, bounds in chunks(batches):
            ids = encoder.encode(data, bounds)
            yield pa.RecordBatch.from_arrays([rows.column("digest"), pa.array([len(x) // 4 for x in ids], pa.int64())], ["digest", "n_tokens"])

    return run


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    # two jobs may have added the same text
    return table.where(F.col("tokenizer") == version).dropDuplicates(["digest"]).select("digest", "n_tokens")


def token_counts(docs: DataFrame, file: TokenizerFile, cache: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    ``cache`` is a folder shared by the cluster; it is created if it does not exist.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null counts as the
    empty text. No begin, end or padding tokens are added and nothing is cut off. If white
    space yields no tokens, texts that differ in it alone share one count.

    Returns for every row ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if file.by_word else text
    texts = docs.select("doc_id", text.alias("text"), F.sha2(content, 256).alias("digest"))
    rows = saved(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "token-rows")
    missing = rows.join(_cached(docs.sparkSession, cache, file.version), "digest", "left_anti")
    chosen = saved(missing.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "token-misses")
    encoded = texts.join(small_or_plain(chosen), (texts.digest == chosen.digest) & texts.doc_id.eqNullSafe(chosen.doc_id), "left_semi")
    counted = encoded.select("digest", "text").mapInArrow(_counts(file), "digest string, n_tokens long")
    counted.select("digest", F.lit(file.version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return rows.join(_cached(docs.sparkSession, cache, file.version), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table, with a cache of its own for this run."""
    file = TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True)
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), file, new_work_dir(spark, "token-cache"))

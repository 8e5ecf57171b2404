"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result to the cluster's shared folder and reads it back, so a failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.decontamination import benchmark_matches
from lantern.llm.exact_copies import ascii_lower, exact_copies
from lantern.llm.ngram_join import near_duplicates
from lantern.llm.packing import pack
from lantern.llm.quality import fit_quality, good_documents, in_held_out_fold
from lantern.llm.storage import saved, short_batches, small_or_plain


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_held_out_fold())
    # texts go to Python while the good ones are written
    with short_batches(spark):
        return saved(good_documents(docs, fit_quality(docs.where(~in_held_out_fold()), labels)), "good")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = exact_copies(docs).groupBy("doc_id", "text_sha256").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    marks = small_or_plain(saved(copies.where("not kept or rows > 1").select(F.col("doc_id").alias("id"), "text_sha256", "kept"), "copy-marks"))
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    marked = docs.join(marks, docs.doc_id.eqNullSafe(marks.id) & (digest == marks.text_sha256), "left")
    # rows that repeat both id and text are all marked as kept, and one of them stays
    repeated = marked.where("kept").dropDuplicates(["id", "text_sha256"])
    return marked.where("kept is null").select(docs["*"]).union(repeated.select(docs["*"]))


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells all rows apart: ``doc_id`` itself, or a new number if any id is null or repeated."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    return saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, dropped: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows whose ``row_id`` is not among ``dropped``, with the columns of ``docs``."""
    dropped = small_or_plain(saved(dropped.select(F.col("doc_id").alias("row_id")).distinct(), "dropped"))
    return rows.join(dropped, "row_id", "left_anti").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least id.

    If ids are null or repeated, the first row in the order of the stored table stays instead.
    Null and empty texts are near duplicates of nothing.
    """
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    return _without(rows, groups.where("doc_id <> component_id"), docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also those without an id of their own."""
    rows = _numbered(docs)
    matches = benchmark_matches(rows.select(F.col("row_id").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # the search runs while its matches are written
    with short_batches(spark):
        return _without(rows, matches, docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    with short_batches(spark):
        return saved(pack(docs), "packed")


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

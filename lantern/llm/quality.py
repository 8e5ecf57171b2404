"""Quality scores learned from trusted texts and unlabelled ones.

Only good texts are taken as labelled. The rest of the web is a mixture: a share ``prior``
of it is good as well. The risk of a classifier on the bad texts is thus its risk on the
unlabelled texts as bad ones, less ``prior`` times its risk on the good texts as bad ones.
That difference cannot be negative in truth; when it becomes so in training, the model
has begun to memorise, and the step is taken back (the non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType

from lantern.llm.memory import releasing
from lantern.llm.tokenizer import forget_encoders
from lantern.llm.words import TextRows, text_rows

#: At most so many trusted texts and so many of all texts are used for training, chosen by
#: hashes of their ids.
MAX_TRAINING_ROWS = 20_000
STEPS = 1500
RATE = 0.05

_GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#$%&*", "|<>{}[]", "\n", "\"'()-"]


def _features(text: TextRows) -> np.ndarray:
    """A row of measures for every text: kinds of characters, word lengths and repetition."""
    rows = len(text.first) - 1
    bytes_before = np.concatenate([text.starts, [len(text.data)]])[text.first]
    sizes = np.maximum(np.diff(bytes_before), 1)
    table = np.zeros(256, np.int8)
    for k, group in enumerate(_GROUPS, 1):
        table[[ord(x) for x in group]] = k
    table[128:] = len(_GROUPS) + 1
    kinds = table[text.data]
    at = np.flatnonzero(kinds)
    row = np.clip(np.searchsorted(bytes_before, at, "right") - 1, 0, rows - 1)
    counts = np.bincount(row * 16 + kinds[at], minlength=rows * 16).reshape(rows, 16)[:, 1 : len(_GROUPS) + 2]
    words = text.word_rows()
    number = np.maximum(np.diff(text.first), 1)
    lengths = text.ends - text.starts
    order = np.lexsort((text.hashes, words))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (text.hashes[order][1:] != text.hashes[order][:-1]) | (words[order][1:] != words[order][:-1])
    twin = np.zeros(len(words), bool)
    twin[1:] = (text.hashes[1:] == text.hashes[:-1]) & (words[1:] == words[:-1])
    per_row = lambda values: np.bincount(words, values, minlength=rows) / number
    distinct = np.bincount(words[order][fresh], minlength=rows)
    return np.column_stack([
        np.sqrt(counts / sizes[:, None]), np.log1p(np.diff(text.first)), per_row(lengths), per_row(lengths > 12), per_row(lengths == 1),
        per_row(twin), distinct / number, np.log1p(distinct) / np.log1p(number),
    ])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text in text_rows(batches, fold_case=True):
        yield pa.RecordBatch.from_arrays([text.rows.column("mark"), pa.array(list(_features(text)), pa.list_(pa.float64()))], ["mark", "features"])


class PositiveUnlabelled:
    """A logistic model over measures and their squares, fitted on the non-negative risk."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        self._mean, self._scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
        good, unlabelled = self._inputs(good), self._inputs(unlabelled)
        self._weights = np.zeros(good.shape[1])
        first, second = np.zeros_like(self._weights), np.zeros_like(self._weights)
        for step in range(1, STEPS + 1):
            on_good, on_all = self._chance(good), self._chance(unlabelled)
            # logistic loss of calling a text bad is -log(1 - chance)
            bad_risk = -np.log1p(-on_all).mean() + prior * np.log1p(-on_good).mean()
            bad_slope = on_all @ unlabelled / len(unlabelled) - prior * (on_good @ good) / len(good)
            good_slope = prior * ((on_good - 1) @ good) / len(good)
            slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + 1e-4 * self._weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            self._weights -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self._mean) / self._scale, -5, 5)
        return np.column_stack([np.ones(len(x)), x, x**2 - 1])

    def _chance(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(1 / (1 + np.exp(-np.clip(inputs @ self._weights, -30, 30))), 1e-9, 1 - 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that each text is good."""
        return self._chance(self._inputs(features))


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate which share of the unlabelled texts is good, from these two sets alone.

    Above any score lies at least that share of what lies there of the good texts. The bound
    is tight where hardly any bad text lies, so the least quotient is taken, with an allowance
    for chance. One half of the texts teaches the scores and the other half is counted.
    """
    model = PositiveUnlabelled(good[::2], unlabelled[::2], 0.5)
    good, unlabelled = (np.sort(model.score(x[1::2] if len(x) > 1 else x)) for x in (good, unlabelled))
    good_above = 1 - np.searchsorted(good, good) / len(good)
    all_above = 1 - np.searchsorted(unlabelled, good) / len(unlabelled)
    chance = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((all_above + chance) / good_above)
    return float(min(1, all_above[best] / good_above[best]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> PositiveUnlabelled | None:
    """Learn from the trusted texts among ``docs`` and from a sample of all of them.

    Rows of ``labels`` (``doc_id``, ``quality``) with quality 1 name the trusted texts; all others
    are ignored. The unlabelled mixture is a sample of all ``docs``, labelled or not. Each
    set has at most MAX_TRAINING_ROWS texts. Returns None if there is no trusted text.
    """
    trusted = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    trusted = trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS).select("doc_id", F.lit(1).alias("mark"))
    # another hash, so that trusted texts are no likelier to be drawn than others
    drawn = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit("drawn")), "doc_id").limit(MAX_TRAINING_ROWS)
    marks = trusted.union(drawn.select("doc_id", F.lit(2).alias("mark"))).groupBy("doc_id").agg(F.sum("mark").cast("int").alias("mark"))
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("mark", "text")
    table = rows.mapInArrow(releasing(_measured), "mark int, features array<double>").toPandas()
    good, unlabelled = table["mark"].to_numpy() % 2 == 1, table["mark"].to_numpy() >= 2
    if not good.any():
        return None
    features = np.stack(table["features"])
    return PositiveUnlabelled(features[good], features[unlabelled], good_share(features[good], features[unlabelled]))


def _scores(model: PositiveUnlabelled | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in text_rows(batches, fold_case=True):
            scores = model.score(_features(text)) if model else np.full(text.rows.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([text.rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, model: PositiveUnlabelled | None) -> DataFrame:
    """Score every whole text between 0 and 1, higher for better ones.

    The score depends on the text alone. ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored. Null counts as the empty text and gets a score too. Without a model every
    score is 0.5. Returns ``doc_id`` and ``score`` for every row.
    """
    return docs.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, score double")


def good_documents(docs: DataFrame, model: PositiveUnlabelled | None) -> DataFrame:
    """The rows whose text scores 0.5 or more, with all their columns; all rows without a model.

    Only texts go to Python, and only a verdict comes back.
    """
    if model is None:
        return docs

    def verdicts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_encoders()
        for column in columns:
            found = [model.score(_features(text)) >= 0.5 for text in text_rows(iter([pa.record_batch({"text": column})]), fold_case=True)]
            yield pa.array(np.concatenate([np.zeros(0, bool), *found]))

    return docs.where(F.arrow_udf(releasing(verdicts), "boolean", ArrowUDFType.SCALAR_ITER)("text"))


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """One document in three is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of the ``documents`` table, learned outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_held_out_fold())
    scores = quality_scores(docs, fit_quality(docs.where(~in_held_out_fold()), labels))
    return scores.select("doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Sentiment queries over a tables folder: sentences, classes, scores and labels.

Two sources of sentence classes are supported: the word lexicon (a rule) and a table
of classes from a trained model (``sentence_classes``), which a learned classifier can
extend to every post. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions import sentiment as sf
from lantern.operators import sentence_model as sm
from lantern.operators import sentiment as so
from lantern.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts_raw")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def _classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentence_classes")


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of every post row: post_id, pos, sentence, len."""
    return so.sentence_rows(_raw(spark, tables_dir))


def score_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon class of every sentence of every post row: post_id, pos, len, class."""
    return so.score_sentences(_raw(spark, tables_dir), _lexicon(spark, tables_dir))


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = so.distinct_post_ids(_raw(spark, tables_dir))
    return so.sentence_scores(ids, _classes(spark, tables_dir))


def weighted_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-weighted mean sentence class per post id, -1 without sentences: post_id, score."""
    return _summaries(spark, tables_dir).select("post_id", F.col("weighted").alias("score"))


def mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean sentence class per post id, -1 without sentences: post_id, score."""
    return _summaries(spark, tables_dir).select("post_id", F.col("mean").alias("score"))


def main_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of the longest (then earliest) sentence per post id, -1 without: post_id, main_class."""
    return _summaries(spark, tables_dir).select("post_id", "main_class")


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label per post id from its length-weighted sentence classes: post_id, score, label."""
    scored = _summaries(spark, tables_dir).select("post_id", F.col("weighted").alias("score"))
    return scored.withColumn("label", sf.sentiment_label("score"))


def detect_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and label every post row from its own text and the lexicon: post_id, score, sentiment."""
    return so.detect_sentiment(_raw(spark, tables_dir), _lexicon(spark, tables_dir))


def _post_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of each distinct (post id, non-null text) pair: post_id, pos, sentence, len."""
    posts = _raw(spark, tables_dir).where(F.col("text").isNotNull()).select("id", "text").distinct()
    return so.sentence_rows(posts)


def sentence_class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn sentence classes from the model-labelled sentences; predict every post sentence.

    Returns post_id, pos, sentence and predicted (0 to 4) for every sentence of each
    distinct post id and text.
    """
    model = sm.fit_sentence_classes(_classes(spark, tables_dir))
    predicted = sm.predict_sentence_classes(model, _post_sentences(spark, tables_dir))
    return predicted.select("post_id", F.col("pos").cast("int"), "sentence", "predicted")


def learned_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every post row using learned sentence classes instead of the lexicon.

    Sentence classes come from the classifier trained on ``sentence_classes``; the
    post's score is their length-weighted mean (-1 without sentences) and the label its
    floor, as for lexicon classes. Returns post_id, score, sentiment per posts_raw row.
    """
    model = sm.fit_sentence_classes(_classes(spark, tables_dir))
    raw = _raw(spark, tables_dir)
    # an id can carry several texts, so texts are scored and joined back by themselves
    texts = raw.select("text").where("text is not null").distinct()
    sentences = texts.select("text", F.posexplode(sf.sentences("text")).alias("pos", "sentence")).withColumn("len", F.length("sentence"))
    scores = (
        sm.predict_sentence_classes(model, sentences)
        .groupBy("text")
        .agg((F.sum(F.col("predicted").cast("bigint") * F.col("len")) / F.sum("len")).alias("score"))
    )
    return (
        raw.select(F.col("id").alias("post_id"), "text")
        .join(scores, "text", "left")
        .select("post_id", F.coalesce("score", F.lit(-1.0)).alias("score"))
        .withColumn("sentiment", sf.sentiment_label("score"))
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.
# ---------------------------------------------------------------------------

# The sentences of a text expression {t}: mark each break (whitespace after '.', '!' or
# '?') with \x01, split there, and keep pieces holding a non-whitespace character.
SENTENCES_OF_TEXT = r"""list_filter(
  string_split(regexp_replace({t}, '([.!?])[ \t\n\x0B\f\r]+', '\1' || chr(1), 'g'), chr(1)),
  lambda x: regexp_matches(x, '[^ \t\n\x0B\f\r]'))"""

# The lexicon as one map of word to summed score, in a CTE named lex with column m.
LEX_CTE = "lex AS (SELECT map(list(word), list(s)) AS m FROM (SELECT word, sum(score) AS s FROM lexicon GROUP BY word))"

# The lexicon class of a sentence expression {s}: 2 plus the scores of its lower-cased
# ASCII-letter tokens, clamped to 0..4.
CLASS_OF_SENTENCE = """greatest(0, least(4, 2 + coalesce(list_sum(list_transform(
  regexp_extract_all(translate({s}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z]+'),
  lambda t: coalesce(m[t], 0))), 0)))"""

# The length-weighted mean lexicon class of a text expression {t}; -1 without sentences.
SCORE_OF_TEXT = (
    "(SELECT CASE WHEN sc IS NULL OR len(sc) = 0 THEN -1.0 "
    "ELSE list_sum(list_transform(sc, lambda y: y.c * y.l)) / list_sum(list_transform(sc, lambda y: y.l)) END "
    "FROM (SELECT list_transform(" + SENTENCES_OF_TEXT + ", lambda x: {{'c': " + CLASS_OF_SENTENCE.format(s="x") + ", 'l': length(x)}}) AS sc))"
)

SENTENCES_CTE = f"""
split_rows AS (SELECT id AS post_id, {SENTENCES_OF_TEXT.format(t='text')} AS sents FROM posts_raw),
sentences AS (
  SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, sents[i] AS sentence, CAST(length(sents[i]) AS INTEGER) AS len
  FROM split_rows, LATERAL (SELECT unnest(range(1, len(sents) + 1)) AS i)),
{LEX_CTE}
"""

SPLIT_SENTENCES_SQL = f"WITH {SENTENCES_CTE} SELECT post_id, pos, sentence, len FROM sentences"

SCORE_SENTENCES_SQL = f"""WITH {SENTENCES_CTE}
SELECT post_id, pos, len, CAST({CLASS_OF_SENTENCE.format(s='sentence')} AS INTEGER) AS class FROM sentences, lex"""

SENTENCE_SUMMARY_CTE = """
ids AS (SELECT DISTINCT id AS post_id FROM posts_raw),
stats AS (
  SELECT post_id, sum(class * len) AS w, sum(len) AS l, count(*) AS n, avg(class) AS mean,
         arg_max(class, (len, -pos)) AS main_class
  FROM sentence_classes GROUP BY post_id),
summary AS (
  SELECT i.post_id,
         CASE WHEN s.n IS NULL THEN -1.0 ELSE s.w / s.l END AS weighted,
         coalesce(s.mean, -1.0) AS mean,
         CAST(coalesce(s.main_class, -1) AS INTEGER) AS main_class
  FROM ids i LEFT JOIN stats s USING (post_id))
"""

LABEL_EXPR = """CASE WHEN {s} IS NULL OR isnan({s}) OR {s} <= 0 OR {s} >= 5 THEN 'NOT_UNDERSTOOD'
     WHEN {s} < 1 THEN 'VERY_NEGATIVE' WHEN {s} < 2 THEN 'NEGATIVE' WHEN {s} < 3 THEN 'NEUTRAL'
     WHEN {s} < 4 THEN 'POSITIVE' ELSE 'VERY_POSITIVE' END"""

WEIGHTED_SENTIMENT_SQL = f"WITH {SENTENCE_SUMMARY_CTE} SELECT post_id, weighted AS score FROM summary"

MEAN_SENTIMENT_SQL = f"WITH {SENTENCE_SUMMARY_CTE} SELECT post_id, mean AS score FROM summary"

MAIN_SENTIMENT_SQL = f"WITH {SENTENCE_SUMMARY_CTE} SELECT post_id, main_class FROM summary"

SENTIMENT_LABEL_SQL = f"""WITH {SENTENCE_SUMMARY_CTE}
SELECT post_id, weighted AS score, {LABEL_EXPR.format(s='weighted')} AS label FROM summary"""

DETECT_SENTIMENT_SQL = f"""WITH {LEX_CTE},
scores AS (SELECT id AS post_id, {SCORE_OF_TEXT.format(t='text')} AS score FROM posts_raw, lex)
SELECT post_id, score, {LABEL_EXPR.format(s='score')} AS sentiment FROM scores"""

"""A learned sentence classifier: sentence text to a sentiment class from 0 to 4.

The lexicon gives every sentence a class by rule. When sentence classes from a trained
model are available for some posts (one row per sentence, with its class), this module
learns them from the sentence text alone and predicts a class for any sentence, so
posts that the model never saw can be scored the same way.

The pipeline is Spark ML throughout: lower-cased word tokens are
hashed into a fixed-width sparse vector (no vocabulary pass, so the feature size does
not grow with the data) and a multinomial logistic regression is fitted with
distributed gradient aggregation. Training and prediction run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashed feature width; the vector stays sparse, and frequent words rarely collide.
NUM_FEATURES = 1 << 15
# Word tokens of the classifier: runs of letters, digits and apostrophes, lower-cased.
TOKEN_GAPS = r"[^\p{L}\p{Nd}']+"


def sentence_class_pipeline(max_iter: int = 30, reg_param: float = 0.01) -> Pipeline:
    """Hashed tokens, then multinomial logistic regression on ``label``.

    The penalty is on absolute weights, so words that say nothing about the class get none.
    """
    tokens = RegexTokenizer(inputCol="sentence", outputCol="_tokens", pattern=TOKEN_GAPS, toLowercase=True, minTokenLength=1)
    hashed = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=NUM_FEATURES)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", predictionCol="_prediction", family="multinomial",
        maxIter=max_iter, regParam=reg_param, elasticNetParam=1.0,
    )
    return Pipeline(stages=[tokens, hashed, model])


def fit_sentence_classes(classes: DataFrame, max_iter: int = 30, reg_param: float = 0.01) -> PipelineModel:
    """Fit the classifier to a table of sentence, class rows (repeated rows weigh again)."""
    training = classes.select("sentence", F.col("class").cast("double").alias("label"))
    return sentence_class_pipeline(max_iter, reg_param).fit(training)


def predict_sentence_classes(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """Add ``predicted`` (int, 0 to 4) to every row of a DataFrame with a ``sentence`` column."""
    out = model.transform(sentences)
    keep = [c for c in sentences.columns]
    return out.select(*keep, F.col("_prediction").cast("int").alias("predicted"))

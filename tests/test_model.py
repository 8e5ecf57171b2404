"""The learned sentence classifier agrees with the model-labelled sentences."""

from __future__ import annotations

from pyspark.sql import functions as F

from lantern.operators import sentence_model as sm
from lantern.plans import sentiment
from lantern.sources.tables import read_table


def test_predictions_match_most_labelled_sentences(spark, sf001):
    predicted = sentiment.sentence_class_model(spark, sf001)
    labelled = read_table(spark, sf001, "sentence_classes").select("post_id", "pos", "sentence", "class").distinct()
    joined = predicted.join(labelled, ["post_id", "pos", "sentence"])
    agreement = joined.agg(F.avg((F.col("predicted") == F.col("class")).cast("double"))).first()[0]
    assert agreement >= 0.6
    assert predicted.select("predicted").distinct().count() >= 3
    assert predicted.where(~F.col("predicted").between(0, 4)).count() == 0


def test_learned_labels_cover_every_post_row(spark, sf0001):
    labelled = sentiment.learned_post_sentiment(spark, sf0001)
    assert labelled.count() == read_table(spark, sf0001, "posts_raw").count()


def test_unseen_sentences_are_classed_better_than_by_the_most_common_class(spark, sf001):
    classes = read_table(spark, sf001, "sentence_classes")
    held_out = F.pmod(F.xxhash64("post_id"), F.lit(5)) == 0
    training = classes.where(~held_out)
    unseen = classes.where(held_out).join(training.select("sentence").distinct(), "sentence", "left_anti")
    predicted = sm.predict_sentence_classes(sm.fit_sentence_classes(training), unseen)
    per_class = predicted.groupBy("class").agg(F.count("*").alias("n"), F.count_if(F.col("predicted") == F.col("class")).alias("right")).collect()
    assert sum(r.right for r in per_class) >= max(r.n for r in per_class) + 0.03 * sum(r.n for r in per_class)


def test_texts_under_one_id_have_their_own_scores(spark, odd):
    posts = read_table(spark, odd, "posts_raw")
    without_text = posts.where("text is null").groupBy(F.col("id").alias("post_id")).count()
    unscored = sentiment.learned_post_sentiment(spark, odd).where("score = -1").groupBy("post_id").agg(F.count("*").alias("unscored"))
    assert without_text.count() > 0
    assert without_text.join(unscored, "post_id", "left").where("unscored is null or unscored < count").count() == 0

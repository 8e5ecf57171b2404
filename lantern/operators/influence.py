"""Influence of users: PageRank over who mentions whom.

A user's influence is shared out equally among the users they mention. Users who mention
nobody share theirs among all. Each step is a join of the influences with the links and a
partially aggregated sum, so a user whom very many mention costs one row for each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.functions.text import lower_ascii
from lantern.session import stored

#: The part of each user's influence that links pass on; the rest is equal for all.
DAMPING = 0.85
#: Steps go on until no influence changes by more than this part of itself.
TOLERANCE = 1e-10
MENTION = "@([A-Za-z0-9_]+)"


def mentions(posts: DataFrame) -> DataFrame:
    """Each user and each other user they mention, once: source, target.

    ``posts`` needs ``user_name`` and ``text``. Names are compared with A-Z in lower case.
    """
    names = F.regexp_extract_all(F.col("text"), F.lit(MENTION), 1)
    named = posts.where(F.col("user_name").isNotNull()).select(lower_ascii("user_name").alias("source"), F.explode(names).alias("target"))
    return named.select("source", lower_ascii("target").alias("target")).where("source <> target").distinct()


def user_influence(posts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The influence of all who post or are mentioned: user_name, mentioned_by, influence.

    ``mentioned_by`` is the number of other users who mention the user. Influences sum to 1.
    """
    links = stored(mentions(posts), "mentions")
    authors = posts.where(F.col("user_name").isNotNull()).select(lower_ascii("user_name").alias("user_name"))
    # one aggregate gives every user with their numbers of links
    sides = authors.select("user_name", F.lit(0).alias("out"), F.lit(0).alias("into"))
    sides = sides.union(links.select("source", F.lit(1), F.lit(0))).union(links.select("target", F.lit(0), F.lit(1)))
    users = stored(sides.groupBy("user_name").agg(F.sum("out").alias("out"), F.sum("into").alias("mentioned_by")), "mentioned-users")
    number = users.count()

    now = users.withColumn("influence", F.lit(1 / max(1, number)))
    idle, change = now.where("out = 0").agg(F.sum("influence")).first()[0] or 0.0, 1.0
    while number and change > TOLERANCE:
        shares = now.where("out > 0").select(F.col("user_name").alias("source"), (F.col("influence") / F.col("out")).alias("share"))
        passed = links.join(shares, "source").groupBy(F.col("target").alias("user_name")).agg(F.sum("share").alias("passed"))
        equal = (1 - damping + damping * idle) / number
        later = now.withColumnRenamed("influence", "before").join(passed, "user_name", "left")
        later = later.withColumn("influence", F.lit(equal) + damping * F.coalesce("passed", F.lit(0.0))).drop("passed")
        later = stored(later, "influence")
        idle, change = later.agg(
            F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("influence"))), F.lit(0.0)), F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))
        ).first()
        now = later.drop("before")
    return now.select("user_name", "mentioned_by", "influence")

"""Sentiment: sentence splitting, lexicon classes, per-post scores and labels.

A post's label comes from its sentences: each sentence gets a class from 0 (very
negative) to 4 (very positive), the post's score is the mean class weighted by
sentence length (-1 without sentences), and the floor of the score picks one of six
labels. Classes can come from the word lexicon (``detect_sentiment``) or from any
table of sentence classes, such as a trained model's output (``sentence_scores``).

With a lexicon of bounded size (checked, at most ``MAX_INLINE_LEXICON`` words), scoring
runs row by row inside each task with built-in higher-order functions: no shuffle of
posts at all. A larger lexicon takes the join path (explode tokens, join, regroup).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.functions import sentiment as sf

# Largest lexicon that is inlined into the scoring expression instead of joined.
MAX_INLINE_LEXICON = 20000


def summed_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per lexicon word with the sum of its entries' scores (a word listed twice adds both)."""
    return lexicon.groupBy("word").agg(F.sum("score").cast("bigint").alias("score"))


def words_by_score(lexicon: DataFrame, max_entries: int = MAX_INLINE_LEXICON) -> dict[int, list[str]] | None:
    """The lexicon's words by score, or None when it has more than ``max_entries`` of them.

    Words that no token can equal, such as capitalised ones, are left out.
    """
    rows = summed_lexicon(lexicon).where((F.col("score") != 0) & F.col("word").rlike(f"^{sf.SCORE_TOKEN}\\z")).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    found: dict[int, list[str]] = {}
    for row in rows:
        found.setdefault(row["score"], []).append(row["word"])
    return found


def sentence_rows(posts: DataFrame) -> DataFrame:
    """One row per sentence of each post row: post_id, pos, sentence, len (code points)."""
    exploded = posts.select(F.col("id").alias("post_id"), F.posexplode(sf.sentences("text")).alias("pos", "sentence"))
    return exploded.select("post_id", F.col("pos").cast("int").alias("pos"), "sentence", F.length("sentence").cast("int").alias("len"))


def _sentence_summary(scored: Column) -> Column:
    """Sums over a post's sentences, given as structs of class c and length l."""
    zero = F.struct(F.lit(0).cast("bigint").alias("w"), F.lit(0).cast("bigint").alias("l"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        scored,
        zero,
        lambda a, x: F.struct(
            (a["w"] + x["c"].cast("bigint") * x["l"]).alias("w"),
            (a["l"] + x["l"]).alias("l"),
            (a["n"] + 1).alias("n"),
        ),
    )


def score_sentences(posts: DataFrame, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_LEXICON) -> DataFrame:
    """One row per sentence: post_id, pos, len and its lexicon class."""
    lex = words_by_score(lexicon, max_inline_words)
    if lex is not None:
        rows = sentence_rows(posts)
        tokens = rows.select("post_id", "pos", "len", sf.score_tokens(F.col("sentence")).alias("_tokens"))
        return tokens.select("post_id", "pos", "len", F.expr(sf.lexicon_class_sql("_tokens", lex)).alias("class"))
    rows = sentence_rows(posts)
    classes = _join_sentence_classes(rows, lexicon)
    return classes.select("post_id", F.col("pos").cast("int"), F.col("len").cast("int"), "class")


def _join_sentence_classes(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon classes through a join on the sentence, which alone decides its class."""
    tokens = rows.select("sentence").distinct().select("sentence", F.explode(sf.score_tokens(F.col("sentence"))).alias("word"))
    totals = tokens.join(summed_lexicon(lexicon), "word").groupBy("sentence").agg(F.sum("score").alias("_total"))
    return rows.join(totals, "sentence", "left").withColumn("class", sf.clamp_class(F.coalesce("_total", F.lit(0))))


def detect_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    keep: list[str] | None = None,
    inline: dict[int, list[str]] | None = None,
    max_inline_words: int = MAX_INLINE_LEXICON,
) -> DataFrame:
    """Add score and sentiment to every post row from its own text and the lexicon.

    ``posts`` needs ``text``. The output holds the columns named in ``keep`` (default:
    post_id, taken from ``id``) followed by score and sentiment. A stream passes the
    ``inline`` lexicon (``words_by_score``) it read once at start, so micro-batches do not read the lexicon again.
    """
    base = posts.select(F.col("id").alias("post_id"), "text") if keep is None else posts.select(*keep, F.col("text").alias("_text"))
    text = "text" if keep is None else "_text"
    names = ["post_id"] if keep is None else list(keep)
    lex = inline if inline is not None else words_by_score(lexicon, max_inline_words)
    if lex is not None:
        tokens = F.transform(sf.sentences(F.col(text)), lambda s: F.struct(sf.score_tokens(s).alias("tokens"), F.length(s).alias("l")))
        classes = F.expr(f"transform(_sentences, s -> struct({sf.lexicon_class_sql('s.tokens', lex)} as c, s.l as l))")
        scored = base.select(*names, tokens.alias("_sentences")).select(*names, _sentence_summary(classes).alias("_s"))
        score = sf.weighted_score(F.col("_s.w"), F.col("_s.l"), F.col("_s.n"))
    else:
        scored = _scores_by_join(base, text, lexicon)
        score = sf.weighted_score(F.col("_w"), F.col("_l"), F.col("_n"))
    return scored.select(*names, score.alias("score")).withColumn("sentiment", sf.sentiment_label("score"))


def _scores_by_join(base: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    # a score depends on the text alone, so texts are scored once and joined back by themselves
    texts = base.select(F.col(text).alias("_scored")).where("_scored is not null").distinct()
    sents = texts.select("_scored", F.posexplode(sf.sentences("_scored")).alias("pos", "sentence")).withColumn(
        "len", F.length("sentence")
    )
    classes = _join_sentence_classes(sents, lexicon)
    per_post = classes.groupBy("_scored").agg(
        F.sum(F.col("class").cast("bigint") * F.col("len")).alias("_w"),
        F.sum("len").alias("_l"),
        F.count(F.lit(1)).alias("_n"),
    )
    return base.join(per_post, base[text] == per_post["_scored"], "left")


def sentence_scores(post_ids: DataFrame, classes: DataFrame) -> DataFrame:
    """Per post id, the three sentence summaries of a table of sentence classes.

    Columns: post_id, weighted (length-weighted mean class), mean (plain mean class) and
    main_class (class of the longest sentence, the earliest on ties); -1 for a post
    without sentences. Repeated sentence rows count again.
    """
    stats = classes.groupBy("post_id").agg(
        F.sum(F.col("class").cast("bigint") * F.col("len")).alias("_w"),
        F.sum(F.col("len").cast("bigint")).alias("_l"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("class").alias("_mean"),
        F.max(F.struct(F.col("len"), (-F.col("pos")).alias("npos"), F.col("class"))).alias("_main"),
    )
    joined = post_ids.join(stats, "post_id", "left")
    return joined.select(
        "post_id",
        sf.weighted_score(F.col("_w"), F.col("_l"), F.col("_n")).alias("weighted"),
        F.coalesce(F.col("_mean"), F.lit(-1.0)).alias("mean"),
        F.coalesce(F.col("_main.class"), F.lit(-1)).cast("int").alias("main_class"),
    )


def distinct_post_ids(raw: DataFrame) -> DataFrame:
    """The distinct ids of a posts table, as post_id."""
    return raw.select(F.col("id").alias("post_id")).distinct()

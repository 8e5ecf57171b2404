"""Word tokenizers, counts, rankings and buckets on small hand-made lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lantern.functions import text as tx
from lantern.operators import words as wo


def lines_df(spark, texts):
    return spark.createDataFrame([(i, f"f{i % 2}", i, t) for i, t in enumerate(texts)], "line_id bigint, file_name string, line_no bigint, line string")


def test_blanked_line_holds_only_letters_and_spaces(spark):
    out = lines_df(spark, ["Hello, world! 123 naïve\tdon't"]).select(tx.blank_non_letters("line").alias("b")).first().b
    assert set(out) <= set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ ")
    assert len(out) == len("Hello, world! 123 naïve\tdon't")


def test_each_punctuation_mark_becomes_one_space_and_trailing_space_stays(spark):
    out = lines_df(spark, ["a,b.c?d.e "]).select(tx.blank_non_letters("line").alias("b")).first().b
    assert out == "a b c d e "


def test_three_word_counts_from_one_noisy_line(spark):
    counts = wo.letter_word_counts(lines_df(spark, ["happy, sad! happy?? (sad) sadsad... happy"]))
    assert dict(counts.collect()) == {"happy": 3, "sad": 2, "sadsad": 1}


def test_the_two_tokenizers_disagree_on_apostrophes_digits_and_accents(spark):
    df = lines_df(spark, ["don't R2D2 naïve café"])
    letters = [r.word for r in wo.letter_token_rows(df).orderBy("pos").collect()]
    alnum = [r.token for r in wo.alnum_token_rows(df).orderBy("pos").collect()]
    assert letters == ["don", "t", "R", "D", "na", "ve", "caf"]
    assert alnum == ["dont", "R2D2", "nave", "caf"]


def test_alnum_tokens_keep_empty_tokens_at_the_ends_and_for_empty_pieces(spark):
    df = lines_df(spark, ["a,b.c?d.e ", " x  y ", "", "p\r\nq\rr\n"])
    rows = wo.alnum_token_rows(df).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_id, []).append((r.piece, r.pos, r.token))
    assert sorted(by_line[0]) == [(0, 0, "abcde"), (0, 1, "")]
    assert sorted(by_line[1]) == [(0, 0, ""), (0, 1, "x"), (0, 2, "y"), (0, 3, "")]
    assert sorted(by_line[2]) == [(0, 0, "")]
    assert sorted(by_line[3]) == [(0, 0, "p"), (1, 0, "q"), (2, 0, "r"), (3, 0, "")]


def test_line_pieces_restore_the_value(spark):
    values = ["a\r\nb", "c\rd\ne", "", "end\n", "\r\r\n"]
    pieces = wo.line_pieces(lines_df(spark, values)).collect()
    got = {}
    for r in sorted(pieces, key=lambda r: (r.line_id, r.piece)):
        got.setdefault(r.line_id, []).append(r.line)
    assert [len(got[i]) for i in range(len(values))] == [2, 3, 1, 2, 3]
    assert got[0] == ["a", "b"] and got[4] == ["", "", ""]


def test_long_words_need_seven_letters(spark):
    counts = wo.letter_word_counts(lines_df(spark, ["sadsad sadsads abcdefgh"]), long_words=True)
    assert sorted(r.word for r in counts.collect()) == ["abcdefgh", "sadsads"]


def test_top_k_ties_go_to_the_greater_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("z", 1), ("the", 5)], "word string, count bigint")
    top = wo.top_k(counts, 3).orderBy("rank").collect()
    assert [(r.rank, r.word, r["count"]) for r in top] == [(1, "the", 5), (2, "c", 2), (3, "b", 2)]


def test_top_buckets_never_split_ties(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "word string, count bigint")
    top = wo.top_frequency_buckets(counts, 2).orderBy("rank").collect()
    assert [(r.rank, r["count"], r.words) for r in top] == [(1, 3, ["c"]), (2, 2, ["a", "b"])]


def test_buckets_partition_the_vocabulary(spark):
    df = lines_df(spark, ["the cat and the hat", "a cat, a bat; the end", "The End"])
    counts = wo.letter_word_counts(df)
    buckets = wo.frequency_buckets(counts).collect()
    words = [w for b in buckets for w in b.words]
    assert sorted(words) == sorted(r.word for r in counts.collect())
    assert sum(b["count"] * len(b.words) for b in buckets) == sum(r["count"] for r in counts.collect())
    assert all(b.words == sorted(b.words) for b in buckets)


def test_merge_drops_words_with_any_bad_count(spark):
    # made-up partial counts, including unreadable ones
    rows = [
        ("s1", "ok", " 12"), ("s2", "ok", "7 "), ("s3", "ok", "+1"), ("s1", "ok", "+1"),
        ("s1", "bad", "3"), ("s2", "bad", "3.5"), ("s1", "null", None), ("s1", "neg", "-4"),
        ("s1", "huge", "99999999999999999999"), ("s1", "", "2"), ("s1", "x", "1,000"), ("s1", "nan", "NaN"),
        ("s1", "digits", "١٢"), ("s1", "tab", "\t5\t"),
    ]
    df = spark.createDataFrame(rows, "shard string, word string, count string")
    got = {r.word: r.total for r in wo.merge_partial_counts(df).collect()}
    assert got == {"ok": 21, "neg": -4, "": 2, "tab": 5}


def test_merge_does_not_depend_on_sharding(spark):
    rows = [("s1", "a", "1"), ("s2", "a", "2"), ("s3", "b", "x"), ("s1", "b", "4"), ("s2", "c", "5")]
    whole = spark.createDataFrame(rows, "shard string, word string, count string")
    first = wo.merge_partial_counts(whole.where("shard = 's1'"))
    rest = wo.merge_partial_counts(whole.where("shard <> 's1'"))
    staged = first.select("word", F.col("total").cast("string").alias("count")).unionByName(
        rest.select("word", F.col("total").cast("string").alias("count"))
    )
    regrouped = wo.merge_partial_counts(staged.withColumn("shard", F.lit("m")))
    direct = Counter(dict(wo.merge_partial_counts(whole).collect()))
    assert dict(regrouped.collect())["a"] == direct["a"]
    assert "b" not in dict(wo.merge_partial_counts(whole).collect())


def test_text_forms_of_counts_buckets_and_rankings(spark):
    counts = spark.createDataFrame([("happy", 3), ("sad", 3), ("the", 1234)], "word string, count bigint")
    assert sorted(r.line for r in wo.count_lines(counts).collect()) == ["happy\t3", "sad\t3", "the\t1234"]
    buckets = wo.frequency_buckets(counts)
    assert sorted(r.line for r in wo.bucket_lines(buckets).collect()) == ["1234\t['the']", "3\t['happy', 'sad']"]
    ranking = wo.ranking_lines(wo.top_k(counts, 1)).first()
    assert ranking.line == "Word: the, count: 1234"


def test_counts_sum_to_the_number_of_tokens(spark, sf0001):
    from lantern.sources.tables import read_table

    lines = read_table(spark, sf0001, "corpus_lines")
    total = wo.letter_word_occurrences(lines).count()
    assert wo.letter_word_counts(lines).agg(F.sum("count")).first()[0] == total
    assert wo.letter_word_counts(lines.repartition(7)).exceptAll(wo.letter_word_counts(lines)).count() == 0


def test_heavy_hitters_keep_their_error_limits(spark):
    # a vocabulary of 200,000 rare words, far more than the sketches track, and some of 0.3 to 3 %
    common = "CASE WHEN id % 3 = 0 THEN concat('common', cast(floor(sqrt(id % 1600)) as int)) ELSE concat('rare', id % 200000) END"
    words = spark.range(900_000).repartition(6).selectExpr(f"{common} as word")
    exact = {x.word: x["count"] for x in words.groupBy("word").count().where("count > 100").collect()}
    found = {x.word: x.est_count for x in wo.heavy_hitters(words, 0.01).collect()}
    assert {x for x, n in exact.items() if n >= 9000} <= set(found)
    assert all(exact[x] >= 4500 and abs(n - exact[x]) <= 0.05 * exact[x] for x, n in found.items())
    assert 5 < len(found) < 40
    assert wo.heavy_hitters(words.limit(0)).count() == 0

"""Every query that SQL can state, compared with DuckDB over the same sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import same
from lantern.plans import movies, sentiment, topics, words

CASES = {
    "corpus_line_split": (words.corpus_line_split, words.CORPUS_LINE_SPLIT_SQL),
    "blank_non_letters": (words.blank_non_letters, words.BLANK_NON_LETTERS_SQL),
    "letter_tokens": (words.letter_tokens, words.LETTER_TOKENS_SQL),
    "strip_non_alnum": (words.strip_non_alnum, words.STRIP_NON_ALNUM_SQL),
    "alnum_tokens": (words.alnum_tokens, words.ALNUM_TOKENS_SQL),
    "letter_word_counts": (words.letter_word_counts, words.LETTER_WORD_COUNTS_SQL),
    "alnum_word_counts": (words.alnum_word_counts, words.ALNUM_WORD_COUNTS_SQL),
    "long_letter_word_counts": (words.long_letter_word_counts, words.LONG_LETTER_WORD_COUNTS_SQL),
    "merge_partial_counts": (words.merge_partial_counts, words.MERGE_PARTIAL_COUNTS_SQL),
    "frequency_buckets": (words.frequency_buckets, words.FREQUENCY_BUCKETS_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "top_alnum_words": (words.top_alnum_words, words.TOP_ALNUM_WORDS_SQL),
    "top_long_alnum_words": (words.top_long_alnum_words, words.TOP_LONG_ALNUM_WORDS_SQL),
    "top_frequency_buckets": (words.top_frequency_buckets, words.TOP_FREQUENCY_BUCKETS_SQL),
    "top_long_frequency_buckets": (words.top_long_frequency_buckets, words.TOP_LONG_FREQUENCY_BUCKETS_SQL),
    "write_word_counts": (words.write_word_counts, words.WRITE_WORD_COUNTS_SQL),
    "write_frequency_buckets": (words.write_frequency_buckets, words.WRITE_FREQUENCY_BUCKETS_SQL),
    "write_top_words_ranking": (words.write_top_words_ranking, words.WRITE_TOP_WORDS_RANKING_SQL),
    "letter_top_words_job": (words.letter_top_words_job, words.TOP_WORDS_SQL),
    "word_frequency_buckets_job": (words.word_frequency_buckets_job, words.TOP_FREQUENCY_BUCKETS_SQL),
    "alnum_word_tables_job": (words.alnum_word_tables_job, words.ALNUM_WORD_TABLES_SQL),
    "drop_header": (movies.drop_header, movies.DROP_HEADER_SQL),
    "clean_title": (movies.clean_title, movies.CLEAN_TITLE_SQL),
    "read_movies": (movies.read_movies, movies.READ_MOVIES_SQL),
    "read_ratings": (movies.read_ratings, movies.READ_RATINGS_SQL),
    "review_counts": (movies.review_counts, movies.REVIEW_COUNTS_SQL),
    "rating_sums": (movies.rating_sums, movies.RATING_SUMS_SQL),
    "average_ratings": (movies.average_ratings, movies.AVERAGE_RATINGS_SQL),
    "movie_stats": (movies.movie_stats, movies.MOVIE_STATS_SQL),
    "most_reviewed_movies": (movies.most_reviewed_movies, movies.MOST_REVIEWED_MOVIES_SQL),
    "highly_rated_movies": (movies.highly_rated_movies, movies.HIGHLY_RATED_MOVIES_SQL),
    "unmatched_ratings": (movies.unmatched_ratings, movies.UNMATCHED_RATINGS_SQL),
    "movie_ranking_job": (movies.movie_ranking_job, movies.MOVIE_RANKING_JOB_SQL),
    "project_posts": (topics.project_posts, topics.PROJECT_POSTS_SQL),
    "parse_post_messages": (topics.parse_post_messages, topics.PARSE_POST_MESSAGES_SQL),
    "post_text_relay_job": (topics.post_text_relay_job, topics.POST_TEXT_RELAY_JOB_SQL),
    "eligible_posts": (topics.eligible_posts, topics.ELIGIBLE_POSTS_SQL),
    "track_keywords": (topics.track_keywords, topics.TRACK_KEYWORDS_SQL),
    "posts_with_tag": (topics.posts_with_tag, topics.POSTS_WITH_TAG_SQL),
    "post_windows": (topics.post_windows, topics.POST_WINDOWS_SQL),
    "hashtag_counts": (topics.hashtag_counts, topics.HASHTAG_COUNTS_SQL),
    "hashtag_deltas": (topics.hashtag_deltas, topics.HASHTAG_DELTAS_SQL),
    "rank_topics": (topics.rank_topics, topics.RANK_TOPICS_SQL),
    "current_topic": (topics.current_topic, topics.CURRENT_TOPIC_SQL),
    "emerging_topics_batch": (topics.emerging_topics_batch, topics.EMERGING_TOPICS_BATCH_SQL),
    "emerging_topic_posts": (topics.emerging_topic_posts, topics.EMERGING_TOPIC_POSTS_SQL),
    "emerging_topic_posts_labelled": (topics.emerging_topic_posts_labelled, topics.EMERGING_TOPIC_POSTS_LABELLED_SQL),
    "topic_sentiment_summary": (topics.topic_sentiment_summary, topics.TOPIC_SENTIMENT_SUMMARY_SQL),
    "topic_state_snapshot": (topics.topic_state_snapshot, topics.TOPIC_STATE_SNAPSHOT_SQL),
    "write_topic_posts": (topics.write_topic_posts, topics.WRITE_TOPIC_POSTS_SQL),
    "top_words_per_file": (words.top_words_per_file, words.TOP_WORDS_PER_FILE_SQL),
    "active_raters": (movies.active_raters, movies.ACTIVE_RATERS_SQL),
    "rating_histogram": (movies.rating_histogram, movies.RATING_HISTOGRAM_SQL),
    "tag_first_seen": (topics.tag_first_seen, topics.TAG_FIRST_SEEN_SQL),
    "related_hashtags": (topics.related_hashtags, topics.RELATED_HASHTAGS_SQL),
    "distinctive_words_per_file": (words.distinctive_words_per_file, words.DISTINCTIVE_WORDS_PER_FILE_SQL),
    "genre_ratings": (movies.genre_ratings, movies.GENRE_RATINGS_SQL),
    "split_sentences": (sentiment.split_sentences, sentiment.SPLIT_SENTENCES_SQL),
    "score_sentences": (sentiment.score_sentences, sentiment.SCORE_SENTENCES_SQL),
    "weighted_sentiment": (sentiment.weighted_sentiment, sentiment.WEIGHTED_SENTIMENT_SQL),
    "mean_sentiment": (sentiment.mean_sentiment, sentiment.MEAN_SENTIMENT_SQL),
    "main_sentiment": (sentiment.main_sentiment, sentiment.MAIN_SENTIMENT_SQL),
    "sentiment_label": (sentiment.sentiment_label, sentiment.SENTIMENT_LABEL_SQL),
    "detect_sentiment": (sentiment.detect_sentiment, sentiment.DETECT_SENTIMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    query, sql = CASES[name]
    ok, why = same(query(spark, sf001), sql, sf001)
    assert ok, why


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    """The same over the small tables full of nulls, repeated rows and repeated keys."""
    query, sql = CASES[name]
    ok, why = same(query(spark, odd), sql, odd)
    assert ok, why

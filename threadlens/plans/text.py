"""Text jobs: cleaned text, statistics, stop words, sentiment and part-of-speech measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import text as tx
from threadlens.operators import text_stats as ts
from threadlens.operators.text_stats import add_text_features
from threadlens.plans.common import reduced_comments
from threadlens.sources.tables import COMMENT_COLUMNS, read_pos_lexicon, read_sentiment_lexicon, read_stop_words


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanked body with URLs (and the character before each) replaced by a space."""
    return reduced_comments(spark, data_dir).select("name", tx.clean_text("body").alias("text"))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words, distinct words and their ratios of each cleaned text."""
    return ts.text_statistics(reduced_comments(spark, data_dir)).select(
        "name", "body_char_count", "body_num_words", "num_unique_words", "words_vs_unique",
        "word_density", "mean_word_len")


def text_punctuation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclamation and question marks, punctuation and symbols of each cleaned text."""
    return ts.text_statistics(reduced_comments(spark, data_dir)).select(
        "name", "num_exclamation_marks", "num_question_marks", "num_punctuation", "num_symbols",
        "punctuation_count", "punct_percent")


def text_case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital letters, shouted words and title-case words."""
    return ts.text_statistics(reduced_comments(spark, data_dir)).select(
        "name", "capitals", "caps_vs_length", "upper_case_word_count", "count_words_title")


def text_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML-entity and surviving-URL flags."""
    return ts.text_statistics(reduced_comments(spark, data_dir)).select(
        "name", "contains_html", "contains_url")


def stopword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word tokens of each cleaned text."""
    stops = ts.stop_word_list(read_stop_words(spark, data_dir))
    return ts.text_statistics(reduced_comments(spark, data_dir), stops).select("name", "stopword_count")


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon polarity and subjectivity of matching words."""
    return ts.sentiment_scores(reduced_comments(spark, data_dir), read_sentiment_lexicon(spark, data_dir))


def pos_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nouns, adjectives and verbs by tag-lexicon lookup."""
    return ts.pos_counts(reduced_comments(spark, data_dir), read_pos_lexicon(spark, data_dir))


def pos_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech counts relative to characters and words."""
    return ts.pos_ratios(reduced_comments(spark, data_dir), read_pos_lexicon(spark, data_dir))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its cleaned text and nineteen text statistics."""
    stops = ts.stop_word_list(read_stop_words(spark, data_dir))
    return add_text_features(reduced_comments(spark, data_dir), stops).select(
        *COMMENT_COLUMNS, *ts.TEXT_FEATURES)

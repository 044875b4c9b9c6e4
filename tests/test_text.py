"""Text statistics: values worked out by hand for awkward strings, and laws on whole tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from threadlens.operators import text_stats as ts
from threadlens.plans import text as P
from threadlens.plans.common import reduced_comments
from threadlens.sources.tables import COMMENTS_SCHEMA

NOTHING = {"body_char_count": 0, "body_num_words": 0, "capitals": 0, "word_density": 0.0, "mean_word_len": 0.0,
           "caps_vs_length": 0.0, "contains_html": 0, "contains_url": 0, "punct_percent": 0.0}
# Bodies made up for the test, with what a reader counts in them.
CASES = [
    (None, NOTHING), ("", NOTHING), ("[deleted]", NOTHING),
    ("It was Deleted!", {"body_char_count": 15, "body_num_words": 3, "capitals": 2, "num_exclamation_marks": 1,
                         "num_punctuation": 0, "punctuation_count": 1, "count_words_title": 2, "stopword_count": 2,
                         "upper_case_word_count": 0, "mean_word_len": 13 / 3, "word_density": 15 / 4}),
    ("see http://a.b/c?d=1 NOW!", {"body_char_count": 9, "body_num_words": 2, "capitals": 3, "num_question_marks": 0,
                                   "upper_case_word_count": 1, "contains_url": 0, "caps_vs_length": 3 / 9}),
    ("line\nhttps://x.org/y end", {"body_char_count": 24, "num_punctuation": 2, "num_symbols": 4, "contains_url": 1}),
    ("http://start.com stays", {"body_char_count": 22, "body_num_words": 2, "contains_url": 0}),
    ("R&amp;D costs $5, 10% *off*?", {"body_char_count": 28, "num_punctuation": 2, "num_symbols": 6,
                                      "punctuation_count": 8, "num_question_marks": 1, "contains_html": 1,
                                      "upper_case_word_count": 0, "count_words_title": 0, "punct_percent": 40.0}),
    ("a &\n b;", {"contains_html": 0, "body_num_words": 3}),
    ("see http://x/&y; z", {"contains_html": 0, "body_char_count": 6}),
    ("The THE the, the, The", {"num_unique_words": 3, "words_vs_unique": 0.6, "count_words_title": 2,
                               "upper_case_word_count": 1, "capitals": 5}),
    ("...!!!???", {"num_punctuation": 3, "num_exclamation_marks": 3, "num_question_marks": 3, "punctuation_count": 9,
                   "body_num_words": 1, "punct_percent": 300.0}),
    ("\u00c9COLE caf\u00e9\u00a0noir", {"body_num_words": 3, "capitals": 5, "upper_case_word_count": 1}),
]


def _comments(spark, bodies):
    rows = [(f"t1_{i}", str(i), "t3_a", "t3_a", "f", "t5_f", "u", 1551398400 + i, 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, COMMENTS_SCHEMA)


def test_text_statistics_by_hand(spark):
    found = {r["id"]: r for r in ts.text_statistics(_comments(spark, [b for b, _ in CASES]), ["it", "was"]).collect()}
    for k, (body, wanted) in enumerate(CASES):
        for column, value in wanted.items():
            assert found[str(k)][column] == pytest.approx(value), (column, body)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_laws_on_tables(spark, request, folder):
    stats = ts.text_statistics(reduced_comments(spark, request.getfixturevalue(folder)), ["the"], keep_text=True)
    laws = ["body_char_count = length(_s)", "num_unique_words <= body_num_words", "body_num_words <= body_char_count",
            "stopword_count <= body_num_words", "upper_case_word_count <= capitals", "num_exclamation_marks <= punctuation_count",
            "abs(word_density * (body_num_words + 1) - body_char_count) < 1e-6",
            "mean_word_len * body_num_words <= body_char_count + 1e-6", "not _s rlike '[^\\n]http'"]
    broken = stats.select(*[F.count_if(~F.coalesce(F.expr(law), F.lit(False))).alias(str(k)) for k, law in enumerate(laws)])
    assert list(broken.first()) == [0] * len(laws)


def test_word_classes_and_sentiment_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="texts-")
    _comments(spark, ["Big dogs run, fast!", None, "good GOOD bad."]).write.parquet(f"{folder}/comments.parquet")
    tags = [("big", "JJ", 5), ("dogs", "NNS", 4), ("run", "VB", 3), ("run", "NN", 3), ("fast", "VB", 1), ("fast", "RB", 2)]
    spark.createDataFrame(tags, "word string, tag string, freq long").write.parquet(f"{folder}/pos_lexicon.parquet")
    senses = [("good", 0.5, 0.4), ("good", 0.7, 0.6), ("bad", -0.9, 1.0)]
    spark.createDataFrame(senses, "word string, polarity double, subjectivity double").write.parquet(
        f"{folder}/sentiment_lexicon.parquet")
    counts = {r["name"]: (r["nouns"], r["adjectives"], r["verbs"]) for r in P.pos_counts(spark, folder).collect()}
    assert counts == {"t1_0": (2, 1, 0), "t1_1": (0, 0, 0), "t1_2": (0, 0, 0)}
    ratios = {r["name"]: r["nouns_vs_length"] for r in P.pos_ratios(spark, folder).collect()}
    assert ratios["t1_0"] == pytest.approx(2 / 19) and ratios["t1_1"] is None
    mood = {r["name"]: (r["polarity"], r["subjectivity"], r["matched"]) for r in P.sentiment_scores(spark, folder).collect()}
    assert mood["t1_2"] == (pytest.approx(0.1), pytest.approx(2 / 3), 3) and mood["t1_1"] == (0, 0, 0)

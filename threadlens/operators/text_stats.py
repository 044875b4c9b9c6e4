"""Text statistics, stop words, lexicon sentiment and part-of-speech counts of comments.

The cleaned text ``s`` is the body with NULL and '[deleted]' blanked and URLs stripped.
All statistics are JVM column expressions over one shared token array; lexicon lookups
explode words and join a checked-size broadcast of the lexicon, then aggregate back per
comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions import text as tx
from threadlens.operators.joins import broadcast_if_small

TEXT_FEATURES = ["body_char_count", "body_num_words", "capitals", "caps_vs_length",
                 "num_exclamation_marks", "num_question_marks", "num_punctuation", "num_symbols",
                 "num_unique_words", "contains_html", "words_vs_unique", "word_density",
                 "punctuation_count", "upper_case_word_count", "stopword_count",
                 "count_words_title", "contains_url", "mean_word_len", "punct_percent"]

POS_RATIOS = ["nouns_vs_length", "adjectives_vs_length", "verbs_vs_length",
              "nouns_vs_words", "adjectives_vs_words", "verbs_vs_words"]

# Penn Treebank tags counted as nouns, adjectives and verbs.
NOUN_TAGS = ["NN", "NNS", "NNP", "NNPS"]
ADJECTIVE_TAGS = ["JJ", "JJR", "JJS"]
VERB_TAGS = ["VB", "VBD", "VBG", "VBN", "VBP", "VBZ"]

# Stop lists up to this size are inlined into the expression as a hash set.
MAX_INLINE_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The stop list as Python strings (a fixed word list, size-checked)."""
    rows = stop_words.select("word").where(F.col("word").isNotNull()).distinct() \
        .limit(MAX_INLINE_STOP_WORDS + 1).collect()
    if len(rows) > MAX_INLINE_STOP_WORDS:
        raise ValueError(f"stop list longer than {MAX_INLINE_STOP_WORDS} words")
    return sorted(r["word"] for r in rows)


def with_clean_text(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_b`` (blanked body), ``_s`` (URL-stripped text) and ``_w`` (its tokens)."""
    return (df.withColumn("_b", tx.blank_deleted(body))
              .withColumn("_s", tx.strip_urls("_b"))
              .withColumn("_w", tx.tokens("_s")))


def text_statistics(df: DataFrame, stop_words: list[str] | None = None, body: str = "body",
                    keep_text: bool = False) -> DataFrame:
    """Add the nineteen text statistics (``stopword_count`` needs ``stop_words``).

    Ratios whose denominator is zero are 0, as are the mean word length and punctuation
    share of text without tokens.  With ``keep_text`` the cleaned text stays as ``_s``.
    """
    s, w = F.col("_s"), F.col("_w")
    chars = F.length(s).cast("bigint")
    words = F.size(w).cast("bigint")
    base = with_clean_text(df, body)
    stats = {
        "body_char_count": chars,
        "body_num_words": words,
        "capitals": tx.count_matches(s, tx.CAPITAL),
        "num_exclamation_marks": tx.count_matches(s, "!"),
        "num_question_marks": tx.count_matches(s, r"\?"),
        "num_punctuation": tx.count_matches(s, "[.,;:]"),
        "num_symbols": tx.count_matches(s, "[*&$%/:;]"),
        "num_unique_words": F.size(F.array_distinct(w)).cast("bigint"),
        "contains_html": s.rlike(tx.HTML_ENTITY).cast("int"),
        "punctuation_count": tx.count_matches(s, tx.ASCII_PUNCT),
        "upper_case_word_count": F.size(F.filter(w, tx.is_upper_token)).cast("bigint"),
        "count_words_title": F.size(F.filter(w, tx.is_title_token)).cast("bigint"),
        "contains_url": s.rlike(tx.URL_AFTER_SPACE).cast("int"),
        "_letters": F.length(F.array_join(w, "")),
    }
    if stop_words is not None:
        stats["stopword_count"] = F.size(
            F.filter(w, lambda t: F.lower(t).isin(stop_words))).cast("bigint")
    out = base.withColumns(stats)
    out = out.withColumns({
        "caps_vs_length": tx.safe_ratio(F.col("capitals"), F.col("body_char_count")),
        "words_vs_unique": tx.safe_ratio(F.col("num_unique_words"), F.col("body_num_words")),
        "word_density": F.col("body_char_count") / (F.col("body_num_words") + 1),
        "mean_word_len": tx.safe_ratio(F.col("_letters"), F.col("body_num_words")),
        "punct_percent": tx.safe_ratio(F.col("num_punctuation") * 100, F.col("body_num_words")),
    })
    drop = ["_b", "_w", "_letters"] + ([] if keep_text else ["_s"])
    return out.drop(*drop)


def sentiment_lexicon_table(lexicon: DataFrame) -> DataFrame:
    """One row per normalised lexicon word with the mean of its senses."""
    return (lexicon.select(tx.normalise_lexicon_word("word").alias("lex_word"), "polarity", "subjectivity")
            .where(F.col("lex_word") != "")
            .groupBy("lex_word")
            .agg(F.avg("polarity").alias("lex_polarity"), F.avg("subjectivity").alias("lex_subjectivity")))


def sentiment_scores(df: DataFrame, lexicon: DataFrame, body: str = "body") -> DataFrame:
    """``name``, ``polarity``, ``subjectivity``, ``matched``: lexicon means over matching words."""
    lex = broadcast_if_small(sentiment_lexicon_table(lexicon))
    words = df.select("name", F.explode_outer(tx.lexicon_words(tx.clean_text(body))).alias("_word"))
    hits = words.join(lex, words["_word"] == lex["lex_word"], "left")
    return (hits.groupBy("name")
            .agg(F.coalesce(F.avg("lex_polarity"), F.lit(0.0)).alias("polarity"),
                 F.coalesce(F.avg("lex_subjectivity"), F.lit(0.0)).alias("subjectivity"),
                 F.count("lex_word").alias("matched")))


def best_tags(pos_lexicon: DataFrame) -> DataFrame:
    """Each word's most frequent tag (ties to the first tag in code-point order) and its class."""
    ranked = (pos_lexicon.select(F.lower("word").alias("tag_word"), "tag", "freq")
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("tag_word").orderBy(F.col("freq").desc(), F.col("tag")))))
    return (ranked.where("_r = 1")
            .withColumn("word_class",
                        F.when(F.col("tag").isin(NOUN_TAGS), "noun")
                         .when(F.col("tag").isin(ADJECTIVE_TAGS), "adjective")
                         .when(F.col("tag").isin(VERB_TAGS), "verb"))
            .select("tag_word", "word_class"))


def pos_counts(df: DataFrame, pos_lexicon: DataFrame, body: str = "body") -> DataFrame:
    """``name``, ``nouns``, ``adjectives``, ``verbs`` from the tag lexicon."""
    tags = broadcast_if_small(best_tags(pos_lexicon))
    words = df.select("name", F.explode_outer(tx.tagger_words(tx.clean_text(body))).alias("_word"))
    hits = words.join(tags, words["_word"] == tags["tag_word"], "left")
    cls = F.col("word_class")
    return (hits.groupBy("name")
            .agg(F.count_if(cls == "noun").cast("bigint").alias("nouns"),
                 F.count_if(cls == "adjective").cast("bigint").alias("adjectives"),
                 F.count_if(cls == "verb").cast("bigint").alias("verbs")))


def pos_ratios(df: DataFrame, pos_lexicon: DataFrame, body: str = "body") -> DataFrame:
    """The six ratios of part-of-speech counts to characters and to words; NULL for 0/0."""
    sizes = with_clean_text(df, body).select(
        "name", F.length("_s").alias("_chars"), F.size("_w").alias("_words"))
    counts = pos_counts(df, pos_lexicon, body)
    joined = sizes.join(counts, "name")
    ratio = {}
    for kind in ("nouns", "adjectives", "verbs"):
        ratio[f"{kind}_vs_length"] = tx.safe_ratio(F.col(kind), F.col("_chars"), default=None)
        ratio[f"{kind}_vs_words"] = tx.safe_ratio(F.col(kind), F.col("_words"), default=None)
    return joined.select("name", *[ratio[c].alias(c) for c in POS_RATIOS])


def add_text_features(df: DataFrame, stop_words: list[str], body: str = "body",
                      sentiment_lexicon: DataFrame | None = None,
                      pos_lexicon: DataFrame | None = None) -> DataFrame:
    """``df`` plus the nineteen statistics, with ``body`` replaced by the cleaned text.

    Sentiment (``polarity``, ``subjectivity``) and the six part-of-speech ratios are
    added when their lexicons are given.
    """
    out = text_statistics(df, stop_words, body=body, keep_text=True)
    if sentiment_lexicon is not None:
        scores = sentiment_scores(df, sentiment_lexicon, body).drop("matched")
        out = out.join(scores, "name", "left")
    if pos_lexicon is not None:
        out = out.join(pos_ratios(df, pos_lexicon, body), "name", "left")
    return out.withColumn(body, F.col("_s")).drop("_s")

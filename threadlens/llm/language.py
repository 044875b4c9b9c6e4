"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a word edge.  Each letter gives two
n-grams, with its left neighbour and with both neighbours, hashed into ``BUCKETS`` buckets.
Spark adds up the bucket counts of a bounded sample per language; the matrix of log
probabilities (buckets x languages) goes to every task, which scores whole documents in
NumPy, many at a time.

A text that is NULL or has no letter is ``und`` with score 0, and so is every text when
there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import mix, text_blocks
from threadlens.llm.samples import bounded_sample, remainder, with_results
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

BUCKETS = 1 << 16
SMOOTHING = 0.1
# Most documents per language that the counts are taken from.
SAMPLE = 5_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray         # log probabilities, one row per language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point the lower-case letter, 0 for anything else."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _ngrams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the two n-grams of every letter, and the letter offsets of the texts."""
    texts = [t or "" for t in texts]
    joined = "\n" + "\n".join(texts) + "\n"
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    at = np.flatnonzero(codes)
    pair = codes[at - 1] << np.uint64(21) | codes[at]
    three = pair << np.uint64(21) | codes[at + 1]
    starts = np.r_[1, np.cumsum([len(t) + 1 for t in texts]) + 1]
    mask = np.uint64(BUCKETS - 1)
    return ([(mix(pair + np.uint64(1 << 63)) & mask).astype(np.int64), (mix(three) & mask).astype(np.int64)],
            np.searchsorted(at, starts))


def fit_languages(labelled: DataFrame, buckets: int = BUCKETS) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of all given rows; the caller bounds them."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block, _, _ in text_blocks(batches):
            grams, at = _ngrams(block["text"].to_pylist())
            langs = np.array(block["lang"].to_pylist(), object)
            per_letter = np.repeat(np.arange(len(langs)), np.diff(at))
            for lang in set(langs):
                own = (langs == lang)[per_letter]
                counts[lang] = counts.get(lang, 0) + sum(np.bincount(g[own], minlength=buckets) for g in grams)
        for lang, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some)), pa.array(some), pa.array(n[some])],
                                             names=["lang", "bucket", "n"])

    # The sample is small, so a few tasks hold it and each sends one count per bucket.
    counts = (labelled.select("text", "lang").repartition(8).mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    totals = np.zeros((len(languages), buckets))
    totals[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    totals += SMOOTHING
    return LanguageModel(languages, np.log(totals / totals.sum(axis=1, keepdims=True)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language for the text."""
    ship_package(docs.sparkSession)
    kept, schema = with_results(docs, "lang_pred string, score double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        names = np.array([*languages, UNKNOWN], object)
        for block, _, _ in text_blocks(batches):
            grams, at = _ngrams(block["text"].to_pylist())
            known = (np.diff(at) > 0) & bool(languages)
            likely = np.zeros((len(block), max(1, len(languages))))
            for k, row in enumerate(weights):
                sums = np.add.reduceat(row[grams[0]] + row[grams[1]], at[:-1][known]) if known.any() else 0
                likely[known, k] = sums
            best = np.where(known, likely.argmax(axis=1), len(languages))
            chance = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [block[c] for c in kept] + [pa.array(names[best], pa.string()), pa.array(np.where(known, chance, 0.0))],
                names=schema.names)

    return docs.mapInArrow(score, schema)


def keep_identified(docs: DataFrame, labelled: DataFrame, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language the model learnt from ``labelled`` recognises.

    Without any label to learn from, every text with a letter stays.
    """
    model = fit_languages(bounded_sample(labelled, "lang", "doc_id", SAMPLE))
    if not model.languages:
        # One language that fits every text leaves only those without letters unknown.
        model = LanguageModel(["any"], np.zeros((1, BUCKETS)))
    found = identify_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    model = fit_languages(bounded_sample(docs.where("not held_out"), "lang", "doc_id", SAMPLE))
    return (identify_language(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))

"""Toxic documents by a string-kernel support vector machine that tolerates disguised insults.

Two words are alike when they share subsequences of four characters, each gap within one
making it count less; so a letter put into an insult, or one left out, changes little.
Punctuation inside a word is ignored and letters spelled out one by one are joined.

Labels say only whether a document is toxic.  The words that explain them are found first:
those that appear in toxic sentences hardly ever seen elsewhere, chosen until every toxic
document of the sample is explained.  The machine then separates these from words of clean
documents.  A Nyström map over landmark words makes it linear, and since the kernel is a dot
product of subsequence weights, the whole machine folds into one table of such weights.
Scoring a text is looking up its subsequences; its most toxic word and the number and
share of such words give the score.

A text without words, NULL included, is scored as one without insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import text_blocks
from threadlens.llm.samples import bounded_sample, remainder, with_results
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

# Most labelled documents per label, words of clean documents and landmarks that are used.
SAMPLE, CLEAN_WORDS, LANDMARKS = 4_000, 10_000, 192
TABLE_BITS = 20
DECAY, GAPS = 0.8, 2
# Word margin from which a word counts as an insult.
HIGH = 0.5
EDGE = 1
# Offsets of the second, third and fourth character, and what the subsequence counts.
PATTERNS = [(1 + a, 2 + a + b, 3 + a + b + c, DECAY ** (a + b + c))
            for a in range(GAPS + 1) for b in range(GAPS + 1 - a) for c in range(GAPS + 1 - a - b)]
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """Per code point the lower-case letter, EDGE for white space, 0 for what is ignored."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
        elif char.isspace():
            table[code] = EDGE
    return table


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts with one edge around every word, the edges' places and their rows."""
    joined = "\n" + "\n".join(texts) + "\n"
    codes = _characters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    row = np.r_[np.int32(0), row]
    some = codes > 0
    codes, row = codes[some], row[some]
    edge = codes == EDGE
    keep = ~edge | np.r_[True, ~edge[:-1]]
    codes, row, edge = codes[keep], row[keep], edge[keep]
    # An edge between two single letters of one text joins them.
    spelled = np.zeros(len(codes), bool)
    spelled[2:-2] = edge[2:-2] & edge[:-4] & edge[4:] & (row[1:-3] == row[3:-1])
    codes, row, edge = codes[~spelled], row[~spelled], edge[~spelled]
    at = np.flatnonzero(edge)
    return codes, at, row[np.minimum(at[:-1] + 1, len(row) - 1)]


def _subsequences(codes: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern the places in table order, which of them stay within a word, the weight."""
    until = np.repeat(np.r_[at[1:], len(codes)], np.diff(np.r_[at, len(codes)])) - np.arange(len(codes))
    parts = [codes.astype(np.uint64) * f for f in _FACTORS]
    for b, c, d, weight in PATTERNS:
        n = max(0, len(codes) - d)
        total = parts[0][:n] + parts[1][b:b + n] + parts[2][c:c + n] + parts[3][d:d + n]
        yield (total >> np.uint64(64 - TABLE_BITS)).astype(np.int64), until[:n] >= d, weight


def _lengths(at: np.ndarray) -> np.ndarray:
    """The norm of each word's weights, taking its subsequences as distinct."""
    size = np.diff(at)
    return np.sqrt(np.maximum(sum(w * w * np.maximum(0, size - d + 1) for _, _, d, w in PATTERNS), 1e-9))


def word_margins(codes: np.ndarray, at: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The dot product of every word with ``table``, over the word's norm."""
    total = np.zeros(len(codes), np.float32)
    for place, inside, weight in _subsequences(codes, at):
        total[:len(place)] += np.where(inside, table[place], 0) * np.float32(weight)
    return np.add.reduceat(total, at)[:-1] / _lengths(at) if len(at) > 1 else np.zeros(0)


@dataclass
class ToxicityModel:
    table: np.ndarray           # what each hashed subsequence adds to a word's margin
    weights: np.ndarray         # log-odds of a document from its measures and a constant

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures(texts, self.table) @ self.weights, -40, 40)))


def measures(texts: list[str | None], table: np.ndarray) -> np.ndarray:
    """Per text its largest word margin (0 at least), how many words have a high one, their share, and 1."""
    most, high, count = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts))
    codes, at, row = _words([t or "" for t in texts])
    margins = word_margins(codes, at, table)
    np.maximum.at(most, row, margins)
    np.add.at(high, row, margins > HIGH)
    np.add.at(count, row, 1)
    return np.stack([most, np.log1p(high), np.sqrt(high / np.maximum(count, 1)), np.ones(len(texts))], axis=1)


def _explaining_words(found: dict[str, set[int]], times: int = 3) -> list[str]:
    """Words, most telling first, until each document holds ``times`` of them or none adds enough."""
    open_docs = {d: times for docs in found.values() for d in docs}
    least = max(2, len(open_docs) // 400)
    left, chosen = dict(found), []
    while left:
        gains = {w: sum(open_docs[d] > 0 for d in docs) for w, docs in left.items()}
        best = max(gains, key=lambda w: (gains[w], w))
        if gains[best] < least:
            break
        chosen.append(best)
        for d in left.pop(best):
            open_docs[d] -= 1
        left = {w: docs for w, docs in left.items() if gains[w] >= least}
    return chosen


def _table_of(word: str) -> np.ndarray:
    codes, at, _ = _words([word])
    table = np.zeros(1 << TABLE_BITS, np.float32)
    for place, inside, weight in _subsequences(codes, at):
        np.add.at(table, place[inside], np.float32(weight))
    return table / _lengths(at)[0]


def fit_words(toxic: list[str], clean: list[str]) -> np.ndarray:
    """The folded support vector machine that separates two lists of words.

    It also sees toxic words with a foreign letter put in, at two places, unless clean words are
    so like them that the disguise could be one of those.
    """
    disguised = [w[:k] + "x" + w[k:] for w in toxic for k in (len(w) // 3, len(w) // 2 + 1)]
    words = toxic + disguised + clean
    y = np.r_[np.ones(len(toxic) + len(disguised)), -np.ones(len(clean))]
    codes, at, _ = _words(words)
    near = np.zeros(len(words))
    landmarks, columns = toxic[:LANDMARKS // 2], []
    for word in list(landmarks):
        columns.append(word_margins(codes, at, _table_of(word)))
        near = np.maximum(near, columns[-1])
    # The clean words most like an insult are the other landmarks.
    for k in np.argsort(-near[-len(clean):] if clean else [], kind="stable")[:LANDMARKS - len(landmarks)]:
        landmarks.append(clean[k])
        columns.append(word_margins(codes, at, _table_of(clean[k])))
    kernel = np.stack(columns, axis=1)
    among = np.stack([word_margins(*_words(landmarks)[:2], _table_of(w)) for w in landmarks], axis=1)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    keep = values > 1e-3
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = kernel @ root
    weight = np.where(y > 0, max(1, len(clean)) / max(1, len(toxic)), 1.0)
    clear = np.zeros(len(toxic), bool)
    own = min(len(toxic), LANDMARKS // 2)
    clear[:own] = [not clean or c[-len(clean):].max() < HIGH for c in columns[:own]]
    weight[len(toxic):len(toxic) + len(disguised)] *= np.repeat(clear, 2)
    w = np.zeros(x.shape[1])
    for _ in range(30):                             # Newton steps of the squared hinge loss
        active = y * (x @ w - 0.5) < 0.5
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + np.eye(x.shape[1]), a.T @ (0.5 * y[active] + 0.5))
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return sum(np.float32(c) * _table_of(word) for c, word in zip(root @ w, landmarks))


def _distinct_words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(F.regexp_replace(F.trim(text), r"[^\p{L}\s]", "")), r"\s+"))


def _most_toxic_words(words: DataFrame, table: np.ndarray) -> DataFrame:
    """``word`` and ``margin`` of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(measures(texts, table)[:, 0])],
                                             names=["word", "margin"])

    return words.select("word").mapInArrow(measure, "word string, margin double")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learns from ``text`` and ``label`` (0 or 1) of all given rows; the caller bounds them.

    Of near copies, told by their lowest shingle hash, one is used.
    """
    ship_package(labelled.sparkSession)
    token = F.split(F.coalesce("text", F.lit("")), r"\s+")
    rows = (labelled.withColumn("_w", token).withColumn("_shingle", F.expr(
        "array_min(transform(sequence(1, greatest(size(_w) - 4, 1)), i -> xxhash64(slice(_w, i, 5))))"))
        .groupBy("_shingle").agg(F.min(F.struct("label", "text")).alias("r")).select("_shingle", "r.*"))
    rows = rows.select("text", F.col("label").cast("int").alias("label"), F.col("_shingle").alias("doc")).persist()
    words = rows.select("doc", "label", F.explode(_distinct_words("text")).alias("word")).where("length(word) > 2")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not n.get(0) or not n.get(1):
        rows.unpersist()
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), np.array([0, 0, 0, 20.0 if n.get(1) else -20.0]))
    seen = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("docs"))
    telling = seen.where(f"toxic >= 2 and (docs - toxic) * {20 * n[1] / n[0]} <= toxic")
    found: dict[str, set[int]] = {}
    for r in words.where("label = 1").join(telling, "word").select("word", "doc").collect():
        found.setdefault(r["word"], set()).add(r["doc"])
    toxic = _explaining_words(found)
    table = np.zeros(1 << TABLE_BITS, np.float32)
    if toxic:
        # The most frequent words of clean documents, then also those taken for insults.
        harmless = seen.where(f"(docs - toxic) * {n[1] / n[0]} > toxic / 4").select("word", "docs").persist()
        clean = [r["word"] for r in harmless.orderBy(F.desc("docs"), "word").limit(CLEAN_WORDS).collect()]
        for _ in range(2):
            table = fit_words(toxic, clean)
            mistaken = _most_toxic_words(harmless, table).where("margin > 0.3").orderBy(F.desc("margin"), "word")
            clean = list(dict.fromkeys(clean + [r["word"] for r in mistaken.limit(CLEAN_WORDS // 10).collect()]))
        table = fit_words(toxic, clean)
        harmless.unpersist()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches):
            most, high, share, _ = measures(block["text"].to_pylist(), table).T
            yield pa.RecordBatch.from_arrays([block["label"], pa.array(most), pa.array(high), pa.array(share)],
                                             names=["label", "most", "high", "share"])

    known = rows.select("text", "label").mapInArrow(
        measure, "label int, most double, high double, share double").toArrow()
    rows.unpersist()
    label = known["label"].to_numpy()
    x = np.stack([*(known[c].to_numpy() for c in ("most", "high", "share")), np.ones(len(label))], axis=1)
    w = np.zeros(4)
    for _ in range(25):                             # logistic regression, kept finite by a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(4), x.T @ (label - p) - 0.01 * w)
    return ToxicityModel(table, w)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic."""
    ship_package(docs.sparkSession)
    kept, schema = with_results(docs, "score double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches, most=2 << 20):
            yield pa.RecordBatch.from_arrays(
                [block[c] for c in kept] + [pa.array(shared.value.score(block["text"].to_pylist()))], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    sample = bounded_sample(labels.where(remainder("doc_id", 3) != 1), "label", "doc_id", SAMPLE)
    model = fit_toxicity(docs.join(F.broadcast(sample), "doc_id"))
    return (score_toxicity(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))

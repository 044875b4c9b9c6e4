"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is binned, and a lookup table gives what its bin adds to the log-odds
of good quality.  Fitting goes round the features in a cycle; each turn fits a shallow tree
to the current residuals of one feature and adds a small part of it to that feature's table.
The feature pairs that explain most of what is left then get tables of their own.  Scoring
is adding up table entries.

Features are measured over whole texts; those of an empty or NULL text are all zero, and it is
scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import Powers, prefix_hashes, row_of, span_hashes, text_blocks, words
from threadlens.llm.samples import bounded_sample, remainder, with_results
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

# Most labelled documents per label that the model is fitted to.
SAMPLE = 10_000
BINS, PAIR_BINS, PAIRS = 64, 16, 8
ROUNDS, STEP = 300, 0.1

SPACES = [32, *range(9, 14)]
LETTERS = np.ones(256, bool)
LETTERS[SPACES] = False


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


# Shares of the bytes that are no white space.
SHARES = {
    "capitals": _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _bytes_in("0123456789"),
    "stops": _bytes_in(".,;:?"),
    "exclamations": _bytes_in("!"),
    "symbols": _bytes_in("#$%&*+<=>@[]^_`{|}~/\\"),
}
FEATURES = [*SHARES, "log_words", "word_length", "distinct_words", "repeated_next", "top_run", "line_words",
            "one_byte_words"]


def text_features(data: np.ndarray, at: np.ndarray, powers: Powers) -> np.ndarray:
    """One row per text, one column per name in ``FEATURES``."""
    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)

    inside = np.maximum(per_row(LETTERS[data], at), 1)
    shares = [per_row(table[data], at) / inside for table in SHARES.values()]
    start, stop, offsets = words(data, at, LETTERS)
    hashes = span_hashes(prefix_hashes(data, powers, lower=True), start, stop, powers)
    count = np.diff(offsets).astype(float)
    some = np.maximum(count, 1)
    rows = row_of(offsets)
    order = np.lexsort((hashes, rows))
    ordered, owner = hashes[order], rows[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])][:len(ordered)]
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])][:len(hashes)]
    fresh = np.flatnonzero(~again)
    run = np.diff(np.r_[fresh, len(hashes)])
    longest = np.zeros(len(count))
    np.maximum.at(longest, rows[fresh], run)
    lines = per_row(data == 10, at) + 1
    return np.stack([*shares, np.log1p(count), inside / some, per_row(new, offsets) / some,
                     per_row(again, offsets) / some, longest / some, np.log1p(count / lines),
                     per_row(stop - start == 1, offsets) / some], axis=1)


@dataclass
class QualityModel:
    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for every row of features."""
        odds = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            odds += table[np.searchsorted(self.edges[j], x[:, j])]
        for (a, b), table in self.pairs.items():
            odds += table[np.searchsorted(self.pair_edges[a], x[:, a]), np.searchsorted(self.pair_edges[b], x[:, b])]
        return 1 / (1 + np.exp(-odds))


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best split of ordered bins into two, by Newton steps."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    value = lambda g, h: g * g / (h + 1.0)
    gain = value(g[:-1], h[:-1]) + value(g[-1] - g[:-1], h[-1] - h[:-1]) - value(g[-1], h[-1])
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A step per bin, constant within each of up to ``leaves`` ranges of bins."""
    ranges = [(0, len(gradient))]
    while len(ranges) < leaves:
        gain, cut, k = max((*_cut(gradient[a:b], weight[a:b]), k) for k, (a, b) in enumerate(ranges))
        if gain <= 1e-6:
            break
        a, b = ranges[k]
        ranges[k:k + 1] = [(a, a + cut), (a + cut, b)]
    step = np.empty(len(gradient))
    for a, b in ranges:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A step per cell: one split on the first feature, then one on the second in each half."""
    halves = lambda cut: (slice(0, cut), slice(cut, None))
    gain = lambda rows: _cut(gradient[rows].sum(axis=0), weight[rows].sum(axis=0))[0]
    alone = lambda rows: gradient[rows].sum() ** 2 / (weight[rows].sum() + 1.0)
    cut = max(range(1, len(gradient)), key=lambda c: sum(gain(h) + alone(h) for h in halves(c)), default=0)
    step = np.empty(gradient.shape)
    for rows in halves(cut):
        if gradient[rows].size:
            step[rows] = _shallow_tree(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), leaves=2)
    return step


def fit_additive(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fits the tables to features ``x`` and labels ``y`` (0 or 1)."""
    def edges(bins):
        return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
                for column in x.T]

    model = QualityModel(edges(BINS), pair_edges=edges(PAIR_BINS))
    share = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    binned = [np.searchsorted(e, x[:, j]) for j, e in enumerate(model.edges)]
    odds = np.full(len(y), model.base)

    def residuals():
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, bins in zip(model.tables, binned):
            g, h = residuals()
            step = STEP * _shallow_tree(np.bincount(bins, g, len(table)), np.bincount(bins, h, len(table)))
            table += step
            odds += step[bins]

    coarse = [np.searchsorted(e, x[:, j]) for j, e in enumerate(model.pair_edges)]
    sizes = [len(e) + 1 for e in model.pair_edges]
    g, h = residuals()

    def explained(a: int, b: int) -> float:
        cell = coarse[a] * sizes[b] + coarse[b]
        return float((np.bincount(cell, g) ** 2 / (np.bincount(cell, h) + 1.0)).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -explained(*p))[:PAIRS]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in chosen}
    for _ in range(ROUNDS // 3):
        for (a, b), table in model.pairs.items():
            g, h = residuals()
            cell = coarse[a] * sizes[b] + coarse[b]
            step = STEP * _pair_tree(np.bincount(cell, g, table.size).reshape(table.shape),
                                     np.bincount(cell, h, table.size).reshape(table.shape))
            table += step
            odds += step.ravel()[cell]
    return model


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learns from ``text`` and ``label`` (0 or 1) of all given rows; the caller bounds them."""
    ship_package(labelled.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block, data, at in text_blocks(batches):
            rows = text_features(data, at, powers)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T] + [block["label"].cast(pa.float64())],
                                             names=[*FEATURES, "label"])

    rows = labelled.select("text", "label").mapInArrow(
        measure, ", ".join(f"{name} double" for name in [*FEATURES, "label"])).toArrow()
    table = np.array([c.to_numpy() for c in rows.columns]).T.reshape(-1, len(FEATURES) + 1)
    return fit_additive(table[:, :-1], table[:, -1])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is of good quality."""
    ship_package(docs.sparkSession)
    kept, schema = with_results(docs, "score double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block, data, at in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block[c] for c in kept] + [pa.array(model.score(text_features(data, at, powers)))],
                                             names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    sample = bounded_sample(labels.where(remainder("doc_id", 3) != 1), "label", "doc_id", SAMPLE)
    model = fit_quality(docs.join(F.broadcast(sample), "doc_id"))
    return (score_quality(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))

"""Removal of documents that hold passages of evaluation benchmarks.

The documents of a block form a shard.  Its suffix array lists the word positions in the
order of the words that follow them, leaving out positions whose first two words begin no
benchmark suffix.  Every benchmark suffix is looked up there by binary search, which gives
all places where ``window`` consecutive benchmark words, or a shorter item as a whole,
occur verbatim.  Overlapping places join to the longest matches.

Words are runs of ASCII letters, digits and non-ASCII characters, without regard to the case
of ASCII letters.  NULL and empty texts have no words; an item without words occurs nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import (Powers, prefix_hashes, row_of, span_hashes, text_blocks, text_bytes, words)
from threadlens.llm.samples import with_results
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

WINDOW = 10
# Benchmark characters searched in one pass; a larger benchmark takes several passes.
PASS_CHARS = 2_000_000
FILTER = 1 << 22

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

RESULTS = "leak_words long, leak_hits long, leak_longest long, leak_items array<string>, leak_mask binary"


def word_hashes(data: np.ndarray, at: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, never 0, and the word offsets of the rows."""
    start, stop, offsets = words(data, at, LETTERS)
    return span_hashes(prefix_hashes(data, powers, lower=True), start, stop, powers) | np.uint64(1), offsets


def suffix_keys(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray, window: int) -> np.ndarray:
    """The first ``window`` words from each ``start``, cut off at ``stop``, as comparable bytes."""
    padded = np.r_[hashes, np.zeros(window, np.uint64)]
    place = start[:, None] + np.arange(window)
    return np.where(place < stop[:, None], padded[place], 0).astype(">u8").view(f"S{8 * window}").ravel()


def _pairs(hashes: np.ndarray) -> np.ndarray:
    following = np.r_[hashes[1:], np.zeros(1, np.uint64)]
    return ((hashes * np.uint64(3) + following) >> np.uint64(42)).astype(np.int64)


@dataclass
class Suffixes:
    """Distinct benchmark suffixes to look up: their first and last possible keys, lengths and items."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray            # items of all suffixes, one suffix after the other
    item_at: np.ndarray         # where those of each suffix begin
    names: list[str]
    pairs: np.ndarray           # which hashed word pairs begin a suffix
    single: np.ndarray          # items of one word


def benchmark_suffixes(items: pa.Table, window: int) -> Suffixes:
    column = items["text"].combine_chunks()
    hashes, offsets = word_hashes(*text_bytes(column), Powers())
    count = np.diff(offsets)
    length = np.minimum(count, window)
    runs = np.where(count > 0, count - length + 1, 0)
    item = np.repeat(np.arange(len(count)), runs)
    start = np.arange(runs.sum()) - np.repeat(np.r_[0, np.cumsum(runs)[:-1]] - offsets[:-1], runs)
    low = suffix_keys(hashes, start, start + length[item], window)
    beyond = np.arange(window) >= length[item][:, None]
    high = np.where(beyond, np.uint64(2**64 - 1), low.view(">u8").reshape(-1, window)).astype(">u8")
    pairs = np.zeros(FILTER, bool)
    pairs[_pairs(hashes)[start[length[item] > 1]]] = True
    _, first, suffix = np.unique(low, return_index=True, return_inverse=True)
    suffix, holder = np.divmod(np.unique(suffix * len(count) + item), max(1, len(count)))
    return Suffixes(low[first], high.view(low.dtype).ravel()[first], length[item][first], holder,
                    np.searchsorted(suffix, np.arange(len(first) + 1)),
                    [x or "" for x in items["item_id"].to_pylist()], pairs, np.unique(hashes[start[length[item] == 1]]))


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``first`` on."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def find_in_shard(hashes: np.ndarray, offsets: np.ndarray, tests: Suffixes,
                  window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words lie inside an occurrence, and the distinct (row, item) pairs that match."""
    begins = tests.pairs[_pairs(hashes)]
    if len(tests.single):
        begins |= np.isin(hashes, tests.single)
    start = np.flatnonzero(begins)
    row = np.searchsorted(offsets, start, "right") - 1
    keys = suffix_keys(hashes, start, offsets[row + 1], window)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first, last = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    found = np.maximum(last - first, 0)
    place = order[_ranges(first, found)]
    test = np.repeat(np.arange(len(found)), found)
    edge = (np.bincount(start[place], minlength=len(hashes) + 1)
            - np.bincount(start[place] + tests.length[test], minlength=len(hashes) + 1))
    test, place = np.divmod(np.unique(test * len(offsets) + row[place]), len(offsets))
    items = np.diff(tests.item_at)[test]
    pairs = np.unique(np.repeat(place, items) * len(tests.names) + tests.item[_ranges(tests.item_at[test], items)])
    return np.cumsum(edge)[:-1] > 0, pairs // max(1, len(tests.names)), pairs % max(1, len(tests.names))


def _longest_run(hit: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.r_[0, hit.astype(np.int8), 0]))
    return int((edges[1::2] - edges[::2]).max()) if len(edges) else 0


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with their words, the words inside benchmark passages, the longest and the items.

    ``benchmark`` has ``item_id`` and ``text``.  It is searched in passes of bounded size,
    each of which adds its matches to those before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(size // PASS_CHARS) + 1
    kept, schema = with_results(docs, RESULTS)
    found = docs
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        tests = spark.sparkContext.broadcast(benchmark_suffixes(part, window))

        def search(batches: Iterator[pa.RecordBatch], tests=tests, later=k > 0) -> Iterator[pa.RecordBatch]:
            powers = Powers()
            for block, data, at in text_blocks(batches):
                hashes, offsets = word_hashes(data, at, powers)
                hit, rows, matched = find_in_shard(hashes, offsets, tests.value, window)
                names = [[] for _ in range(len(block))] if not later else block["leak_items"].to_pylist()
                for row, item in zip(rows.tolist(), matched.tolist()):
                    names[row].append(tests.value.names[item])
                if later:
                    hit |= np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n) for m, n in
                                           zip(block["leak_mask"].to_pylist(), np.diff(offsets))]).astype(bool)
                total = np.r_[0, np.cumsum(hit)]
                hits = total[offsets[1:]] - total[offsets[:-1]]
                longest = np.zeros(len(block), np.int64)
                for row in np.flatnonzero(hits):
                    longest[row] = _longest_run(hit[offsets[row]:offsets[row + 1]])
                mask = [np.packbits(hit[a:b]).tobytes() if passes > 1 else b""
                        for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [block[c] for c in kept] + [pa.array(np.diff(offsets)), pa.array(hits), pa.array(longest),
                                                pa.array(names, pa.list_(pa.string())), pa.array(mask, pa.binary())],
                    names=schema.names)

        found = found.mapInArrow(search, schema)
    return found.withColumn("leak_items", F.array_sort(F.array_distinct("leak_items"))).drop("leak_mask")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    found = find_leaks(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
    return found.where("leak_hits = 0").select("row.*")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items and whether there are any."""
    found = find_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                       read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("leak_words").alias("n_words"), F.col("leak_hits").alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leak_hits") > 0).alias("contaminated"), F.col("leak_longest").alias("n_longest"))

"""Token totals of whole texts, without encoding every text.

A tokenizer never joins characters across white space, so the tokens of a text are those of
its pre-tokens, the runs between white space.  Lengths come from two tiers, both inside the
task that holds the text, so no pre-token is ever shuffled:

1. a table of the lengths of the most frequent pre-tokens of the whole corpus, broadcast to
   every task.  A pre-token that makes up a share of the corpus makes up that share of at
   least one text block, so each block names only its own frequent ones and few rows travel;
2. a cache in each Python worker for all others, filled by encoding what it misses.

The table and the cache have fixed sizes and change only the speed, never a count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import text_blocks
from threadlens.llm.samples import with_results
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
BLOCK = 16 << 20
# A pre-token is frequent in a block when it makes up one in so many of its pre-tokens.
SHARE = 1 << 15
TABLE_ROWS = 1 << 16
CACHE_ROWS = 1 << 20
# Longer pre-tokens are neither in the table nor kept in the cache, which bounds both.
LONGEST = 48

RESULTS = "n_bytes long, n_tokens long"

_BLANKS = np.arange(256, dtype=np.uint8)
_BLANKS[[9, 10, 11, 12, 13]] = 32
_tokenizers: dict[str, TokenLengths] = {}


def pre_tokens(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every run of ``data`` between ASCII white space, and the run offsets of the rows.

    Two blanks in a row have an empty run between them.
    """
    text = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(_BLANKS[data]))
    runs = pc.split_pattern(text, " ")
    return runs.flatten(), runs.offsets.to_numpy()


class TokenLengths:
    """Tokens of pre-tokens by a vocabulary file of the ``tokenizers`` library, with a cache."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in special.values()]
        self.mark, self.mark_id = next((t.content, k) for k, t in special.items() if t.special)
        self.cache: dict[str, int] = {}

    def encode(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a special token between the words keeps their ids apart."""
        counts = np.zeros(len(words), np.int64)
        plain = [i for i, w in enumerate(words) if not any(s in w for s in self.special)]
        for part in (plain[k:k + 20_000] for k in range(0, len(plain), 20_000)):
            text = self.mark.join(["", *(words[i] for i in part), ""])
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
            counts[part] = np.diff(np.flatnonzero(ids == self.mark_id)) - 1
        for i in set(range(len(words))).difference(plain):
            counts[i] = len(self.tokenizer.encode(words[i], add_special_tokens=False).ids)
        return counts

    def of(self, words: list[str]) -> list[int]:
        missing = [w for w in words if w not in self.cache]
        found = dict(zip(missing, self.encode(missing).tolist()))
        if len(self.cache) + len(found) > CACHE_ROWS:
            self.cache.clear()
        counts = [found[w] if w in found else self.cache.get(w) for w in words]
        if None in counts:      # the cache was emptied just now
            counts = self.encode(words).tolist()
        self.cache.update((w, n) for w, n in list(found.items())[:CACHE_ROWS] if len(w) <= LONGEST)
        return counts


def _lengths(path: str) -> TokenLengths:
    """The tokenizer of this Python worker, which keeps its cache from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = TokenLengths(path)
    return _tokenizers[path]


def frequent_pre_tokens(docs: DataFrame, most: int = TABLE_ROWS) -> pa.Array:
    """The most frequent pre-tokens of all texts, at most ``most``."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, at in text_blocks(batches, most=BLOCK):
            runs, _ = pre_tokens(data, at)
            counts = pc.value_counts(runs)
            word, n = counts.field("values"), counts.field("counts")
            keep = pc.and_(pc.greater_equal(n, len(runs) // SHARE + 2), pc.less_equal(pc.utf8_length(word), LONGEST))
            yield pa.RecordBatch.from_arrays([word.filter(keep).cast(pa.string()), n.filter(keep)], names=["word", "n"])

    counts = docs.select("text").mapInArrow(frequent, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()
    return top["word"].combine_chunks().cast(pa.large_string())


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the UTF-8 bytes and the tokens of column ``text``.

    ``vocabulary`` is a JSON file of the ``tokenizers`` library that all workers can read,
    whose pre-tokens end at white space.  No begin, end or added tokens are counted; special
    strings inside a text count as the library takes them by default.  A NULL or empty text
    has no bytes and no tokens.  Columns named like the results give way to them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = frequent_pre_tokens(docs)
    table = spark.sparkContext.broadcast((words, TokenLengths(vocabulary).encode(words.to_pylist())))
    kept, schema = with_results(docs, RESULTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = table.value
        lengths = _lengths(vocabulary)
        for block, data, at in text_blocks(batches, most=BLOCK):
            runs, offsets = pre_tokens(data, at)
            coded = runs.dictionary_encode()
            place = pc.index_in(coded.dictionary, value_set=frequent)
            missed = np.flatnonzero(place.is_null().to_numpy(zero_copy_only=False))
            each = np.append(known, 0)[pc.fill_null(place, len(known)).to_numpy()]
            each[missed] = lengths.of(coded.dictionary.take(pa.array(missed)).to_pylist())
            total = np.r_[0, np.cumsum(each[coded.indices.to_numpy()])]
            yield pa.RecordBatch.from_arrays(
                [block[c] for c in kept] + [pa.array(np.diff(at)), pa.array(np.diff(total[offsets - offsets[0]]))],
                names=schema.names)

    return docs.select(*kept, *({"text"} - set(kept))).mapInArrow(count, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))

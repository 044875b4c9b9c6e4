"""Word groups that occur together far more often than their parts would by chance.

Phrases are counted by top-order marginalisation.  Every word opens one window: itself and
the next words of its piece as lead columns, padded behind the end of the piece.  Only these
longest windows are counted; ``ROLLUP`` sums them over successively shorter beginnings, which
gives the occurrences of all shorter phrases without a row per n-gram.

A phrase is never more frequent than its parts.  So single words are counted first, then
pairs of frequent words, and the windows of the longest phrases end before the first pair that
misses the minimum.  Tasks look frequent parts up in a bitmap of fixed size; a part that
passes by chance costs a row and changes no count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import Powers, mix, prefix_hashes, row_of, span_hashes, text_blocks, text_bytes, words
from threadlens.session import cut_lineage, ship_package
from threadlens.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
# A phrase gives way to a longer one that makes up this share of its occurrences.
ABSORBED_PERCENT = 100
BLOCK = 4 << 20
# Bits of a bitmap (8 MB), in chunks of the size Spark's bitmap functions build.
BITS, CHUNK = 1 << 26, 1 << 15

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
LETTERS = ~PIECE_ENDS
LETTERS[[9, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _hashes(column: pa.Array) -> np.ndarray:
    data, at = text_bytes(column)
    powers = Powers()
    return span_hashes(prefix_hashes(data, powers), at[:-1], at[1:], powers)


def _ids(lang: np.ndarray, *words_of: np.ndarray) -> np.ndarray:
    """32-bit numbers of phrases from the hashes of their language and words."""
    number = lang
    for word in words_of:
        number = mix(number * np.uint64(3) + word)
    return (number >> np.uint64(32)).astype(np.int64)


def _holds(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    ids = ids % BITS
    return (bitmap[ids >> 3] >> (ids & 7).astype(np.uint8) & 1).astype(bool)


def _windows(langs: pa.Array, data: np.ndarray, at: np.ndarray, order: int, known: int = 0,
             frequent: np.ndarray | None = None) -> tuple[pa.Table, pa.Array, pa.Array]:
    """Distinct padded windows of a text block with their counts, and the languages and words they number.

    Only windows of more than ``known`` words are returned, which end where a phrase of
    ``known`` words is not in the bitmap ``frequent``.
    """
    data = LOWER[data]
    start, stop, offsets = words(data, at, LETTERS)
    text = pa.LargeStringArray.from_buffers(
        len(start), pa.py_buffer(np.r_[0, np.cumsum(stop - start)]), pa.py_buffer(data[LETTERS[data]]))
    coded, langs = text.dictionary_encode(), langs.dictionary_encode()
    code, names = coded.indices.to_numpy(), coded.dictionary
    row = row_of(offsets)
    lang = langs.indices.to_numpy()[row]
    ends = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[start]
    joined = np.r_[(row[1:] == row[:-1]) & (ends[1:] == ends[:-1]), np.zeros(order, bool)]
    del text, coded, data, start, stop, row, ends
    if known:
        word, tongue, here = _hashes(names), _hashes(langs.dictionary), np.flatnonzero(joined)
        for part in [(0,), (1,)] if known == 1 else [(0, 1)]:
            joined[here] &= _holds(frequent, _ids(tongue[lang[here]], *(word[code[here + k]] for k in part)))
    first = np.flatnonzero(joined) if known else np.arange(len(code))
    columns, goes_on = {"lang": lang[first], "w1": code[first]}, np.ones(len(first), bool)
    padded = np.r_[code, np.zeros(order, code.dtype)]
    for k in range(1, order):
        goes_on = goes_on & joined[first + k - 1]
        columns[f"w{k + 1}"] = np.where(goes_on, padded[first + k], np.int32(len(names)))
    counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
    return counted, langs.dictionary, pa.concat_arrays([names, pa.array([""], pa.large_string())])


def count_phrases(docs: DataFrame, order: int, pairs: Broadcast | None = None) -> DataFrame:
    """``lang``, ``length``, ``phrase`` (array) and ``f``: occurrences of the phrases of up to ``order`` words.

    A row of length 0 has all words of the language.  With the bitmap ``pairs``, only phrases
    of two or more words are counted whose neighbouring words are all in it.
    """
    columns = [f"w{k}" for k in range(1, order + 1)]

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, at in text_blocks(batches, most=BLOCK):
            counted, langs, names = _windows(block["lang"], data, at, order, 2 if pairs else 0, pairs and pairs.value)
            names = names.cast(pa.string())
            yield from pa.table({"lang": langs.take(counted["lang"]), **{c: names.take(counted[c]) for c in columns},
                                 "n": counted["count_all"]}).to_batches(50_000)

    rows = docs.select("lang", "text").mapInArrow(
        window_rows, ", ".join(["lang string", *(f"{c} string" for c in columns), "n long"]))
    rows.createOrReplaceTempView(view := f"windows_{uuid.uuid4().hex}")
    always, summed = columns[:2 if pairs else 0], columns[2 if pairs else 0:]
    sums = docs.sparkSession.sql(
        f"SELECT lang, array({', '.join(columns)}) AS phrase, sum(n) AS f, "
        f"{order}{' - bit_count(grouping_id())' if summed else ''} AS length FROM {view} "
        f"GROUP BY {', '.join(['lang', *always])}{f', ROLLUP({", ".join(summed)})' if summed else ''}")
    docs.sparkSession.catalog.dropTempView(view)
    return (sums.withColumn("phrase", F.slice("phrase", F.lit(1), F.col("length")))
            .where(~F.array_contains("phrase", "")).select("lang", "length", "phrase", "f"))


def _bitmap(spark: SparkSession, ids: DataFrame) -> Broadcast:
    """A bitmap of phrase numbers, put together by Spark."""
    bit = F.col("id") % BITS
    chunks = ids.groupBy(F.floor(bit / CHUNK).alias("chunk")).agg(
        F.bitmap_construct_agg(bit % CHUNK).alias("bits")).toArrow()
    bitmap = np.zeros((BITS // CHUNK, CHUNK // 8), np.uint8)
    for chunk, part in zip(chunks["chunk"].to_pylist(), chunks["bits"].to_pylist()):
        bitmap[chunk] = np.frombuffer(part, np.uint8)
    return spark.sparkContext.broadcast(bitmap.ravel())


def _frequent_pairs(docs: DataFrame, frequent_words: DataFrame, min_count: int) -> Broadcast:
    """A bitmap with all pairs of neighbouring words that occur ``min_count`` times, and a few others.

    Pairs are counted by number; two that share one may pass together, but none is missed.
    """
    def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_ids(*(_hashes(c) for c in b.columns)))], names=["id"])

    ids = frequent_words.select("lang", F.col("phrase")[0].alias("word")).mapInArrow(word_ids, "id long")
    known = _bitmap(docs.sparkSession, ids)

    def pair_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, at in text_blocks(batches, most=BLOCK):
            counted, langs, names = _windows(block["lang"], data, at, 2, 1, known.value)
            word, lang = _hashes(names), _hashes(langs)
            number = _ids(lang[counted["lang"]], *(word[counted[c]] for c in ("w1", "w2")))
            yield pa.RecordBatch.from_arrays([pa.array(number), counted["count_all"].combine_chunks()], names=["id", "n"])

    sums = docs.select("lang", "text").mapInArrow(pair_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return _bitmap(docs.sparkSession, cut_lineage(sums.where(F.col("n") >= min_count).select("id")))


def _joined(words_of: Column) -> Column:
    return F.array_join(words_of, " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP,
                 absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    ``docs`` has ``text`` and ``lang`` (NULL: ``und``).  ASCII letters count as lower case;
    pieces end at ``. , ; : ! ?`` and line ends, words at blanks and tabs.  A phrase of two to
    ``longest`` words that occurs ``a >= min_count`` times is cut where its parts, occurring
    ``l`` and ``r`` times, explain it best; its score is ``1000 a n / (l r)`` for ``n`` words.
    Phrases that occur almost only inside a longer one are left out.  NULL and empty texts
    have no words, repeated rows count each time, and no rows give no phrases.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = cut_lineage(count_phrases(docs, 1).where((F.col("length") == 0) | (F.col("f") >= min_count)))
    totals = single.where("length = 0").select("lang", F.col("f").alias("n"))
    single = single.where("length = 1")
    pairs = _frequent_pairs(docs, single, min_count)
    known = single.union(count_phrases(docs, longest, pairs).where(F.col("f") >= min_count))
    known = cut_lineage(known.withColumn("words", _joined(F.col("phrase"))))
    found = known.where("length > 1")

    inner = found.where("length > 2").select(
        "lang", F.col("f").alias("longer"),
        F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("length") - n + 1), lambda at: _joined(F.slice("phrase", at, n)))))).alias("words"))
    absorbed = inner.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = found.join(absorbed, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("f")))

    cuts = kept.select("lang", "words", "phrase", F.col("f").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "words", "a", "cut", _joined(F.slice("phrase", F.lit(1), F.col("cut"))).alias("left"),
                       _joined(F.slice("phrase", F.col("cut") + 1, F.lit(longest))).alias("right"))
    part = known.select("lang", "words", "f")
    scored = (cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"])
              .join(part.toDF("lang", "right", "r"), ["lang", "right"])
              .join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    scored = scored.withColumns({"over": exact["a"] * exact["n"] * 1000, "under": exact["l"] * exact["r"]})
    best = scored.withColumn("score", F.expr("over div under")).groupBy("lang", "words").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    return best.select("lang", F.col("words").alias("phrase"), "best.*").withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")).where(
        F.col("rank") <= top)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of each language in all documents."""
    found = collocations(read_table(spark, data_dir, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

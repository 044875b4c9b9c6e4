"""Near-duplicate documents by an exact Jaccard join of word shingles over parity sketches.

A document is the set of its distinct shingles of ``SHINGLE`` words.  In a sparse sketch every
shingle's hash is XOR-ed into a cell of its own choice, among so many cells that two shingles
of a document practically never meet; two sketches thus differ in at most as many cells as the
sets have shingles of their own.  Sets that are similar enough therefore agree, by the
pigeonhole principle, in one of the first few cells of either document in any fixed order of
the cells; the order puts cells that many documents share last.  Documents that agree in such
a cell and lie in the same size band are candidates.  A dense bit sketch of each document then
gives a lower bound of the symmetric difference (the Hamming distance), which dismisses most
false candidates, and the rest are compared shingle by shingle.

Equal sets count as one throughout.  In a first round each cell's documents are compared with
one representative per size band; a second round compares what shares a cell but is not yet
connected.  So a group of very many copies costs one comparison each, and no link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.buffers import (Powers, mix, prefix_hashes, row_of, sequence_hashes, span_hashes, text_blocks,
                                    words)
from threadlens.llm.components import components
from threadlens.operators.joins import broadcast_if_small
from threadlens.session import cut_lineage, ship_package
from threadlens.sources.tables import read_table

SHINGLE = 5
# Similarity 3/4: what two sets share is at least 3/7 of the sum of their sizes.
LETTERS = np.ones(256, bool)
LETTERS[[32, *range(9, 14)]] = False

# Representatives that a set is compared with in the first round.
FIRST = 4
# Words of the short sketch by which a join dismisses pairs.
FOLDED = 8
FOLDS = [f"f{k}" for k in range(FOLDED)]
# Bytes by which two documents' shingles are compared; enough for sets of many thousands.
HASH_BYTES = 6

# Documents sampled to learn which shingles are frequent, and the most shingles listed.
SAMPLE = 30_000
FREQUENT = 1 << 20
# Documents of one cell that a task gets before the cell is split, as a share of all.
SPLIT = 500


def shingle_sets(data: np.ndarray, at: np.ndarray, powers: Powers,
                 order=None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every row, sorted within the row, and the row offsets.

    ``order`` may map the hashes to values that sort some of them behind the others.
    """
    start, stop, offsets = words(data, at, LETTERS)
    hashes, offsets = sequence_hashes(span_hashes(prefix_hashes(data, powers, lower=True), start, stop, powers),
                                      offsets, SHINGLE)
    rank = order(hashes) if order else hashes
    rows = row_of(offsets).astype(np.uint16 if len(at) < 1 << 16 else np.int64)
    by_rank = np.argsort(rank)
    place = by_rank[np.argsort(rows[by_rank], kind="stable")]
    hashes, rows = hashes[place], rows[place]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][:len(hashes)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(at)))


def set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per row that depends on its set alone."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes))]
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def bit_sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Per row a parity sketch of 4 to 8 bits for each shingle, its width a power of two."""
    count = np.diff(offsets)
    width = np.left_shift(64, np.maximum(0, np.ceil(np.log2(np.maximum(count, 1) * 4 / 64)))
                          .astype(np.int64))
    base = np.r_[0, np.cumsum(width)]
    bit = np.repeat(base[:-1], count) + (hashes & np.repeat(width - 1, count).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(bit, minlength=base[-1]) & 1 > 0, bitorder="little").tobytes()
    return [packed[a // 8:b // 8] for a, b in zip(base[:-1].tolist(), base[1:].tolist())]


def folded_sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Parity sketches of ``FOLDED`` 64-bit words for every row, one column per word."""
    bits = 64 * FOLDED
    row = row_of(offsets)
    odd = np.bincount(row * bits + (hashes & np.uint64(bits - 1)).astype(np.int64), minlength=(len(offsets) - 1) * bits)
    return [pa.array(x) for x in np.packbits(odd & 1 > 0).view(np.int64).reshape(-1, FOLDED).T]


def hamming(a: bytes, b: bytes) -> int:
    """Differing bits of two parity sketches, the wider folded to the width of the other."""
    x, y = sorted((a, b), key=len)
    wide = int.from_bytes(y, "little")
    size = len(y)
    while size > len(x):
        size //= 2
        wide = (wide >> 8 * size) ^ (wide & ((1 << 8 * size) - 1))
    return (int.from_bytes(x, "little") ^ wide).bit_count()


def _measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``set_id``, ``sketch`` and the short sketch of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block, data, at in text_blocks(batches):
            hashes, offsets = shingle_sets(data, at, powers)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(np.diff(offsets)), pa.array(set_ids(hashes, offsets)),
                 pa.array(bit_sketches(hashes, offsets), pa.binary()), *folded_sketches(hashes, offsets)],
                names=["doc_id", "n", "set_id", "sketch", *FOLDS])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measure, ", ".join(
        [f"doc_id {key}, n long, set_id long, sketch binary", *(f"{f} long" for f in FOLDS)]))


def _frequent_shingles(docs: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that recur in a bounded sample, sorted, and their estimated documents.

    They only decide the order of the cells, so any sample gives the same links.
    """
    share = min(1.0, SAMPLE / max(1, total))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for _, data, at in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, at, powers)[0].view(np.int64))], names=["h"])

    sample = docs.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(3)), F.lit(1_000_003)) < share * 1_000_003)
    found = (sample.select("text").mapInArrow(spread, "h long").groupBy("h").count().where("count > 1")
             .orderBy(F.desc("count")).limit(FREQUENT).toArrow())
    hashes = found["h"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], (found["count"].to_numpy()[order] / share).astype(np.int64)


def _cells(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], most: int) -> DataFrame:
    """The sketch cells by which each distinct set finds its candidates.

    ``place`` counts the cells before it in the order.  A frequent cell is split into ``parts``, so
    that about ``most`` documents at most meet in one task; parts are powers of two, which lets
    the cells of a large group agree on the members of a part.  ``own`` counts the shingles that
    are not known to recur: the original of many copies has fewest and represents them best.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, (known, documents) = Powers(), shared.value
        maybe = np.zeros(1 << 24, bool)
        maybe[known >> np.uint64(40)] = True

        def seen(hashes: np.ndarray) -> np.ndarray:
            out = np.zeros(len(hashes), np.int64)
            some = np.flatnonzero(maybe[hashes >> np.uint64(40)])
            if len(some):
                at = np.minimum(np.searchsorted(known, hashes[some]), len(known) - 1)
                out[some] = np.where(known[at] == hashes[some], documents[at], 0)
            return out

        def rare_first(hashes: np.ndarray) -> np.ndarray:
            return np.log2(seen(hashes) + 1).astype(np.uint64) << np.uint64(58) | hashes >> np.uint64(6)

        for _, data, at in text_blocks(batches):
            hashes, offsets = shingle_sets(data, at, powers, rare_first)
            ids = set_ids(hashes, offsets)
            # Hashes that agree in 58 bits are one cell; the slack below allows for such a pair.
            size = np.diff(offsets)
            first = np.zeros(len(size), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            row = row_of(offsets)
            place = np.arange(len(hashes)) - offsets[row]
            keep = first[row] & (place <= size[row] // 4 + 1)
            own = np.r_[0, np.cumsum(seen(hashes) == 0)]
            own = own[offsets[1:]] - own[offsets[:-1]]
            row, place, cell = row[keep], place[keep], hashes[keep]
            parts = np.left_shift(1, np.ceil(np.log2(np.maximum(seen(cell) / most, 1))).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.view(np.int64)), pa.array((ids[row] % parts).astype(np.int32)),
                 pa.array(parts.astype(np.int32)), pa.array(ids[row]), pa.array(size[row].astype(np.int32)),
                 pa.array(place.astype(np.int32)), pa.array(own[row].astype(np.int32))],
                names=["cell", "part", "parts", "set_id", "n", "place", "own"])

    return docs.select("text").mapInArrow(cells, "cell long, part int, parts int, set_id long, n int, place int, own int")


def _first_round(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of cells that several sets share, and pairs of each set with a representative."""
    group = Window.partitionBy("cell", "part").orderBy("band", "own", "set_id")
    band = F.floor(F.log("n") / F.log(F.lit(4 / 3))).cast("int")
    # A set has a row for every text block with a copy; these rows are neighbours, and one stays.
    rows = (cells.withColumn("band", band).withColumn("before", F.lag("set_id").over(group))
            .where("before is null or before != set_id")
            .withColumn("before", F.lag("set_id").over(group)).withColumn("after", F.lead("set_id").over(group))
            .withColumn("head", F.when(F.coalesce(F.lag("band").over(group) != F.col("band"), F.lit(True)), F.col("set_id"))))
    upto = group.rowsBetween(Window.unboundedPreceding, 0)
    earlier = group.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("rep", F.last("head", True).over(upto))
            .withColumn("last_rep", F.last("head", True).over(earlier))
            .where("parts > 1 or before is not null or after is not null"))
    shared = cut_lineage(rows.select("cell", "parts", "set_id", "n", "place", "own", "band", "rep",
                                     F.when(F.col("head").isNotNull(), F.col("last_rep")).alias("last_rep")))
    heads = shared.where("parts > 1 and rep = set_id").select("cell", "band", "own", "set_id")
    lowest = heads.groupBy("cell", "band").agg(F.min(F.struct("own", "set_id"))["set_id"].alias("rep"))
    pairs = (shared.select(F.col("rep").alias("a"), F.col("set_id").alias("b"))
             .union(shared.where("last_rep is not null").select("last_rep", "set_id"))
             .union(heads.join(lowest, ["cell", "band"]).select("rep", "set_id")))
    # A set of a large group meets many representatives; the lowest few connect it, and
    # the second round looks after what they leave apart.
    order = F.row_number().over(Window.partitionBy("b").orderBy("a"))
    return shared, pairs.where("a != b").distinct().withColumn("order", order).where(f"order <= {FIRST}").drop("order")


def _second_round(shared: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that agree in a cell, can be similar and are not connected so far.

    If the cell is the first they share, the cells behind it are all they can have in common;
    a pair too large for that either is not similar or meets in an earlier cell.  The short
    sketches dismiss pairs within the join, so that few of those that differ leave it.
    """
    rows = (shared.select("cell", "set_id", "n", (F.col("n") - F.col("place") + 1).alias("left"))
            .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    open_cells = (rows.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low != high").select("cell"))
    rows = cut_lineage(rows.join(open_cells, "cell").join(sets.select("set_id", *FOLDS), "set_id"))
    apart = " + ".join(f"bit_count(a.{f} ^ b.{f})" for f in FOLDS)
    a, b = rows.where("7 * left >= 6 * n").alias("a"), rows.alias("b")
    return (a.join(b, F.expr("a.cell = b.cell and a.component != b.component and b.n * 3 <= a.n * 4 "
                             "and 7 * least(a.left, b.left) >= 3 * (a.n + b.n) "
                             f"and 7 * ({apart}) <= a.n + b.n "
                             "and (a.n < b.n or (a.n = b.n and a.set_id < b.set_id))"))
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")))


def _packed(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The leading ``HASH_BYTES`` of every hash, row by row."""
    raw = np.ascontiguousarray(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
    return [raw[a * HASH_BYTES:b * HASH_BYTES] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose sets are similar, after sketch and exact comparison."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))

    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("n_a", "n_b", "sketch_a", "sketch_b")))
            yield batch.select(["a", "b"]).filter(pa.array([7 * hamming(x, y) <= n + m for n, m, x, y in rows], pa.bool_()))

    close = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b")
                        .where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
                        .mapInArrow(may_link, "a long, b long"))
    wanted = close.select("a").union(close.select("b")).distinct().withColumnRenamed("a", "set_id")
    texts = docs.join(broadcast_if_small(cut_lineage(sets.join(wanted, "set_id", "left_semi").select("doc_id"))),
                      "doc_id", "left_semi")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for _, data, at in text_blocks(batches):
            hashes, offsets = shingle_sets(data, at, powers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids(hashes, offsets)),
                 pa.array(_packed(hashes, offsets), pa.binary())], names=["set_id", "shingles"])

    shingles = texts.select("text").mapInArrow(exact, "set_id long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["shingles_a"].to_pylist(), batch["shingles_b"].to_pylist()):
                both = np.sort(np.frombuffer(x + y, f"S{HASH_BYTES}"))
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= 75 * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    named = lambda s: shingles.select(F.col("set_id").alias(s), F.col("shingles").alias(f"shingles_{s}"))
    return cut_lineage(close.join(named("a"), "a").join(named("b"), "b").mapInArrow(compare, "a long, b long"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    The component is the smallest doc_id that links lead to.  A text of fewer words than a
    shingle is one shingle.  A NULL text or one without words has no shingles and stands alone,
    even beside another such text.  Rows that repeat a doc_id are measured each for itself.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    measured = cut_lineage(_measured(docs))
    sets = (measured.where("n > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.min_by("n", "doc_id").alias("n"), F.min_by("sketch", "doc_id").alias("sketch"),
                 *(F.min(f).alias(f) for f in FOLDS)))       # equal sets have equal sketches
    sets = cut_lineage(sets)
    total = measured.count()
    shared, pairs = _first_round(_cells(docs, _frequent_shingles(docs, total), max(1000, total // SPLIT)))
    links = _links(pairs, sets, docs)
    groups = components(links)
    more = _links(_second_round(shared, groups, sets), sets, docs)
    if more.take(1):
        groups = components(links.union(more))
    joined = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id")
    lowest = joined.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    labels = sets.select("set_id", F.col("doc_id").alias("own")).join(
        joined.join(lowest, "component").select("set_id", "lowest"), "set_id", "left").select(
        "set_id", F.coalesce("lowest", "own").alias("component_id"))
    return (measured.join(labels, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each group stays.

    Of rows that repeat a doc_id and its text one stays.
    """
    groups = similar_groups(docs)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("kept_id"), "text")
    return (rows.join(kept, "kept_id", "left_semi").dropDuplicates(["kept_id", "text"]).select("row.*")
            .union(rows.where("kept_id is null").select("row.*")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.75 over five-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"))

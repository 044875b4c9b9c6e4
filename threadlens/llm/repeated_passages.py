"""Removal of passages that an earlier document already holds, by longest previous factors.

Texts are bytes, and a byte goes when some string of ``LENGTH`` bytes around it also starts in
a document with a smaller id.  Putting all suffixes of a corpus in order at once would move
every byte many times, so the corpus is first cut into stretches that can be compared apart:

1. Each string of ``LENGTH`` bytes is represented by its anchor, the ``ANCHOR`` bytes in it with
   the lowest hash.  Neighbouring strings mostly share their anchor and form one stretch;
   equal strings always have equal anchors.
2. Stretches that equal one of an earlier document go as a whole.  Where only the anchor is
   equal, the borders of a passage run through the stretch.
3. For those, the suffixes of all stretches with the same anchor are sorted.  In suffix order
   the longest previous factor of a suffix is shared with the previous or the next suffix of a
   smaller document; the string goes when that factor has ``LENGTH`` bytes.

The stretches of one anchor are compared in one task, which holds about 400 bytes for each that
differs from all others.

NULL and empty texts lose nothing, and nor do rows without an id, which count for no one else
either.  Rows that share an id are never earlier than one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import Powers, mix, prefix_hashes, span_hashes, text_blocks
from threadlens.llm.samples import with_results
from threadlens.session import scratch_path, ship_package
from threadlens.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
CHOICES = LENGTH - ANCHOR + 1
# Text bytes handled at once, and strings whose anchors are chosen at once.
BLOCK_BYTES = 2 << 20
CHOSEN = 1 << 17
# Stretches whose suffixes are sorted together, unless one anchor has more.
SORTED = 20_000

# A place names a stretch by its number within the text, or a run of strings by its start and
# length (then the last bit is set).  A few bits of the text's hash tell rows of the same id
# apart.  Small numbers make small shuffles.
_TEXT_BITS, _COUNT_BITS = 13, 18
# Runs end where a text passes a multiple of this, so that their lengths fit.
_LONGEST = 1 << _COUNT_BITS - 1


def _text_bits(sums: np.ndarray, at: np.ndarray, powers: Powers) -> np.ndarray:
    return (span_hashes(sums, at[:-1], at[1:], powers) >> np.uint64(64 - _TEXT_BITS)).astype(np.int64)


def _place(what: np.ndarray, text: np.ndarray, is_run: int) -> np.ndarray:
    return (what << _TEXT_BITS | text) << 1 | is_run


def _anchors(sums: np.ndarray, powers: Powers) -> np.ndarray:
    """Where the anchor of every string of ``LENGTH`` bytes starts, the leftmost on a tie."""
    anchors = np.empty(max(0, len(sums) - LENGTH), np.int32)
    bits = np.uint64((CHOSEN + CHOICES).bit_length())
    for begin in range(0, len(anchors), CHOSEN):
        size = min(CHOSEN, len(anchors) - begin)
        place = np.arange(size + CHOICES - 1)
        hashes = span_hashes(sums, begin + place, begin + place + ANCHOR, powers)
        lowest = hashes >> bits << bits | place.astype(np.uint64)
        reach = 1
        while reach * 2 <= CHOICES:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        lowest = np.minimum(lowest[:size], lowest[CHOICES - reach:])
        anchors[begin:begin + size] = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64) + begin
    return anchors


def stretches(data: np.ndarray, at: np.ndarray,
              powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, anchor and row of every stretch, and the running hash sums."""
    sums = prefix_hashes(data, powers)
    anchor = _anchors(sums, powers)
    if not len(anchor):
        none = np.zeros(0, np.int64)
        return none, none, none, none, sums
    row = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
    whole = row[:len(anchor)] == row[LENGTH - 1:]
    row = row[:len(anchor)]
    first = np.flatnonzero(whole & np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    count = np.add.reduceat(whole, first, dtype=np.int64) if len(first) else first
    return first, count, anchor[first].astype(np.int64), row[first].astype(np.int64), sums


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch the hashes of its anchor and of all its bytes, the document and the place.

    ``key`` holds half of either hash, ``rest`` the other half of the second.  What repeats a
    smaller document of the same block is settled here: neighbouring stretches become one run
    with a key that is negative and random, so a copied text reaches the next step as one row.
    """
    powers = Powers(BLOCK_BYTES)
    for block, data, at in text_blocks(batches, most=BLOCK_BYTES):
        first, count, anchor, row, sums = stretches(data, at, powers)
        if not len(first):
            continue
        doc = block["doc_id"].cast(pa.int64()).to_numpy()[row]
        number = np.arange(len(first)) - np.searchsorted(row, np.arange(len(block)))[row]
        text = _text_bits(sums, at, powers)[row]
        content = span_hashes(sums, first, first + count + LENGTH - 1, powers)
        key = (span_hashes(sums, anchor, anchor + ANCHOR, powers) >> np.uint64(33) << np.uint64(32)
               | content >> np.uint64(32)).view(np.int64)
        rest = content.astype(np.uint32).view(np.int32)
        order = np.lexsort((doc, rest, key))
        run = np.r_[True, (key[order][1:] != key[order][:-1]) | (rest[order][1:] != rest[order][:-1])]
        settled = np.empty(len(key), bool)
        settled[order] = doc[order] > doc[order][run][np.cumsum(run) - 1]

        start = first - at[row]
        new = np.r_[True, ~settled[:-1] | (row[1:] != row[:-1]) | (start[1:] // _LONGEST != start[:-1] // _LONGEST)]
        head = np.flatnonzero(settled & new)
        length = np.add.reduceat(np.where(settled, count, 0), head) if len(head) else head
        runs = _place(start[head] << _COUNT_BITS | length, text[head], 1)
        away = (mix(runs.view(np.uint64) ^ mix(doc[head].view(np.uint64))) | np.uint64(1 << 63)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[key[~settled], away]), pa.array(np.r_[rest[~settled], np.zeros(len(head), np.int32)]),
             pa.array(np.r_[doc[~settled], doc[head]]),
             pa.array(np.r_[_place(number, text, 0)[~settled], runs])], names=["key", "rest", "doc_id", "place"])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in the order of key and document: stretches to remove, and borders to look into.

    Keeps only the last row between batches, however many rows a key has.
    """
    def marks(doc, place, border):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), pa.array(border)],
                                          names=["doc_id", "place", "border"])

    last_key, last_rest, lowest = np.int64(-1), np.int32(0), np.int64(0)
    held = None                                     # last first-of-its-key row: key, document, place, near
    for batch in batches:
        key, rest, doc, place = (batch[c].to_numpy() for c in ("key", "rest", "doc_id", "place"))
        settled = key < 0
        if settled.any():
            yield marks(doc[settled], place[settled], np.zeros(settled.sum(), bool))
            key, rest, doc, place = key[~settled], rest[~settled], doc[~settled], place[~settled]
        if not len(key):
            continue
        new = np.r_[key[0] != last_key or rest[0] != last_rest, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1])]
        least = np.r_[lowest, doc[new]][np.cumsum(new)]
        gone = doc > least
        yield marks(doc[gone], place[gone], np.zeros(gone.sum(), bool))
        last_key, last_rest, lowest = key[-1], rest[-1], least[-1]
        heads = ~gone                               # a document may hold the same stretch repeatedly
        k, d, p = key[heads], doc[heads], place[heads]
        if held is not None:
            k, d, p = np.r_[held[0], k], np.r_[held[1], d], np.r_[held[2], p]
        if not len(k):
            continue
        same = (k[1:] >> 32) == (k[:-1] >> 32)
        near = np.r_[held[3] if held is not None else False, same] | np.r_[same, False]
        held = k[-1:], d[-1:], p[-1:], bool(near[-1])
        yield marks(d[:-1][near[:-1]], p[:-1][near[:-1]], np.ones(near[:-1].sum(), bool))
    if held is not None and held[3]:
        yield marks(held[1], held[2], np.ones(1, bool))


def _own_places(block: pa.RecordBatch, name: str, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places listed in column ``name`` that belong to the row's own text, and their rows."""
    lists = block[name]
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    place, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(block)), counts)
    own = place >> 1 & (1 << _TEXT_BITS) - 1 == text[row]
    return place[own], row[own]


def _border_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of border stretches, where they start in the text, and where and what their anchor is."""
    powers = Powers(BLOCK_BYTES)
    for block, data, at in text_blocks(batches, most=BLOCK_BYTES):
        first, count, anchor, owner, sums = stretches(data, at, powers)
        text = _text_bits(sums, at, powers)
        place, row = _own_places(block, "borders", text)
        k = np.searchsorted(owner, row) + (place >> 1 + _TEXT_BITS)
        start, stop, anchor = first[k], first[k] + count[k] + LENGTH - 1, anchor[k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(span_hashes(sums, anchor, anchor + ANCHOR, powers).view(np.int64)),
             block["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(start - at[row]), pa.array(text[row]),
             pa.array((anchor - start).astype(np.int32)),
             pa.array([data[a:b].tobytes() for a, b in zip(start.tolist(), stop.tolist())], pa.binary())],
            names=["anchor", "doc_id", "start", "text_bits", "lead", "bytes"])


def smaller_before(values: np.ndarray) -> np.ndarray:
    """The nearest place before each value that holds a smaller one, or -1."""
    lowest = [values]                               # over 1, 2, 4, ... places up to each
    while 1 << len(lowest) <= len(values):
        reach = 1 << len(lowest) - 1
        lowest.append(np.r_[lowest[-1][:reach], np.minimum(lowest[-1][reach:], lowest[-1][:-reach])])
    place = np.arange(len(values)) - 1
    for k in reversed(range(len(lowest))):
        none = (place >= 0) & (lowest[k][place] >= values)
        place = np.maximum(place - (none.astype(np.int64) << k), -1)
    return place


def previous_factors(suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For suffixes in order (a row of bytes each), the longest start shared with a smaller document's."""
    longest = np.zeros(len(docs), np.int64)
    behind = len(docs) - 1 - smaller_before(docs[::-1])[::-1]
    for near in (smaller_before(docs), np.where(behind < len(docs), behind, -1)):
        some = np.flatnonzero(near >= 0)
        differs = suffixes[some] != suffixes[near[some]]
        shared = np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])
        longest[some] = np.maximum(longest[some], shared)
    return longest


def earlier_strings(data: np.ndarray, begin: np.ndarray, count: np.ndarray, lead: np.ndarray,
                    docs: np.ndarray) -> np.ndarray:
    """Which strings of each stretch (a row of ``CHOICES``) a smaller document holds too.

    Stretch i has ``count[i]`` strings from ``begin[i]`` in ``data`` on and its anchor ``lead[i]``
    bytes behind.  Equal strings have their anchor at the same distance, so the suffixes of each
    distance are sorted by themselves.
    """
    found = np.zeros((len(docs), CHOICES), bool)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for distance in range(CHOICES):
        string = lead - distance
        here = np.flatnonzero((string >= 0) & (string < count))
        if len(here) < 2:
            continue
        suffixes = np.ascontiguousarray(strings[begin[here] + string[here]])
        # Equal widths without end marks: bytes compare like the strings, zero bytes included.
        order = np.argsort(suffixes.view(f"S{LENGTH}").ravel(), kind="stable")
        ordered = suffixes[order].view(f"V{LENGTH}").ravel()
        same = ordered[1:] == ordered[:-1]
        # Without an equal neighbour no factor is long enough.
        order = order[np.r_[False, same] | np.r_[same, False]]
        here = here[order]
        long = previous_factors(suffixes[order], docs[here]) >= LENGTH
        found[here[long], string[here[long]]] = True
    return found


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of strings to remove within border stretches, as places; anchors arrive in order."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        doc, start, text, lead = (table[c].to_numpy() for c in ("doc_id", "start", "text_bits", "lead"))
        size = pc.binary_length(table["bytes"]).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(x for part in table["bytes"].chunks for x in part.to_pylist()), np.uint8)
        found = earlier_strings(data, np.cumsum(size) - size, size - LENGTH + 1, lead, doc)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        stretch, string = np.nonzero(edge > 0)
        length = np.nonzero(edge < 0)[1] - string
        places = _place(start[stretch] + string << _COUNT_BITS | length, text[stretch], 1)
        return pa.RecordBatch.from_arrays([pa.array(doc[stretch]), pa.array(places)], names=["doc_id", "place"])

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting is not None else table
        if len(waiting) >= SORTED and waiting["anchor"][0] != waiting["anchor"][-1]:
            anchors = waiting["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1], "left"))
            yield compare(waiting.slice(0, cut))
            waiting = waiting.slice(cut)
    if waiting is not None and len(waiting):
        yield compare(waiting)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``docs`` has an integer ``doc_id`` and ``text``; ``n_spans`` counts the removed runs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where("doc_id is not null")
    rows = known.select("doc_id", "text").mapInArrow(_anchored, "key long, rest int, doc_id long, place long")
    marks = (rows.repartition(F.shiftright("key", 32)).sortWithinPartitions("key", "rest", "doc_id")
             .mapInArrow(_marked, "doc_id long, place long, border boolean"))
    path = scratch_path(spark, "passages")
    marks.write.parquet(path)
    marks = spark.read.parquet(path)

    borders = marks.where("border").groupBy("doc_id").agg(F.collect_list("place").alias("borders"))
    # Both joins below take the texts from the same exchange.
    found = (known.select("doc_id", "text").join(borders, "doc_id").mapInArrow(
        _border_strings, "anchor long, doc_id long, start long, text_bits long, lead int, bytes binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_covered, "doc_id long, place long"))
    removed = (marks.where("not border").select("doc_id", "place").union(found)
               .groupBy("doc_id").agg(F.collect_list("place").alias("_places")))

    kept, schema = with_results(docs, "kept binary, n_bytes long, n_removed long, n_spans long")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BLOCK_BYTES)
        for block, data, at in text_blocks(batches, most=BLOCK_BYTES):
            first, count, _, owner, sums = stretches(data, at, powers)
            place, row = _own_places(block, "_places", _text_bits(sums, at, powers))
            what, is_run = place >> 1 + _TEXT_BITS, place & 1 > 0
            k = (np.searchsorted(owner, row) + what)[~is_run]
            start, length = at[row] + (what >> _COUNT_BITS), what & (1 << _COUNT_BITS) - 1
            start[~is_run], length[~is_run] = first[k], count[k]
            stop = start + length + LENGTH - 1
            gone = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1))[:-1] > 0
            begins = gone & ~np.r_[False, gone[:-1]]
            inner = at[1:-1][at[1:-1] < len(data)]
            begins[inner] = gone[inner]
            totals = [np.r_[0, np.cumsum(x)] for x in (gone, begins)]
            n_removed, n_spans = (t[at[1:]] - t[at[:-1]] for t in totals)
            left = data[~gone].tobytes()
            edge = (at - totals[0][at]).tolist()
            yield pa.RecordBatch.from_arrays(
                [block[c] for c in kept] + [pa.array([left[a:b] for a, b in zip(edge[:-1], edge[1:])], pa.binary()),
                                            pa.array(np.diff(at)), pa.array(n_removed), pa.array(n_spans)],
                names=schema.names)

    nowhere = docs.where("doc_id is null").withColumn("_places", F.lit(None).cast("array<long>"))
    return known.join(removed, "doc_id", "left").select(*docs.columns, "_places").union(nowhere).mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of earlier ones, as sizes and a digest of what is left."""
    docs = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

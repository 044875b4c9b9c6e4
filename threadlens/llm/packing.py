"""Packing of tokenised documents into training sequences of balanced attention cost.

A sequence of ``length`` tokens costs more the longer its documents are, because attention
is quadratic within a document.  Documents longer than a sequence give off full sequences
first.  What remains is assigned in descending length, each piece to the sequence of lowest
estimated cost (linear plus quadratic in the piece lengths) that still has room for it;
when no sequence has, the piece is cut to fill the one with most room.

Every task packs the documents of its own partition, block by block, so nothing is shuffled
and memory is bounded by one block.  The tokens left over at the end of a block fill shorter
sequences whose lengths are powers of two, so that no padding is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import text_blocks
from threadlens.llm.tokens import TokenEncoder
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

LENGTH = 2048
END_ID = 1
BLOCK = 16 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(sizes: np.ndarray, length: int = LENGTH, linear: float = 1.0,
           quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Cuts and places documents of ``sizes`` tokens: (document, start, length, sequence, offset)."""
    full = sizes // length
    placed = [(int(d), k * length, length, 0, 0) for d in np.flatnonzero(full) for k in range(full[d])]
    placed = [(d, start, n, seq, 0) for seq, (d, start, n, _, _) in enumerate(placed)]
    rest = sizes - full * length
    left = int(rest.sum())
    tail = left % length
    room = np.array([length] * (left // length) + [1 << b for b in range(length.bit_length(), -1, -1) if tail >> b & 1])
    size, cost, first = room.copy(), np.zeros(len(room)), len(placed)
    for d in np.argsort(-rest, kind="stable"):
        start, n = int(full[d]) * length, int(rest[d])
        while n:
            fits = room >= n
            seq = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            part = min(n, int(room[seq]))
            placed.append((int(d), start, part, first + seq, int(size[seq] - room[seq])))
            room[seq] -= part
            cost[seq] += linear * part + quadratic * part * part
            start, n = start + part, n - part
    return placed


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of the documents (``doc_id``, ``text``) and their places in sequences.

    One row per piece: the tokens of its document before it, its own length, its ids as
    little-endian 32-bit integers, the document's tokens, the sequence and the place there.
    A NULL or empty text is the end token alone; repeated rows are packed each for itself.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = TokenEncoder(tokenizer_dir), TaskContext.get().partitionId() << 32
        for block, _, _ in text_blocks(batches, most=BLOCK):
            ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(block["text"])]
            sizes = np.array([len(x) for x in ids])
            doc, start, n, seq, offset = np.array(assign(sizes, length), np.int64).T
            cut = [ids[d][s:s + k].astype("<u4").tobytes() for d, s, k in zip(doc, start, n)]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].cast(pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(n),
                 pa.array(cut, pa.binary()), pa.array(sizes[doc]), pa.array(seq + sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(seq.max()) + 1

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens, with a checksum per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

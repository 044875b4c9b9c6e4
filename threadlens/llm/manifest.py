"""A Merkle manifest of a dataset: one digest for all rows and a proof for each of them.

Every row is a leaf with the SHA-256 digest of its fields.  Per language, in the order of the
key, runs of two nodes become one until one is left; the same joins the languages to the root.

The trees are built by time-forward processing.  A node is labelled by its group and its
place; its digest is a message to the node above it.  Spark's sorted shuffle is the external
priority queue that delivers the messages of one block of places together and in order.  A
block of 1024 places climbs ten levels at once, so three rounds serve a billion rows.  A
reversed sweep sends the rest of the proof from every block to the nodes below it.

A proof is a text of steps from the leaf to the root, parted by commas: ``<`` or ``>`` with the
digest of the sibling on that side, or ``-`` where a node has none and is hashed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.samples import remainder
from threadlens.session import cut_lineage, ship_package
from threadlens.sources.tables import read_table

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
LEVELS = 10


def digest_of(*fields: Column) -> Column:
    """SHA-256 over the fields, each as its length in bytes and its value, NULL as a dash."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _with_columns(rows: DataFrame, **types: str) -> T.StructType:
    added = T._parse_datatype_string(", ".join(f"{name} {kind}" for name, kind in types.items()))
    return T.StructType([*rows.schema, *added])


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, their number from 0 within ``tree`` in the given order.

    The rows are spread by ranges and counted where they are.  The driver gets one row per
    partition, from which it tells how many rows of its first tree lie in earlier ones.
    """
    keys = ["tree", *order, "_spread"]      # equal rows may lie in several partitions
    rows = nodes.withColumn("_spread", F.rand(7))
    rows = cut_lineage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_spread"))
    counts = rows.groupBy(F.spark_partition_id().alias("part"), "tree").count()
    edges = counts.groupBy("part").agg(F.min(F.struct("tree", "count")).alias("first"),
                                       F.max(F.struct("tree", "count")).alias("last"))
    begin, tree, total = {}, None, 0
    for part in sorted(edges.collect()):
        begin[part["part"]] = total if part["first"]["tree"] == tree else 0
        total = part["last"]["count"] + (begin[part["part"]] if part["first"]["tree"] == part["last"]["tree"] else 0)
        tree = part["last"]["tree"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, following = None, begin.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            runs = batch["tree"].dictionary_encode()
            code = runs.indices.to_numpy()
            start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]]) if len(code) else np.zeros(0, np.int64)
            place = np.arange(len(code)) - np.repeat(start, np.diff(np.r_[start, len(code)]))
            if len(code):
                if tree is None or runs[0].as_py() == tree:
                    place[:start[1] if len(start) > 1 else len(code)] += following
                tree, following = runs[len(code) - 1].as_py(), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "place"])

    return rows.mapInArrow(number, _with_columns(rows, place="long"))


def _lifted(digest: str, height: int, level: int) -> tuple[str, list[str]]:
    """A node without siblings up to ``level``, and the steps to there."""
    for _ in range(level - height):
        digest = _hash(digest)
    return digest, ["-"] * (level - height)


def _block(nodes: pa.Table, level: int) -> tuple[pa.Table, list[list[str]], list[list[str]]]:
    """The nodes of a block in order, the steps that lift each to ``level`` and all levels above.

    The only node of a tree is not lifted.
    """
    nodes = nodes.sort_by("place")
    digests, heights = nodes["digest"].to_pylist(), nodes["height"].to_pylist()
    if nodes["place"][-1].as_py() == 0:
        return nodes, [[]], [digests]
    lifted = [_lifted(d, h, level) for d, h in zip(digests, heights)]
    levels = [[d for d, _ in lifted]]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return nodes, [steps for _, steps in lifted], levels


def _top_of_block(level: int) -> Callable[[pa.Table], pa.Table]:
    """The last node of each block of nodes at ``level``, for the round above."""
    def top(block: pa.Table) -> pa.Table:
        nodes, _, levels = _block(block, level)
        height = nodes["height"][0].as_py() if nodes["place"][-1].as_py() == 0 else level + len(levels) - 1
        return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "digest": levels[-1],
                         "height": pa.array([height], pa.int32())})
    return top


def _proofs_of_block(level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nodes of each block with their proofs, from the proof of the node above the block."""
    def deliver(block: pa.Table, message: pa.Table) -> pa.Table:
        nodes, lifts, levels = _block(block, level)
        rest, proofs = message["proof"][0].as_py(), []
        for at, steps in enumerate(lifts):
            for below in levels[:-1]:
                other = at ^ 1
                steps.append("-" if other >= len(below) else f"{'<>'[other > at]}{below[other]}")
                at >>= 1
            proofs.append(",".join(steps + [rest] if rest else steps))
        subroot = pa.array(message["subroot"].to_pylist() * len(nodes), pa.string())
        return nodes.append_column("proof", pa.array(proofs, pa.string())).append_column("subroot", subroot)
    return deliver


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all rounds, from the given ones (``tree``, ``place``, ``digest``) to one per tree."""
    rounds = [cut_lineage(nodes.withColumns({"height": F.lit(0), "block": F.shiftright("place", LEVELS)}))]
    while rounds[-1].where("place > 0").limit(1).count():
        above = rounds[-1].groupBy("tree", "block").applyInArrow(
            _top_of_block(LEVELS * (len(rounds) - 1)), "tree string, place long, digest string, height int")
        rounds.append(cut_lineage(above.withColumn("block", F.shiftright("place", LEVELS))))
    return rounds


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first nodes of ``rounds`` with ``proof`` and ``subroot``, from those of the ``tops``.

    ``tops`` has ``tree``, ``place``, ``proof`` and ``subroot`` for every last node.
    """
    if len(rounds) == 1:
        return rounds[0].join(tops.select("tree", "proof", "subroot"), "tree")
    sent = tops
    for k in range(len(rounds) - 2, -1, -1):
        messages = sent.select("tree", F.col("place").alias("block"), "proof", "subroot")
        sent = rounds[k].groupBy("tree", "block").cogroup(messages.groupBy("tree", "block")).applyInArrow(
            _proofs_of_block(LEVELS * k), _with_columns(rounds[k], proof="string", subroot="string"))
    return sent


def build_manifest(docs: DataFrame, fields: list[str], tree: str, key: str, **others: Column) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row, and ``others`` as named.

    A leaf digests ``fields`` in their order.  Rows with equal ``tree`` (NULL is one too) form
    a tree in the order of ``key``, NULL first; rows with equal keys follow their digests, and
    equal rows are leaves of their own.  Further columns are ignored, whatever their names.
    No rows give no manifest.
    """
    ship_package(docs.sparkSession)
    leaves = cut_lineage(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), digest_of(*(docs[f] for f in fields)).alias("digest"),
        F.struct(F.lit(0), *(c.alias(n) for n, c in others.items())).alias("others")))
    trees = climb(numbered(leaves, ["key", "digest"]))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    joined = climb(numbered(subroots, ["of"]))
    root = joined[-1].select("digest").first()
    top = joined[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"))
    tops = descend(joined, top).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                                       F.col("digest").alias("subroot"))
    found = descend(trees, cut_lineage(tops))
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot",
                        F.lit(root and root["digest"]).cast("string").alias("root"), "proof",
                        *(F.col("others")[n].alias(n) for n in others))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by the steps of ``proof``."""
    def step(digest: Column, step: Column) -> Column:
        other = F.substr(step, F.lit(2))
        joined = (F.when(F.startswith(step, F.lit("<")), F.concat(other, digest))
                  .when(F.startswith(step, F.lit(">")), F.concat(digest, other)).otherwise(digest))
        return F.sha2(joined.cast("binary"), 256)

    return F.when(proof == "", leaf).otherwise(F.aggregate(F.split(proof, ","), leaf, step))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether each still verifies after a trial change.

    In every seventh document, chosen by a checksum of its number, ``n_chars`` is raised by one
    before its leaf is folded with the proof of the original.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.when(remainder("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    tampered = digest_of(*(changed if f == "n_chars" else F.col(f) for f in FIELDS))
    rows = build_manifest(docs, FIELDS, "lang", "doc_id", tampered=tampered)
    siblings = F.regexp_replace("proof", "[-<>,]", "")
    rows = rows.withColumn("folded_root", fold_proof(F.col("tampered"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

"""The manifest against trees built row by row, over small blocks so that several rounds run."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from threadlens.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0]


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    return [(k, lang, f"text é {k % 5}" if k % 7 else None) for lang, n in sizes.items() for k in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 5, None: 1}, {None: 4, "": 3, "en": 37, "é": 16, "z": 17}])
def test_roots_and_proofs(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("clash"))
    changed = manifest.digest_of(F.col("doc_id") + 1, F.col("lang"), F.col("text"))
    built = manifest.build_manifest(docs, FIELDS, "lang", "doc_id", changed=changed)
    found = built.withColumns({"folded": manifest.fold_proof(F.col("leaf"), F.col("proof")),
                               "other": manifest.fold_proof(F.col("changed"), F.col("proof"))}).collect()

    leaves = defaultdict(list)
    for row in rows:
        leaves[row[1]].append(leaf(*row))
    subroots = {lang: tree(leaves[lang]) for lang in sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))}
    root = tree(list(subroots.values()))
    assert sorted(r["leaf"] for r in found) == sorted(x for part in leaves.values() for x in part)
    assert {r["subroot"] for r in found} == set(subroots.values())
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}
    assert root not in {r["other"] for r in found}


def test_equal_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, None, None)] * 3 + [(1, None, "")] * 2, "doc_id long, lang string, text string")
    found = manifest.build_manifest(docs, FIELDS, "lang", "doc_id").collect()
    assert len(found) == 5
    assert {r["root"] for r in found} == {tree([leaf(None, None, None)] * 3 + [leaf(1, None, "")] * 2)}
    assert manifest.build_manifest(docs.limit(0), FIELDS, "lang", "doc_id").count() == 0


def test_every_seventh_document_is_changed(spark, small_dir):
    found = manifest.document_manifest(spark, small_dir).toPandas()
    assert found["root"].nunique() == 1
    assert 0.05 < 1 - found["verified"].mean() < 0.25
    assert (found["folded_root"] == found["root"]).equals(found["verified"])

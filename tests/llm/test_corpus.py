from __future__ import annotations

import os
import re

import numpy as np
import pytest

import corpus_pipeline
from samples import SCHEMA, documents, prose
from threadlens.llm import decontaminate
from threadlens.llm.decontaminate import find_leaks, remove_leaks
from threadlens.llm.nearest import nearest_vectors
from threadlens.llm.packing import pack_documents

BENCHMARK = [(1, prose(3, 30)), (2, "one"), (3, None), (4, prose(2, 120)), (4, "A, b c"), (5, ""), (10, prose(3, 12))]


def leaks(text, window=10):
    """Words, words hit and items, by comparing every window with every other."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, items = words(text), set(), set()
    for item, other in BENCHMARK:
        other = words(other)
        n = min(window, len(other))
        for k in range(len(other) - n + 1 if n else 0):
            for i in range(len(own) - n + 1):
                if own[i:i + n] == other[k:k + n]:
                    hit |= set(range(i, i + n))
                    items.add(str(item))
    return len(own), len(hit), sorted(items)


@pytest.mark.parametrize("pass_chars", [1_000_000, 300])
def test_leaks_equal_a_plain_search(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(decontaminate, "PASS_CHARS", pass_chars)
    rows = [(k, t) for k, (_, t) in enumerate(documents()) if len(t or "") < 5000]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: (r["leak_words"], r["leak_hits"], r["leak_items"])
             for r in find_leaks(df, spark.createDataFrame(BENCHMARK, "item_id long, text string")).collect()}
    assert found == {k: leaks(t) for k, t in rows}
    kept = remove_leaks(df, spark.createDataFrame(BENCHMARK, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {k for k, t in rows if not leaks(t)[1]}


def test_leaks_in_repetitive_texts(spark):
    items = spark.createDataFrame([("r", "so " * 1000), ("s", "other words")], "item_id string, text string")
    df = spark.createDataFrame([(1, "so " * 200_000), (2, "so " * 9)], SCHEMA)
    found = {r["doc_id"]: (r["leak_words"], r["leak_hits"], r["leak_items"]) for r in find_leaks(df, items).collect()}
    assert found == {1: (200_000, 200_000, ["r"]), 2: (9, 0, [])}
    assert find_leaks(df.where("false"), items).count() == 0 and remove_leaks(df, items.where("false")).count() == 2


def test_packing_gives_back_every_token(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [t for _, t in documents()] + ["two  blanks", " edge ", "<|endoftext|> a<|endoftext|>b", "don't 12\n\n x"]
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    pieces = pack_documents(df, folder).toPandas().sort_values(["doc_id", "start"])
    for doc, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == plain.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert (own["doc_tokens"] == len(ids)).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        size = int(own["length"].sum())
        assert size <= 2048 and size & (size - 1) == 0
    assert pack_documents(df.where("false"), folder).count() == 0


def test_nearest_vectors_against_all(spark):
    pick = np.random.default_rng(4)
    x = pick.normal(size=(40, 8))[pick.integers(0, 40, 7000)] + 0.3 * pick.normal(size=(7000, 8))
    x[100:160] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(9000, None), (9050, [0.0] * 8), (9100, [float("nan")] * 8), (9150, [1.0] * 3), (9200, [None] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, "vec_id % 50 = 0").toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        likeness = np.round(unit @ unit[query], 12)
        likeness[query] = -2
        best = np.lexsort((np.arange(len(x)), -likeness))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        np.testing.assert_allclose(own["score"], likeness[own["vec_id"]], atol=1e-9)
        if query in (100, 150):
            assert own.sort_values("rank")["vec_id"].tolist() == [k for k in range(100, 107) if k != query][:5]
    assert found["query_id"].nunique() == 140 and hits >= 0.9 * 5 * 140
    assert nearest_vectors(df.where("vec_id >= 9000"), "true").count() == 0


def test_pipeline_on_odd_documents(spark, odd_dir):
    docs = corpus_pipeline.read_table(spark, odd_dir, "documents")
    before = docs.count()
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0 < out.select("doc_id").distinct().count() <= before
    assert out.agg({"length": "max"}).first()[0] <= 2048

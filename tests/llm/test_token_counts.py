"""Token totals against encoding every text whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from samples import SCHEMA, documents
from tokenizers import Tokenizer

from threadlens.llm import token_counts

ODD = ["<|endoftext|>", "a<|startoftext|>b <|endoftext|> c", "don't  stop,\tnow\r\nor\x0bnever\x0c!", "é ́x",
       "no break wide　space", "ΟΔΟΣ ΣΑΣ", "x" * 3000, "12345 3.14", " ", "漢字 かな 😀😀"]


def whole(texts: list[str | None]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_whole_encodings(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SHARE", 50)
    rows = documents() + [(100 + k, t) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_tokens", F.lit("clash")).repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    found = token_counts.count_tokens(docs, path).collect()
    expected = zip([t for _, t in rows], whole([t for _, t in rows]))
    assert sorted((r["text"] or "", r["n_bytes"], r["n_tokens"]) for r in found) == sorted(
        (t or "", len((t or "").encode()), n) for t, n in expected)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_full_cache_keeps_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ROWS", 3)
    lengths = token_counts.TokenLengths(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    for words in (["river", "stone"], ["river", "clouds", "papers,"], ["stone", "river", "y" * 60]):
        assert lengths.of(words) == whole(words)


def test_document_query(spark, small_dir):
    found = token_counts.document_tokens(spark, small_dir).toPandas().sort_values("doc_id")
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).toPandas().sort_values("doc_id")
    assert found["n_tokens"].tolist() == whole(docs["text"].tolist())
    assert (found["over_limit"] == (found["n_tokens"] > 2048)).all()

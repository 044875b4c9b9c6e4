"""Salted lookup joins give the same rows as a plain join, hot keys included."""

from __future__ import annotations

import pytest

from threadlens.operators.joins import detect_hot_keys, lookup_join


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_equals_plain_join(spark, how):
    # Made-up rows: one key holds most of them, one key has no table row, one key is NULL.
    rows = [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, "absent"), (1001, None)]
    left = spark.createDataFrame(rows, "rid int, key string")
    table = spark.createDataFrame([("hot", 1.5), ("k0", 2.0), ("k3", 3.0)], "tkey string, v double")
    plain = sorted(tuple(r) for r in left.join(table, left["key"] == table["tkey"], how).collect())
    salted = lookup_join(left, table, "key", "tkey", how=how, hot_keys=["hot", "k0"], salts=5).collect()
    assert sorted(tuple(r) for r in salted) == plain
    spark.conf.set("threadlens.skew.hotKeyRows", "50")
    try:
        assert detect_hot_keys(left, "key") == ["hot"]
        detected = lookup_join(left, table, "key", "tkey", how=how, detect_hot=True, salts=4).collect()
        assert sorted(tuple(r) for r in detected) == plain
    finally:
        spark.conf.unset("threadlens.skew.hotKeyRows")

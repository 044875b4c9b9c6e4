from __future__ import annotations

import random
from collections import Counter

import pytest

from samples import SCHEMA, documents, prose
from threadlens.llm import near_duplicates
from threadlens.llm.components import components
from threadlens.llm.near_duplicates import bit_sketches, hamming, keep_one_of_each_group, similar_groups
from threadlens.llm.repeated_passages import remove_repeated


def family(seed, copies):
    """Copies of one text with a few words changed each, some of them far from each other."""
    pick, base = random.Random(seed), prose(seed, 90).split()
    for _ in range(copies):
        text = list(base)
        for _ in range(pick.randrange(5)):
            text[pick.randrange(90)] = f"new{pick.randrange(1000)}"
        yield " ".join(text[pick.randrange(12):])


def similar_by_pairs(rows):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    sets = []
    for _, text in rows:
        words = [w for w in lower(text).replace("\n", " ").replace("\t", " ").split(" ") if w]
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                group[top(i)] = top(j)
    low = {}
    for k, (doc, _) in enumerate(rows):
        low[top(k)] = min(doc, low.get(top(k), doc))
    return Counter((doc, len(sets[k]), low[top(k)]) for k, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("split", [500, 1])
def test_groups_equal_all_pairs(spark, monkeypatch, split):
    rows = [r for r in documents() if r[0] is not None]
    rows += [(1000 + k, t) for k, t in enumerate(t for seed in (50, 51, 52) for t in family(seed, 25))]
    monkeypatch.setattr(near_duplicates, "SPLIT", split)
    found = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter(tuple(r) for r in found) == similar_by_pairs(rows)


def test_copies_in_different_partitions_link_their_variants(spark):
    base = prose(60, 134)
    variants = [(k, base + " " + " ".join(f"own{k}x{i}" for i in range(35))) for k in (2, 3, 4)]
    rows = [(1, base), *variants, (5, base)]
    found = similar_groups(spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), SCHEMA)).collect()
    assert Counter(tuple(r) for r in found) == similar_by_pairs(rows)
    assert {r["component_id"] for r in found} == {1}


def test_one_of_each_group_stays(spark):
    rows = [(*r, "a") for r in documents()]
    df = spark.createDataFrame(rows, SCHEMA + ", kept_id string")
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    assert ids.count(4) == 1 and not {10, 11, 12} & set(ids) and {40, 41, 42} <= set(ids)
    assert similar_groups(df.where("false")).count() == 0


def test_sketch_distance_is_a_lower_bound():
    import numpy as np
    pick = np.random.default_rng(3)
    for size in (3, 40, 700):
        pool = pick.integers(0, 2**63, size * 2, dtype=np.uint64)
        a, b = np.sort(pool[:size]), np.sort(pool[size // 2:size // 2 + size + size // 4])
        x, y = bit_sketches(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]))
        assert hamming(x, y) <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (100, 102), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def without_repeats(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(doc, first.get(data[k:k + 50], doc))
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < doc:
                gone[k:k + 50] = b"\1" * 50
        yield doc, bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), bytes(b"\0" + gone).count(b"\0\1")


def test_repeated_passages_equal_all_strings(spark):
    pick = random.Random(8)
    rows = [r for r in documents() if r[0] is not None]
    source = prose(9, 200)
    for k in range(40):
        a = pick.randrange(len(source) - 200)
        rows.append((pick.randrange(60, 90), prose(k, 8) + source[a:a + pick.randrange(30, 120)] + prose(k + 50, 8)))
    df = spark.createDataFrame([*rows, (None, source)], SCHEMA).repartition(6)
    found = remove_repeated(df).where("doc_id is not null").collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) \
        == Counter(without_repeats(rows))
    assert remove_repeated(df).where("doc_id is null").first()["n_removed"] == 0
    assert remove_repeated(df.where("false")).count() == 0


def test_previous_factors_equal_a_plain_search():
    import numpy as np
    from threadlens.llm.repeated_passages import previous_factors, smaller_before
    pick = np.random.default_rng(5)
    for size in (1, 2, 3, 40, 129):
        docs = pick.integers(0, 12, size)
        before = [max((j for j in range(i) if docs[j] < docs[i]), default=-1) for i in range(size)]
        assert smaller_before(docs).tolist() == before
        suffixes = pick.integers(0, 2, (size, 6)).astype(np.uint8)
        suffixes = suffixes[np.lexsort(suffixes.T[::-1])]
        shared = lambda a, b: next((k for k in range(6) if a[k] != b[k]), 6)
        longest = [max((shared(suffixes[i], suffixes[j]) for j in range(size) if docs[j] < docs[i]), default=0)
                   for i in range(size)]
        assert previous_factors(suffixes, docs).tolist() == longest


def test_long_copies_in_one_block_go_as_runs(spark):
    text = prose(70, 30_000)
    rows = [(1, text), (2, "ahead " + text[:200_000] + " between " + text[210_000:]), (3, prose(71, 50)), (4, text)]
    found = remove_repeated(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) \
        == Counter(without_repeats(rows))


def test_anchors_do_not_depend_on_how_many_are_chosen_at_once(monkeypatch):
    import numpy as np
    from threadlens.llm import repeated_passages
    from threadlens.llm.buffers import Powers
    texts = [t.encode() for _, t in documents() if t]
    data, at = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    whole = repeated_passages.stretches(data, at, Powers())
    monkeypatch.setattr(repeated_passages, "CHOSEN", 100)
    assert all((a == b).all() for a, b in zip(whole, repeated_passages.stretches(data, at, Powers())))

"""Phrases and scores against a count of all n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from threadlens.llm.collocations import collocations

SCHEMA = "text string, lang string, f string"


def brute_force(rows: list[tuple], min_count: int, longest: int, top: int, percent: int) -> list[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), []
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= percent * f[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - inner:
            score, cut = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -score)
                  for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def texts() -> list[tuple]:
    pick = random.Random(5)
    words = ["New", "york", "the", "é", "漢字", "of", "a", "Big", "apple", "\x00x"]
    line = "the big apple of new york"
    rows = [(" ".join(pick.choice(words) + pick.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(60)),
             pick.choice(["en", "en", "fr", None, "und"]), "clash") for _ in range(40)]
    return rows + [(f"{line}. {line.upper()}", "en", None)] * 9 + [(None, "en", None), ("", None, None), ("a " * 50, "fr", "")]


@pytest.mark.parametrize("min_count,longest,top,percent", [(3, 5, 2000, 100), (8, 3, 7, 60), (2, 2, 50, 100)])
def test_equal_to_counting_all_phrases(spark, min_count, longest, top, percent):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = collocations(docs, min_count, longest, top, percent)
    assert sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()) == (
        brute_force(rows, min_count, longest, top, percent))


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0

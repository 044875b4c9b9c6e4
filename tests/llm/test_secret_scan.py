from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from samples import SCHEMA, documents
from threadlens.llm.secret_scan import remove_secrets, secret_spans

# Credentials made up for the tests.
KEY = "AKIA" + "Q7ZP2MX9" * 2
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM = "kR7pQ2xZ9vLm4TbW8sYd3Nc6"
TEXTS = [f"password = '{HEX}' end", f'api_key: "abc" token=secret: abcdef {KEY}.', f"see {RANDOM} here",
         "id 123e4567-e89b-12d3-a456-426614174000", "word " * 50, f"é漢 TOKEN=abcdefg {HEX}{HEX}", "PASSWD:\n abcdefgh"]


def by_pattern(text):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24])


def test_patterns_match_a_plain_scan(spark):
    many = " ".join(f"token=abc{i:05d}" for i in range(700))
    rows = documents() + [(100 + k, t) for k, t in enumerate([*TEXTS, many])]
    found = secret_spans(spark.createDataFrame(rows, SCHEMA)).select("text", "secret_spans").collect()
    assert len(found) == len(rows)
    for r in found:
        assert [(s["start"], s["rank"], s["stop"]) for s in r["secret_spans"] if s["rank"] < 3] == by_pattern(r["text"])


def test_entropy_finds_unnamed_strings_and_spares_public_ones(spark):
    df = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], SCHEMA)
    kinds = {r["doc_id"]: [s["found"] for s in r["secret_spans"] if s["kind"] == "entropy"]
             for r in secret_spans(df).collect()}
    assert kinds[2] == [RANDOM]
    assert kinds[3] == kinds[4] == []


def test_keys_with_slashes_are_no_paths(spark):
    # Keys drawn at random for the test, in the alphabet of base64 without its plus sign.
    pick = random.Random(5)
    draw = lambda n: "".join(pick.choice(string.ascii_letters + string.digits) for _ in range(n))
    keys = [f"{draw(k % 30 + 3)}/{draw(36 - k % 30)}" for k in range(200)]
    paths = ["/usr/local/lib/python3/site-packages", "/r/askscience/comments/7x2k9p/why_is_the_sky_blue",
             "/wp-content/uploads/2019/05/IMG_20190512_1234", "/src/main/java/org/apache/HttpClient4/",
             "/api/v1/users/123e4567-e89b-12d3-a456-426614174000", "k7/" * 20_000]
    rows = [(k, f"aws_secret_access_key = {t}") for k, t in enumerate(keys)] + [(1000 + k, t) for k, t in enumerate(paths)]
    spans = {r["doc_id"]: [s["found"] for s in r["secret_spans"]]
             for r in secret_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    # A random key may repeat so many characters that it stays under the entropy limit.
    assert sum(len(spans[k]) == 1 and spans[k][0] in key for k, key in enumerate(keys)) >= 198
    assert not any(spans[1000 + k] for k in range(len(paths)))


def test_masking_keeps_other_text_and_columns(spark):
    df = spark.createDataFrame([(1, f"a {KEY} b", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, start string")
    rows = {r["doc_id"]: r for r in remove_secrets(df).collect()}
    assert rows[1]["text"] == "a [secret] b" and rows[1]["start"] == "x"
    assert rows[2]["text"] is None and rows[3]["text"] == ""
    assert remove_secrets(df.where("false")).count() == 0


def test_many_findings_in_one_text_and_clashing_columns(spark):
    # Made-up assignments, some of them overlapping with what the entropy scan finds.
    parts = [f"line {k} token=abc{k:06d}" if k % 7 else f"line {k} é secret={RANDOM}{k}" for k in range(40_000)]
    text = "\n".join(parts)
    df = spark.createDataFrame([(1, text, "a", "b", 5)], "doc_id long, text string, _text string, secret_spans string, _assign int")
    found = remove_secrets(df).first()
    assert found["text"].split("\n") == [f"line {k} [secret]" if k % 7 else f"line {k} é [secret]" for k in range(40_000)]
    assert found[2:] == ("a", "b", 5)
    assert secret_spans(df).columns == ["doc_id", "text", "_text", "_assign", "secret_spans"]


def test_runs_without_python(spark):
    plan = secret_spans(spark.createDataFrame(documents(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert secret_spans(spark.range(1).select(F.lit(None).cast("string").alias("text"))).first()["secret_spans"] == []

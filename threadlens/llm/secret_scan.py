"""Secret scan: pattern matches plus high-entropy strings, in built-in column functions only.

Three patterns find assignments (``password = ...``), access keys (``AKIA...``) and long
hexadecimal strings.  The entropy scan adds strings that no pattern names: every run of at
least ``WINDOW`` token characters that holds a digit is a candidate; a window slides over it,
and its Shannon entropy is kept up to date from the counts of the characters that enter and
leave.  Each character class has its own threshold, because sixteen hexadecimal digits can
never reach the entropy of base64.  Identifiers that look random but are public (UUIDs, URL
paths, placeholders) are on an allow list, which suppresses entropy findings only.

Positions are code points, the end exclusive.  NULL text counts as empty; a text without
findings has zero counts and empty lists.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = "[A-Za-z0-9+/_=-]{%d,}" % WINDOW
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Character class of a candidate and the entropy (bits) from which a window of it is suspect.
CLASSES = (("[0-9]+", 9.0), ("[0-9a-fA-F]+", 3.0), ("[0-9A-Z]+", 3.5), ("[0-9a-z]+", 3.6), (".+", 3.8))
# A part of a path that reads as a word, perhaps with a short number, as a number or as a short
# identifier in one case.  Keys in base64 may hold slashes too, but mix cases and digits.
PATH_WORD = (r"(?:[A-Z]?[a-z]*(?:[A-Z][a-z]+)*+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+"
             r"|[0-9a-z]{1,12}|[0-9A-Z]{1,12})")
# Random-looking strings that are no secrets.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"     # UUID
           rf"|(?-i:^(?=[^/]*/)(?>{PATH_WORD}(?:[/_-]|$))*+$)"    # path
           r"|example|placeholder|changeme|dummy|x{6}|0123456789|abcdefghij"
           r"|^[a-z]+([_-][a-z]+)*[_-]?[0-9]{1,4}$")              # name with a number

_SPANS = "array<struct<start:bigint,stop:bigint,found:string>>"
_BLOCK = 256


def _located(found: str, gaps: str) -> Column:
    """Start, end and text of each match, from the matches and the texts between them.

    Offsets are running sums, taken block by block so that the work stays close to linear
    in the number of matches.
    """
    return F.expr(f"""
        flatten(aggregate(
          sequence(0, cast((size({found}) - 1) div {_BLOCK} as int)),
          named_struct('at', 0L, 'done', cast(array() as array<{_SPANS}>)),
          (acc, b) -> element_at(transform(array(aggregate(
              sequence(b * {_BLOCK}, least(size({found}), (b + 1) * {_BLOCK}) - 1),
              named_struct('at', acc.at, 'done', cast(array() as {_SPANS})),
              (a, i) -> named_struct(
                'at', a.at + length({gaps}[i]) + length({found}[i]),
                'done', concat(a.done, array(named_struct(
                  'start', a.at + length({gaps}[i]),
                  'stop', a.at + length({gaps}[i]) + length({found}[i]),
                  'found', {found}[i])))))),
            x -> named_struct('at', x.at, 'done', concat(acc.done, array(x.done)))), 1),
          acc -> acc.done))""")


def _with_matches(docs: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    """Adds ``name``: the located leftmost non-overlapping matches of ``pattern``."""
    found, gaps = f"_{name}_found", f"_{name}_gaps"
    some = F.size(found) > 0
    return (docs.withColumn(found, F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
            .withColumn(gaps, F.when(some, F.split(F.col(text), pattern, -1)))
            .withColumn(name, F.when(some, _located(found, gaps)).otherwise(F.expr(f"cast(array() as {_SPANS})")))
            .drop(found, gaps))


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _hot_range(found: str) -> str:
    """SQL for the first start and last end (1-based, inclusive) of suspect windows in ``found``.

    The sum of c * log2(c) over the window's character counts changes only by the character
    that enters and the one that leaves; the entropy is log2(WINDOW) less that sum over WINDOW.
    """
    x_log_x = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 2)]
    gain = "array(0D, " + ", ".join(f"{x_log_x[c] - x_log_x[c - 1]!r}D" for c in range(1, WINDOW + 2)) + ")"
    limit = "case " + " ".join(f"when {found} rlike '^{p}$' then {bits}D" for p, bits in CLASSES) + " end"
    step = _let("m", f"""named_struct('put', v.codes[i - 1],
                                      'out', if(i > {WINDOW}, v.codes[greatest(i - 1 - {WINDOW}, 0)], 0))""",
           _let("s", """a.s - if(m.out > 0, v.gain[a.n[greatest(m.out, 1) - 1]], 0D)
                        + v.gain[a.n[m.put - 1] - if(m.put = m.out, 1, 0) + 1]""",
                f"""named_struct(
                    'n', transform(a.n, (c, k) -> c + if(k + 1 = m.put, 1, 0) - if(k + 1 = m.out, 1, 0)),
                    's', s,
                    'first', if(a.first = 0 and i >= {WINDOW} and s <= v.most, i - {WINDOW} + 1, a.first),
                    'last', if(i >= {WINDOW} and s <= v.most, i, a.last))"""))
    return _let("v", f"""named_struct('codes', transform(split({found}, ''), c -> instr('{ALPHABET}', c)),
                                      'gain', {gain}, 'most', ({math.log2(WINDOW)!r}D - {limit}) * {WINDOW})""",
                f"""aggregate(sequence(1, size(v.codes)),
                              named_struct('n', array_repeat(0, {len(ALPHABET)}), 's', 0D, 'first', 0, 'last', 0),
                              (a, i) -> {step})""")


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``, an array of (start, rank, kind, stop, found) in text order.

    ``rank`` is the position of ``kind`` in ``KINDS``, so equal starts sort by kind.  A column
    of ``docs`` that is called ``secret_spans`` gives way.
    """
    out = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    for name, pattern in zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE)):
        out = _with_matches(out, "_text", f"_{name}", pattern)
    long_enough = F.filter("_assign", lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= MIN_ASSIGNED)
    allowed = "r\"" + ALLOWED + "\""
    suspects = F.expr(f"filter(_entropy, m -> m.found rlike '[0-9]' and not m.found rlike {allowed})")
    hot = F.expr(f"""
        filter(transform(_suspects, m -> {_let("h", _hot_range("m.found"), """named_struct(
            'start', m.start + h.first - 1, 'stop', m.start + h.last,
            'found', substring(m.found, h.first, h.last - h.first + 1))""")}), m -> m.stop - m.start >= {WINDOW})""")
    out = (out.withColumn("_assign", long_enough).withColumn("_suspects", suspects)
           .withColumn("_entropy", F.when(F.size("_suspects") > 0, hot).otherwise(F.expr(f"cast(array() as {_SPANS})"))))
    spans = F.expr("array_sort(concat(" + ", ".join(
        f"""transform(_{kind}, m -> named_struct('start', m.start, 'rank', {rank}, 'kind', '{kind}',
                                                 'stop', m.stop, 'found', m.found))"""
        for rank, kind in enumerate(KINDS)) + "))")
    return out.select(*(F.col("_row").getField(c).alias(c) for c in docs.columns if c.lower() != "secret_spans"),
                      spans.alias("secret_spans"))


def remove_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; overlapping findings by one mark.

    A text without findings, NULL included, stays as it is.
    """
    found = secret_spans(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    part = lambda source, start, stop: f"substring({source}, cast({start} as int) + 1, cast({stop} - ({start}) as int))"
    # Findings are taken in blocks, and each block cuts its pieces from its own part of the text.
    joined = f"""aggregate(s, named_struct('at', acc.at, 'parts', cast(array() as array<string>)),
        (a, m) -> if(m.stop <= a.at, a, named_struct('at', m.stop, 'parts', if(m.start < a.at, a.parts,
            concat(a.parts, array({part("region", "a.at - acc.at", "m.start - acc.at")}, '{mark}'))))))"""
    block = _let("s", f"slice(secret_spans, b * {_BLOCK} + 1, {_BLOCK})",
                 _let("region", part("text", "acc.at", "array_max(transform(s, m -> m.stop))"),
                      _let("x", joined, "named_struct('at', x.at, 'done', concat(acc.done, array(array_join(x.parts, ''))))")))
    cleaned = F.expr(f"""
        aggregate(sequence(0, cast((size(secret_spans) - 1) div {_BLOCK} as int)),
          named_struct('at', 0L, 'done', cast(array() as array<string>)),
          (acc, b) -> {block},
          acc -> concat_ws('', acc.done, substring(text, cast(acc.at as int) + 1)))""")
    cleaned = F.when(F.size("secret_spans") > 0, cleaned).otherwise(F.col("text"))
    return found.select(*((cleaned if c.lower() == text.lower() else F.col("row").getField(c)).alias(c)
                          for c in docs.columns))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(F.col(spans), lambda m: F.concat_ws(":", m["kind"], m["start"], m["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, all spans."""
    docs = secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda m: m["kind"] == kind)).cast("long")
    named = docs.withColumn("_patterns", F.filter("secret_spans", lambda m: m["kind"] != "entropy"))
    return named.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(_listed("_patterns"), 256).alias("base_sha256"),
        _listed("secret_spans").alias("spans"), count("entropy").alias("n_entropy"))

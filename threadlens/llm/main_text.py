"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is read into leaf blocks, the stretches of text between block-level tags, each with
its open ancestors.  What a block is depends on ancestor tags and class names, on its length,
links and punctuation, and on the block before it; the most likely labelling of the whole page
is found by Viterbi decoding.

The field is trained on labelled pages: the layouts of this package, and a bounded sample of
the given pages that carry their label in their markup, in a single ``article`` or ``main``
element.  Each is also shown with that element as a plain ``div``, so that pages without it
are recognised as well.

NULL and empty pages have an empty text, and so has a page without main blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.buffers import text_blocks
from threadlens.llm.page_layouts import LAYOUTS
from threadlens.llm.samples import with_results
from threadlens.session import ship_package
from threadlens.sources.tables import read_table

# Most pages of the table used for training.
SAMPLE = 200

# An svg element may close itself, as the icons inside a sentence do; the other raw elements cannot.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)
    | <svg\b(?:[^>"']|"[^"]*"|'[^']*')*(?<=/)>
    | <(?P<raw>script|style|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)
    | <(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>
    | <[a-z/!?][^>]*(?:>|$)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LABEL = re.compile(r"\bdata-(main|other)\b")
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr img br".split())
EMPTY = set("area base col embed hr img input link meta source track wbr br".split())
ENDS_ITSELF = set("p li dt dd tr td th option".split())


@dataclass
class Block:
    text: str
    linked: int                     # characters inside links
    above: tuple[str, ...]          # open elements, outermost first, each as tag and names


def read_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; markup cut off at the end of a page is dropped."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    state = {"links": 0, "linked": 0}

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, state["linked"], tuple(e for _, e in stack)))
        parts.clear()
        state["linked"] = 0

    def add(text: str) -> None:
        parts.append(text)
        if state["links"]:
            state["linked"] += len(text)

    page, at = page or "", 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                state["links"] = 0 if m["end"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        state["links"] = 0
        if m["end"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in EMPTY:
            if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in ENDS_ITSELF):
                stack.pop()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m["attrs"])) if m["attrs"] else ""
            label = LABEL.search(m["attrs"]) if m["attrs"] else None
            stack.append((tag, f"{tag} {names} {'=' + label[1] if label else ''}".strip()))
    add(page[at:])
    close_block()
    return blocks


@lru_cache(maxsize=20_000)
def _above_features(above: tuple[str, ...]) -> frozenset[str]:
    found = set()
    for element in above:
        tag, *names = element.split()
        found.add(f"in {tag}")
        found.update(f"name {n}" for name in names if name[0] != "=" for n in re.split(r"[^a-z]+", name.lower()) if n)
    tags = [e.split()[0] for e in above[-2:]]
    return frozenset(found | {f"tag {' '.join(tags[-1:])}", f"tags {' '.join(tags)}"})


def _text_features(block: Block) -> list[str]:
    size = len(block.text)
    return [f"length {min(9, size.bit_length())}", f"links {min(4, 4 * block.linked // size)}",
            f"stop {block.text[-1] in '.!?:;'}", f"rights {'©' in block.text}"]


@dataclass
class PageModel:
    weights: dict[str, tuple[float, float]] = field(default_factory=dict)
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling, by Viterbi decoding."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        other = main = 0.0
        back = []
        for k, block in enumerate(blocks):
            a = b = 0.0
            for f in (*_above_features(block.above), *_text_features(block)):
                w = self.weights.get(f)
                if w:
                    a += w[0]
                    b += w[1]
            if k:
                from_main = main + to0 > other + stay0, main + stay1 > other + to1
                other, main = max(other + stay0, main + to0), max(other + to1, main + stay1)
                back.append(from_main)
            other, main = other + a, main + b
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1] if blocks else []


def labelled_layouts(copies: int = 60) -> list[tuple[list[Block], list[int]]]:
    """The package's layouts filled with words of varying number, and their labels."""
    pages, turn = [], 0

    def fill(m: re.Match) -> str:
        nonlocal turn
        turn = (turn * 1103515245 + 12345) % (1 << 31)
        low, high = {"p": (12, 120), "s": (2, 10), "l": (1, 4)}[m[1]]
        text = " ".join(["word"] * (low + (turn >> 8) % (high - low))) + ("." if m[1] == "p" else "")
        return f'<a href="#">{text}</a>' if m[1] == "l" else text

    for _ in range(copies):
        for layout in LAYOUTS:
            blocks = read_blocks(re.sub(r"\{([psl])\}", fill, layout))
            marks = [[e.rsplit("=", 1)[1] for e in b.above if "=" in e] for b in blocks]
            pages.append((blocks, [int(bool(m) and m[-1] == "main") for m in marks]))
    return pages


def labelled_by_markup(page: str | None) -> tuple[list[Block], list[int]] | None:
    """Blocks and labels of a page with one ``article`` or ``main`` element; None for others."""
    for tag in ("article", "main"):
        if len(re.findall(rf"<{tag}\b", page or "", re.I)) == 1:
            blocks = read_blocks(page)
            side = {"nav", "aside", "footer", "form"}
            tags = [[e.split()[0] for e in b.above] for b in blocks]
            return blocks, [int(tag in t and not side & set(t[t.index(tag):])) for t in tags]
    return None


def _without_element(blocks: list[Block]) -> list[Block]:
    plain = lambda e: re.sub(r"^(article|main)\b", "div", e)
    return [Block(b.text, b.linked, tuple(map(plain, b.above))) for b in blocks]


def fit_pages(pages: list[tuple[list[Block], list[int]]], steps: int = 150) -> PageModel:
    """Maximises the likelihood of the labels, by forward and backward sums over all pages at once."""
    pages = [(b, y) for b, y in pages if b]
    known: dict[str, int] = {}
    feature, owner, at = [], [], 0
    size = np.array([len(b) for b, _ in pages])
    length = int(size.max())
    for k, (blocks, _) in enumerate(pages):
        for t, block in enumerate(blocks):
            for f in (*_above_features(block.above), *_text_features(block)):
                feature.append(known.setdefault(f, len(known)))
                owner.append(k * length + t)
    feature, owner = np.array(feature), np.array(owner)
    y = np.zeros((len(pages), length), np.int64)
    for k, (_, labels) in enumerate(pages):
        y[k, :len(labels)] = labels
    real = np.arange(length) < size[:, None]
    truth = np.eye(2)[y] * real[..., None]
    pairs = np.einsum("kti,ktj->ij", truth[:, :-1], truth[:, 1:])
    n = int(size.sum())
    w, change = np.zeros((len(known), 2)), np.zeros((2, 2))
    first, second = np.zeros((len(known) + 2, 2)), np.zeros((len(known) + 2, 2))
    for step in range(1, steps + 1):
        own = np.stack([np.bincount(owner, w[feature, c], len(pages) * length) for c in (0, 1)], axis=1)
        own = own.reshape(len(pages), length, 2)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, length):
            ahead[:, t] = own[:, t] + np.logaddexp(ahead[:, t - 1, :1] + change[0], ahead[:, t - 1, 1:] + change[1])
        for t in range(length - 2, -1, -1):
            after = (behind[:, t + 1] + own[:, t + 1])[:, None, :] + change
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(after[..., 0], after[..., 1]), 0)
        total = np.logaddexp(*ahead[np.arange(len(pages)), size - 1].T)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + change + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        wrong = (truth - chance).reshape(-1, 2)
        slope = np.stack([np.bincount(feature, wrong[owner, c], len(known)) for c in (0, 1)], axis=1)
        slope = np.r_[slope - 0.1 * w, pairs - (joint * real[:, 1:, None, None]).sum(axis=(0, 1)) - 0.1 * change] / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, change = w + move[:-2], change + move[-2:]
    return PageModel({f: tuple(w[k].tolist()) for f, k in known.items()}, change)


def fit_extractor(pages: DataFrame, sample: int = SAMPLE) -> PageModel:
    """A model for ``pages`` (``html``), from the labelled layouts and at most ``sample`` of the pages."""
    marked = pages.select("html").where(F.col("html").rlike(r"(?i)<(article|main)\b")).limit(sample).collect()
    labelled = labelled_layouts() + [p for r in marked if (p := labelled_by_markup(r["html"]))]
    return fit_pages(labelled + [(_without_element(b), y) for b, y in labelled])


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with ``text``, the blocks of ``html`` that belong to the article, one per line."""
    ship_package(pages.sparkSession)
    kept, schema = with_results(pages, "text string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_blocks(batches, "html"):
            texts = []
            for page in batch["html"].to_pylist():
                blocks = read_blocks(page)
                texts.append("\n".join(b.text for b, main in zip(blocks, model.main_blocks(blocks)) if main))
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(texts, pa.string())], names=schema.names)

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, fit_extractor(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))

"""Token ids of whole text columns with a byte-level BPE vocabulary.

A single blank between two other characters always starts a new token group, so a text is
the sequence of its blank-separated chunks.  Each distinct chunk of a block is encoded once
and the ids of the documents are put together with NumPy.  Texts with other white space
around a chunk are encoded whole.  The ids equal those of the ``tokenizers`` library.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEncoder:
    """Encodes Arrow text columns; made once per Python worker from the files in ``folder``."""

    def __init__(self, folder: str, vocabulary: str = VOCABULARY) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.join(folder, f"{vocabulary}.json"))
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def one(self, text: str) -> np.ndarray:
        if any(t in text for t in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.plain.encode_ordinary(text), np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, NULL as an empty one."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(texts, " ")
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        chunks = split.flatten()
        later, first = chunks.dictionary_encode(), chunks.take(pa.array(at[:-1])).dictionary_encode()
        codes = later.indices.to_numpy().astype(np.int64)
        n_later = len(later.dictionary)
        codes[at[:-1]] = first.indices.to_numpy() + n_later
        known = later.dictionary.to_pylist() + first.dictionary.to_pylist()
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() or any(t in w for t in self.special)
                        for w in known])

        joined = "\n".join([" " + w for w in known[:n_later]] + known[n_later:])
        size = pc.binary_length(pa.chunked_array([later.dictionary, first.dictionary])).to_numpy().astype(np.int64)
        size[:n_later] += 1
        stop = np.cumsum(size + 1) - 1
        ids = np.array(self.plain.encode_ordinary(joined), np.uint32)
        ends = np.cumsum(self.sizes[ids])
        begin = np.searchsorted(ends, stop - size, "right")
        count = np.searchsorted(ends, stop, "right") - begin
        count[odd] = 0

        each = count[codes]
        total = np.r_[0, np.cumsum(each)]
        flat = ids[np.arange(total[-1]) + np.repeat(begin[codes] - total[:-1], each)]
        whole = np.add.reduceat(odd[codes].astype(np.int64), at[:-1]) > 0
        bounds = total[at]
        return [self.one(texts[i].as_py()) if whole[i] else flat[bounds[i]:bounds[i + 1]]
                for i in range(len(texts))]

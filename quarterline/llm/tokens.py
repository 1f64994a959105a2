"""Token ids of whole texts with a public byte-level BPE vocabulary.

Texts repeat their words, so each distinct word is encoded once per worker.
Cutting before a single space between two characters that aren't white space, in
Unicode's sense, never changes the ids: the vocabulary's own split pattern always
starts a new piece there.  The marker between documents keeps its own id in a text.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

from quarterline.llm.spans import Block, SpanHasher, ranges, unchanged_cuts

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# The vocabulary's only special token; it has the id after the last piece.
MARKER = "<|endoftext|>"
# Words remembered per worker; about 40 bytes each.
CACHE_WORDS = 2_000_000


class WordEncoder:
    """Encodes blocks of texts, remembering the ids of words seen before."""

    def __init__(self, tokenizer_dir: str):
        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank)
                     for piece, rank in (line.split() for line in lines if line.strip())}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={MARKER: len(ranks)})
        self.forget()

    def forget(self) -> None:
        """Drop the words seen so far; the vocabulary stays."""
        self._known = np.empty(0, np.uint64)
        self._first = np.empty(0, np.int64)
        self._count = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [self._bpe.encode(word, allowed_special="all") if MARKER in word
                   else self._bpe.encode_ordinary(word) for word in words]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.int32, int(count.sum()))
        if len(self._known) + len(hashes) > CACHE_WORDS:
            self.forget()
        first = len(self._ids) + np.cumsum(count) - count
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._first = np.insert(self._first, at, first)
        self._count = np.insert(self._count, at, count)
        self._ids = np.concatenate((self._ids, ids))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and each row's range of them."""
        data = block.data
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(block.bounds), np.int64)
        starts, ends = unchanged_cuts(block)
        hashes, where, inverse = np.unique(SpanHasher(data)(starts, ends), return_index=True,
                                           return_inverse=True)
        at = np.searchsorted(self._known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != hashes[inside]
        if new.any():
            if len(self._known) + int(new.sum()) > CACHE_WORDS:
                self.forget()
                new[:] = True
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in
                                      zip(starts[where[new]].tolist(), ends[where[new]].tolist())])
            at = np.searchsorted(self._known, hashes)
        count = self._count[at][inverse]
        ids = self._ids[ranges(self._first[at][inverse], count)]
        upto = np.concatenate(([0], np.cumsum(count)))
        return ids, upto[np.searchsorted(starts, block.bounds)]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_dir: str) -> WordEncoder:
    """The encoder of this worker process, kept between its tasks."""
    if tokenizer_dir not in _encoders:
        _encoders[tokenizer_dir] = WordEncoder(tokenizer_dir)
    return _encoders[tokenizer_dir]

"""A trie of words, and dynamic programming over their segmentations.

Words that begin alike share the nodes of their common prefix, so whatever is
computed for a prefix is computed once for all of them.  An edge leads from one
node to a later one for every vocabulary piece that spells the text between.
All nodes of the same depth are handled together.
"""

from __future__ import annotations

import base64
import os

import numpy as np

from quarterline.llm.spans import LOWER, SpanHasher, ranges

_FILTER = (1 << 20) - 1


def read_pieces(tokenizer_dir: str, name: str) -> list[bytes]:
    """The pieces of a rank file in rank order; every single byte is one."""
    with open(os.path.join(tokenizer_dir, name), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceVocabulary:
    """Finds pieces by the hash of their bytes."""

    def __init__(self, pieces: list[bytes], longest: int):
        kept = [k for k, piece in enumerate(pieces) if len(piece) <= longest]
        self.size, self.longest = len(pieces), longest
        lengths = np.array([len(pieces[k]) for k in kept])
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(pieces[k] for k in kept), np.uint8)
        hashes = SpanHasher(data)(ends - lengths, ends)
        order = np.argsort(hashes)
        self._hashes, self._piece = hashes[order], np.array(kept)[order]
        self._maybe = np.zeros(_FILTER + 1, bool)
        self._maybe[hashes & np.uint64(_FILTER)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and which pieces."""
        maybe = np.flatnonzero(self._maybe[hashes & np.uint64(_FILTER)])
        at = np.minimum(np.searchsorted(self._hashes, hashes[maybe]), len(self._hashes) - 1)
        same = self._hashes[at] == hashes[maybe]
        return maybe[same], self._piece[at[same]]


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words in lower case, each behind one space, as one byte
    array with its bounds, and the number of each given word among them."""
    _, where, inverse = np.unique(SpanHasher(data, lower=True)(starts, ends), return_index=True,
                                  return_inverse=True)
    size = (ends - starts)[where]
    bounds = np.concatenate(([0], np.cumsum(size + 1)))
    spaced = np.full(int(bounds[-1]), 0x20, np.uint8)
    spaced[ranges(bounds[:-1] + 1, size)] = LOWER[data[ranges(starts[where], size)]]
    return spaced, bounds, inverse


class WordTrie:
    """The trie of the words ``data[bounds[i]:bounds[i + 1]]``; node 0 is the root."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, vocabulary: PieceVocabulary):
        size = np.diff(bounds)
        hasher = SpanHasher(data)
        begin = np.repeat(bounds[:-1], size)
        end = np.arange(len(data)) + 1
        _, sample, node = np.unique(hasher(begin, end), return_index=True, return_inverse=True)
        depth = (end - begin)[sample]
        order = np.argsort(depth, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(1, len(order) + 1)
        node = number[node]
        sample, depth = sample[order], depth[order]
        self.terminal = node[bounds[1:] - 1]
        self.nodes = len(order) + 1
        child, parent, piece = [], [], []
        for length in range(1, vocabulary.longest + 1):
            deep = np.flatnonzero(depth >= length)
            stop = end[sample[deep]]
            found, pieces = vocabulary.find(hasher(stop - length, stop))
            deep = deep[found]
            child.append(deep + 1)
            parent.append(np.where(depth[deep] > length, node[sample[deep] - length], 0))
            piece.append(pieces)
        self.child = np.concatenate(child)
        order = np.argsort(self.child, kind="stable")
        self.child = self.child[order]
        self.parent, self.piece = np.concatenate(parent)[order], np.concatenate(piece)[order]
        # Every node has an edge, for its last byte alone at least.
        self._first = np.searchsorted(self.child, np.arange(1, self.nodes + 1))
        self._levels = np.searchsorted(depth, np.arange(1, int(depth.max(initial=0)) + 2))

    def _by_depth(self):
        """Nodes of one depth, their edges, and where each node's edges begin."""
        for low, high in zip(self._levels, self._levels[1:]):
            edges = slice(self._first[low], self._first[high])
            yield slice(low + 1, high + 1), edges, self._first[low:high] - self._first[low]

    def log_sums(self, log_probability: np.ndarray) -> np.ndarray:
        """For each node, the log probability of its prefix over all segmentations;
        ``log_probability`` has a row per piece and a column per model."""
        total = np.zeros((self.nodes, log_probability.shape[1]))
        for nodes, edges, first in self._by_depth():
            part = total[self.parent[edges]] + log_probability[self.piece[edges]]
            top = np.maximum.reduceat(part, first, axis=0)
            part -= np.repeat(top, np.diff(np.append(first, len(part))), axis=0)
            total[nodes] = top + np.log(np.add.reduceat(np.exp(part), first, axis=0))
        return total

    def expected_pieces(self, log_probability: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, in expectation over all segmentations
        of the words; ``counts`` has a row per word and a column per model."""
        total = self.log_sums(log_probability)
        later = np.full_like(total, -np.inf)
        with np.errstate(divide="ignore"):
            later[self.terminal] = np.log(counts) - total[self.terminal]
        flow = np.empty((len(self.child), log_probability.shape[1]))
        for _, edges, _ in reversed(list(self._by_depth())):
            flow[edges] = log_probability[self.piece[edges]] + later[self.child[edges]]
            for model in range(flow.shape[1]):
                np.logaddexp.at(later[:, model], self.parent[edges], flow[edges, model])
        used = np.exp(flow + total[self.parent])
        return np.stack([np.bincount(self.piece, column, len(log_probability)) for column in used.T], 1)

    def best_counts(self, score: np.ndarray) -> np.ndarray:
        """For each word, the number of pieces in its best segmentation, the
        fewest where scores tie; ``score`` has a log probability per piece."""
        best, count = np.zeros(self.nodes), np.zeros(self.nodes, np.int64)
        for nodes, edges, first in self._by_depth():
            reached = best[self.parent[edges]] + score[self.piece[edges]]
            top = np.maximum.reduceat(reached, first)
            pieces = count[self.parent[edges]] + 1
            pieces[reached < np.repeat(top, np.diff(np.append(first, len(reached))))] = len(count)
            best[nodes], count[nodes] = top, np.minimum.reduceat(pieces, first)
        return count[self.terminal]

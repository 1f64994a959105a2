"""Words of many texts at once, found and hashed with NumPy.

An Arrow string column is one long byte array.  Cutting it into words with
array operations costs a few nanoseconds per byte, where a Python loop over
words costs a hundred times as much.  Texts are always taken whole: a block
holds complete rows, and one very long text is a block of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~SPACES
# The UTF-8 codes of white space beyond ASCII, those of two bytes as if a zero followed.
_WIDE_SPACES = np.array([int.from_bytes(c.encode().ljust(3, b"\0")) for c in
                         map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])],
                        np.int32)
# ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_rng = np.random.default_rng(20090331)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a batch; row i's bytes are
    ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``block_bytes``; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, last, raw[bounds[first]:bounds[last]],
                    bounds[first:last + 1] - bounds[first])
        first = last
    # Arrow keeps freed batches otherwise, in every worker process.
    pa.default_memory_pool().release_unused()


def space_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, that beyond ASCII included."""
    space = SPACES[data]
    at = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    at = at[at < len(data) - 1]
    three = data[at] != 0xC2
    last = np.where(three, data[np.minimum(at + 2, len(data) - 1)], 0)
    code = data[at].astype(np.int32) << 16 | data[at + 1].astype(np.int32) << 8 | last
    found = np.isin(code, _WIDE_SPACES)
    at, three = at[found], three[found]
    space[at] = space[at + 1] = True
    space[at[three] + 2] = True
    return space


def unchanged_cuts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of parts that a byte-level BPE vocabulary encodes one by one
    just as it encodes the whole texts.

    Its split pattern always starts a new piece at a single space between two
    characters that aren't white space.
    """
    data, space = block.data, space_bytes(block.data)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 0x20) & ~space[:-2] & ~space[2:]
    cut[block.bounds] = True
    starts = np.flatnonzero(cut)[:-1]
    return starts, np.append(starts[1:], len(data))


def word_spans(block: Block, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``word_bytes``, and each row's range of
    words: row i has words ``rows[i]`` to ``rows[i + 1]``."""
    inside = word_bytes[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, block.bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


_shared_powers = functools.lru_cache(maxsize=1)(_power_table)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; one table serves all usual blocks
    of this process, and only an unusually long text gets its own."""
    usual = BLOCK_BYTES * 5 // 4
    return _shared_powers(usual) if size <= usual else _power_table(size)


class SpanHasher:
    """64-bit hashes of any spans of one byte array, from running sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        powers, self._inverse = _powers(len(data) + 1)
        codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one after another."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return shift + np.arange(total)

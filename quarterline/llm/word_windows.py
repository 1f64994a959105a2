"""Codes of word windows, and repeats of windows within one text."""

from __future__ import annotations

import numpy as np

from quarterline.llm.spans import mix

_LEFT = np.uint64(0xA24BAED4963EE407)
_ROW = np.uint64(0x9FB21C651E98DF25)


def wider(codes: np.ndarray, words: int) -> np.ndarray:
    """Codes of all windows of ``2 * words`` words, from those of ``words``
    words.  Codes are in order of the window's first word."""
    return mix(codes[:max(len(codes) - words, 0)] * _LEFT + codes[words:])


def windows_inside(rows: np.ndarray, words: int, least: int = 0) -> np.ndarray:
    """First words of all windows that lie within one text, for texts of at
    least ``least`` words.  Text i has words ``rows[i]`` to ``rows[i + 1]``."""
    size = np.diff(rows)
    count = np.where(size >= max(words, least), size - words + 1, 0)
    before = np.cumsum(count) - count
    return np.repeat(rows[:-1] - before, count) + np.arange(int(count.sum()))


def keys_by_text(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Codes that are equal only for equal codes of the same text."""
    return mix(codes + text.astype(np.uint64) * _ROW)


def next_repeats(codes: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (window, the next equal window of the same text), by first word."""
    keys = keys_by_text(codes[starts], np.searchsorted(rows, starts, "right"))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return starts[order[:-1][same]], starts[order[1:][same]]

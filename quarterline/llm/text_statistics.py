"""Statistics of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from quarterline.llm.spans import LOWER, NOT_SPACE, SPACES, Block, SpanHasher, word_spans

_KINDS = np.zeros(256, np.uint8)
_KINDS[0x61:0x7B] = 1  # lower case
_KINDS[0x41:0x5B] = 2  # upper case
_KINDS[0x30:0x3A] = 3  # digits
_KINDS[0x80:] = 4  # beyond ASCII
_KINDS[SPACES] = 5
_KINDS[0x0A] = 6  # line ends
_KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 7  # marks of ordinary prose

NAMES = ("log_bytes", "other", "lower", "upper", "digits", "beyond_ascii", "spaces", "lines", "marks",
         "log_words", "word_bytes", "distinct_words", "top_word", "distinct_lines", "capital_words",
         "ends_in_symbol")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _distinct(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of each row and the count of its most frequent one."""
    n = len(rows) - 1
    row = np.repeat(np.arange(n), np.diff(rows))
    order = np.lexsort((codes, row))
    codes, row = codes[order], row[order]
    new = np.append(True, (codes[1:] != codes[:-1]) | (row[1:] != row[:-1]))[:len(codes)]
    first = np.flatnonzero(new)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, row[first], np.diff(np.append(first, len(codes))))
    return np.bincount(row[first], minlength=n), top


def text_statistics(block: Block) -> np.ndarray:
    """One row of ``NAMES`` for each text; an empty text gives zeros."""
    size = np.diff(block.bounds)
    n = len(size)
    kinds = _KINDS[block.data]
    row = np.repeat(np.arange(n, dtype=np.int64) * 8, size)
    by_kind = np.bincount(row + kinds, minlength=8 * n).reshape(n, 8)
    starts, ends, rows = word_spans(block, NOT_SPACE)
    words = np.diff(rows)
    hasher = SpanHasher(block.data, lower=True)
    distinct, top = _distinct(hasher(starts, ends), rows)
    line_bytes = np.ones(256, bool)
    line_bytes[0x0A] = False
    line_starts, line_ends, line_rows = word_spans(block, line_bytes)
    distinct_lines, _ = _distinct(hasher(line_starts, line_ends), line_rows)
    word_row = np.repeat(np.arange(n), words)
    last = _KINDS[block.data[ends - 1]]
    capital = (_KINDS[block.data[starts]] == 2) & (ends - starts > 1) \
        & (_KINDS[block.data[np.minimum(starts + 1, len(block.data) - 1)]] == 2)
    per_word = [_share(np.bincount(word_row, weights=flag, minlength=n), words)
                for flag in (capital, last == 0)]
    return np.stack([np.log1p(size), *_share(by_kind.T, size), np.log1p(words),
                     _share(np.bincount(word_row, weights=ends - starts, minlength=n), words),
                     _share(distinct, words), _share(top, words),
                     _share(distinct_lines, np.diff(line_rows)), *per_word], 1)

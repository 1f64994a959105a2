"""Quality rules, with a line labeller that tells content from boilerplate.

Plain rules drop texts that are too short or repeat themselves.  For the rest, a
linear-chain conditional random field reads a text line by line.  What a line looks
like (its length, symbols, capitals, digits, ending, repeats) speaks for content or
for boilerplate, and so does the label of the line before it.  Viterbi decoding
gives the likeliest labels of all lines together, and the share of words in content
lines decides whether the text stays.

The field learns from labelled documents: lines of good ones are examples of
content, lines of poor ones of boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.spans import NOT_SPACE, Block, SpanHasher, text_blocks, word_spans
from quarterline.llm.word_windows import keys_by_text, next_repeats, wider, windows_inside

LEAST_WORDS = 20
MOST_REPEATED = 0.3
WINDOW_WORDS = 8
CONTENT_SHARE = 0.5

# The field is fitted on at most so many labelled documents, those of the smallest
# id hashes, and on none with more lines than this.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_LINES = 300
FIT_STEPS = 120
RIDGE = 0.01


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
MARKS = _bytes("#*$%&|<>!=_~^{}[]\\/+@")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes("0123456789")
SENTENCE_ENDS = _bytes(".!?\"':;)")
NOT_LINE_END = ~_bytes("\n")

# Upper limits of a line's value in each bucket but the last.
LIMITS = {
    "words": (2, 5, 12, 40),
    "marks per word": (0.0, 0.1, 0.4, 0.9),
    "capitals per byte": (0.02, 0.1, 0.4),
    "digits per byte": (0.0, 0.1, 0.3),
    "words like the one before": (0.0, 0.1, 0.5),
    "no sentence end": (0.0,),
    "repeats an earlier line": (0.0,),
}
WIDTHS = [len(limits) + 1 for limits in LIMITS.values()]


@dataclass
class Lines:
    """All lines with a word: their number within the text, words and buckets;
    text i has lines ``rows[i]`` to ``rows[i + 1]``."""

    rows: np.ndarray
    number: np.ndarray
    words: np.ndarray
    buckets: np.ndarray
    repeated: np.ndarray


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    upto = np.concatenate(([0], np.cumsum(flags)))
    return upto[ends] - upto[starts]


def read_lines(block: Block, starts: np.ndarray, hashes: np.ndarray) -> Lines:
    """The lines of a block whose words begin at ``starts`` and have ``hashes``."""
    data = block.data
    begin, end, _ = word_spans(block, NOT_LINE_END)
    first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    filled = last > first
    begin, end, first, last = begin[filled], end[filled], first[filled], last[filled]
    rows = np.searchsorted(begin, block.bounds)
    text = np.searchsorted(block.bounds, begin, "right") - 1
    breaks = np.concatenate(([0], np.cumsum(~NOT_LINE_END[data])))
    size, words = end - begin, last - first
    keys = keys_by_text(SpanHasher(data)(begin, end), text)
    order = np.argsort(keys, kind="stable")
    repeated = np.zeros(len(begin), bool)
    repeated[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    like_before = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    # The last byte that isn't white space.
    letters = np.flatnonzero(NOT_SPACE[data])
    final = data[letters[np.searchsorted(letters, end) - 1]] if len(begin) else data[:0]
    values = [words, _between(MARKS[data], begin, end) / np.maximum(words, 1),
              _between(UPPER[data], begin, end) / size, _between(DIGITS[data], begin, end) / size,
              _between(like_before, first, last) / np.maximum(words, 1),
              ~SENTENCE_ENDS[final], repeated]
    buckets = [np.searchsorted(limits, value) for limits, value in zip(LIMITS.values(), values)]
    return Lines(rows, breaks[begin] - breaks[block.bounds[text]], words,
                 np.stack(buckets, 1).astype(np.int8), repeated)


@dataclass
class LineField:
    """``weights`` of every bucket for content against boilerplate, and ``steps``
    from a line's label to the next one's (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray

    def evidence(self, buckets: np.ndarray) -> np.ndarray:
        offsets = np.cumsum([0, *WIDTHS[:-1]])
        return self.weights[buckets + offsets].sum(1) + self.weights[-1]

    def decode(self, evidence: list[float]) -> list[bool]:
        """The likeliest labels of a text's lines together; content wins ties."""
        (stay_low, rise), (fall, stay_high) = self.steps.tolist()
        came_from, lead = [], None
        for own in evidence:
            if lead is None:
                lead = own
                continue
            high = lead + stay_high >= rise
            low = lead + fall >= stay_low
            came_from.append((low, high))
            lead = own + (lead + stay_high if high else rise) - (lead + fall if low else stay_low)
        if lead is None:
            return []
        labels = [lead >= 0]
        for pointers in reversed(came_from):
            labels.append(pointers[labels[-1]])
        return labels[::-1]


def _gradient(field: LineField, padded: np.ndarray, lengths: np.ndarray, label: np.ndarray) -> tuple:
    """Expected minus observed labels: per line, and per step between labels.
    ``padded`` holds each text's evidence as a column, longest text first."""
    steps = np.exp(field.steps)
    longest, texts = padded.shape
    active = [int(np.searchsorted(-lengths, -t)) for t in range(longest)]
    own = np.stack((np.ones_like(padded), np.exp(np.clip(padded, -30, 30))), 2)
    ahead = np.empty((longest, texts, 2))
    for t in range(longest):
        n = active[t]
        now = own[t, :n] if t == 0 else (ahead[t - 1, :n] @ steps) * own[t, :n]
        ahead[t, :n] = now / now.sum(1, keepdims=True)
    behind = np.ones((texts, 2))
    chance = np.zeros((longest, texts))
    moves = np.zeros((2, 2))
    for t in range(longest - 1, -1, -1):
        n = active[t]
        both = ahead[t, :n] * behind[:n]
        chance[t, :n] = both[:, 1] / both.sum(1)
        if t:
            later = own[t, :n] * behind[:n]
            pairs = ahead[t - 1, :n, :, None] * steps * later[:, None, :]
            moves += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
            before = later @ steps.T
            behind[:n] = before / before.sum(1, keepdims=True)
    kept = np.bincount(label, weights=lengths - 1, minlength=2)
    return chance, moves - np.diag(kept)


def fit_field(texts: list[np.ndarray], labels: list[int]) -> LineField:
    """Learn from texts given as rows of buckets, with all lines of a text labelled
    alike.  With a single class, or none, every line is content."""
    field = LineField(np.zeros(sum(WIDTHS) + 1), np.zeros((2, 2)))
    if len(set(labels)) < 2:
        return field
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) for k in order])
    label = np.array([labels[k] for k in order])
    buckets = np.concatenate([texts[k] for k in order])
    column = np.repeat(np.arange(len(order)), lengths)
    line = np.arange(len(buckets)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    places = buckets + np.cumsum([0, *WIDTHS[:-1]])
    padded = np.zeros((lengths[0], len(order)))
    pace, before = np.full(len(field.weights) + 4, 0.1), np.zeros(len(field.weights) + 4)
    for _ in range(FIT_STEPS):
        padded[line, column] = field.evidence(buckets)
        chance, moves = _gradient(field, padded, lengths, label)
        wrong = chance[line, column] - label[column]
        down = np.append(np.bincount(places.ravel(), np.repeat(wrong, places.shape[1]), len(field.weights) - 1),
                         [wrong.sum(), *moves.ravel()]) / len(buckets)
        down += RIDGE * np.append(field.weights, field.steps.ravel()) / len(WIDTHS)
        # Resilient steps: longer while a slope keeps its sign, shorter when it turns.
        turned = np.sign(down) * np.sign(before)
        pace = np.clip(pace * np.where(turned > 0, 1.2, np.where(turned < 0, 0.5, 1.0)), 1e-5, 0.5)
        move = np.sign(down) * pace
        field = LineField(field.weights - move[:-4], field.steps - move[-4:].reshape(2, 2))
        before = np.where(turned < 0, 0.0, down)
    return field


def fit_lines(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", sample_documents: int = SAMPLE_DOCUMENTS) -> LineField:
    """Learn from documents labelled 1 (good) or 0 (poor)."""
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")) \
        .orderBy(F.xxhash64("__id", F.lit(11)), "__id", "__label").limit(sample_documents)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")) \
        .join(F.broadcast(chosen), "__id").select("__text", "__label")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                starts, ends, _ = word_spans(block, NOT_SPACE)
                lines = read_lines(block, starts, SpanHasher(block.data)(starts, ends))
                size = np.diff(lines.rows)
                usable = np.flatnonzero((size > 0) & (size <= SAMPLE_LINES))
                packed = [lines.buckets[lines.rows[k]:lines.rows[k + 1]].tobytes() for k in usable]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[block.first:block.last].take(pa.array(usable)), pa.array(packed, pa.binary())],
                    names=["label", "lines"])

    # Repeated ids could bring in more rows than were chosen.
    found = texts.mapInArrow(read, "label int, lines binary").limit(sample_documents).collect()
    return fit_field([np.frombuffer(r["lines"], np.int8).reshape(-1, len(WIDTHS)) for r in found],
                     [r["label"] for r in found])


def repeated_words(hashes: np.ndarray, rows: np.ndarray, words: int = WINDOW_WORDS) -> np.ndarray:
    """How many words of each text lie in windows of eight words that the text
    holds more than once."""
    codes, width = hashes, 1
    while width < words:
        codes, width = wider(codes, width), 2 * width
    once, again = next_repeats(codes, windows_inside(rows, width), rows)
    inside = np.zeros(len(hashes) + 1, np.int64)
    for start in (once, again):
        np.add.at(inside, start, 1)
        np.add.at(inside, start + width, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(inside)[:-1] > 0)))
    return np.diff(covered[rows])


def apply_quality_rules(docs: DataFrame, field: LineField, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts that the rules use, ``base_failed``,
    ``content_words`` (words in content lines), ``boilerplate`` (the numbers of its
    boilerplate lines, from 0) and ``kept``.

    Lines end at a line feed; lines without a word have no label.  A null, empty or
    wordless text fails the rules.  Repeated rows each give a row, an empty table
    gives none, and other columns are ignored.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *[T.StructField(name, T.LongType()) for name in counts],
                           T.StructField("base_failed", T.BooleanType()),
                           T.StructField("content_words", T.LongType()),
                           T.StructField("boilerplate", T.ArrayType(T.LongType())),
                           T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                data, bounds = block.data, block.bounds
                starts, ends, rows = word_spans(block, NOT_SPACE)
                hashes = SpanHasher(data)(starts, ends)
                lines = read_lines(block, starts, hashes)
                evidence, at = field.evidence(lines.buckets).tolist(), lines.rows.tolist()
                content = np.array([label for a, b in zip(at, at[1:]) for label in field.decode(evidence[a:b])], bool)
                n_words = np.diff(rows)
                repeats = repeated_words(hashes, rows)
                content_words = _between(lines.words * content, lines.rows[:-1], lines.rows[1:])
                failed = (n_words < LEAST_WORDS) | (100 * repeats > round(100 * MOST_REPEATED) * n_words)
                other = np.concatenate(([0], np.cumsum(~content)))[lines.rows]
                columns = [n_words, _between(NOT_SPACE[data] & (data & 0xC0 != 0x80), bounds[:-1], bounds[1:]),
                           _between(SYMBOLS[data], bounds[:-1], bounds[1:]),
                           _between(lines.repeated, lines.rows[:-1], lines.rows[1:]), repeats, failed, content_words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(n_words)), *map(pa.array, columns),
                     pa.ListArray.from_arrays(pa.array(other.astype(np.int32)), pa.array(lines.number[~content])),
                     pa.array(~failed & (content_words >= CONTENT_SHARE * n_words))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(judge, schema)

"""Benchmark decontamination with suffix arrays over the training texts.

Each block of training texts is a shard.  Its suffix array orders the word
positions by the words that follow them, and a binary search finds every place
where a benchmark passage occurs word for word.  Neighbouring finds on the same
alignment join into the longest verbatim match.

A match consists only of word pairs that the benchmark has, so a shard's suffix
array leaves out the words between such runs.  And only passages whose first four
words stand together somewhere in the shard are searched for.  Neither loses a match,
and a shard's work depends on what it shares with the benchmark, not on the
benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.spans import WORD_BYTES, Block, SpanHasher, ranges, text_blocks, word_spans
from quarterline.llm.word_windows import wider

WINDOW_WORDS = 13
# A document is contaminated when at least this share of its words is matched.
CONTAMINATED_SHARE = 0.05
# Benchmark text searched in one pass; a larger benchmark takes more passes.
PASS_BYTES = 16 << 20
# Passages compared at once in a binary search.
SEARCHED_AT_ONCE = 1 << 16


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = word_spans(block, WORD_BYTES)
    return SpanHasher(block.data, lower=True)(starts, ends), rows


def _pairs(words: np.ndarray) -> np.ndarray:
    """One code for each two neighbouring words."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


def _known(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted ``table``."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _lead_words(length: int) -> int:
    """How many first words tell passages of this length apart."""
    return 4 if length >= 4 else min(length, 2)


def _leads(words: np.ndarray, count: int) -> np.ndarray:
    """A code of the ``count`` words (1, 2 or 4) that start at each place."""
    for span in (1, 2):
        if count > span:
            words = wider(words, span)
    return words


@dataclass
class Passages:
    """All benchmark passages of one length: where they start, in the order of the
    codes of their first words."""

    length: int
    leads: np.ndarray
    first: np.ndarray

    def starting_like(self, leads: np.ndarray) -> np.ndarray:
        """Starts of the passages whose first words have one of the sorted ``leads``."""
        new = np.append(True, leads[1:] != leads[:-1])[:len(leads)]
        low = np.searchsorted(self.leads, leads[new])
        return self.first[ranges(low, np.searchsorted(self.leads, leads[new], "right") - low)].astype(np.int64)


@dataclass
class BenchmarkIndex:
    """The benchmark's words, one item after another, as numbers in the sorted
    ``vocabulary``.  Item i has words ``rows[i]`` to ``rows[i + 1]``.  A passage is a
    run of ``window`` words of an item, or the whole item where it is shorter."""

    items: pa.Array
    rows: np.ndarray
    words: np.ndarray
    vocabulary: np.ndarray
    pairs: np.ndarray
    single: np.ndarray
    passages: list[Passages]


def benchmark_index(items: pa.Array, texts: pa.Array, window: int) -> BenchmarkIndex:
    blocks = [_words(b) for b in text_blocks(texts, 1 << 62)]
    words, rows = blocks[0] if blocks else (np.empty(0, np.uint64), np.zeros(1, np.int64))
    vocabulary, numbers = np.unique(words, return_inverse=True)
    size = np.diff(rows)
    inner = np.ones(max(len(words) - 1, 0), bool)
    inner[rows[(rows > 0) & (rows < len(words))] - 1] = False  # not from one item to the next
    passages = []
    for length in np.unique(np.minimum(size[size > 0], window)).tolist():
        own = np.flatnonzero((size >= length) if length == window else (size == length))
        first = ranges(rows[own], size[own] - length + 1)
        leads = _leads(words, _lead_words(length))[first]
        order = np.argsort(leads)
        passages.append(Passages(length, leads[order], first[order].astype(np.int32)))
    return BenchmarkIndex(items, rows, numbers.astype(np.int32), vocabulary,
                          np.unique(_pairs(words)[inner]) if len(words) else words,
                          np.unique(words[rows[:-1][size == 1]]), passages)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``depth`` or more numbers from each on."""
    rank, reach = text.astype(np.int64), 1
    while reach < depth:
        follow = np.full(len(rank), -1, np.int64)
        follow[:-reach] = rank[reach:]
        _, rank = np.unique(rank * (len(text) + int(rank.max()) + 2) + follow + 1, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


def find_passages(text: np.ndarray, order: np.ndarray, words: np.ndarray, first: np.ndarray, length: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the ``length`` benchmark words from each place in ``first`` on;
    their range in the suffix array ``order``."""
    padded = np.concatenate((text, np.full(length, -1, text.dtype)))
    found = np.zeros((2, len(first)), np.int64)
    for at in range(0, len(first), SEARCHED_AT_ONCE):
        passages = words[first[at:at + SEARCHED_AT_ONCE, None] + np.arange(length)]
        for side in (0, 1):
            low, high = np.zeros(len(passages), np.int64), np.full(len(passages), len(order))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                gap = padded[order[middle][:, None] + np.arange(length)] - passages[open_]
                differ = gap[np.arange(len(gap)), (gap != 0).argmax(1)]
                right = differ < side
                low[open_[right]] = middle[right] + 1
                high[open_[~right]] = middle[~right]
            found[side, at:at + len(passages)] = low
    return found[0], found[1]


def verbatim_matches(words: np.ndarray, rows: np.ndarray, index: BenchmarkIndex) -> np.ndarray:
    """Longest verbatim matches in a shard: columns item, first word, words."""
    none = np.empty((0, 3), np.int64)
    shortest = min((p.length for p in index.passages), default=0)
    if not shortest or len(words) < shortest:
        return none
    keep = _known(words, index.single)
    pair = _known(_pairs(words), index.pairs)
    keep[:-1] |= pair
    keep[1:] |= pair
    # Runs of kept words that don't cross from one text to the next.
    edge = np.zeros(len(words) + 1, bool)
    edge[rows] = True
    starts = np.flatnonzero(keep & (np.append(True, ~keep[:-1]) | edge[:-1]))
    ends = np.flatnonzero(keep & (np.append(~keep[1:], True) | edge[1:])) + 1
    long_enough = ends - starts >= shortest
    starts, size = starts[long_enough], (ends - starts)[long_enough]
    if not len(starts):
        return none
    # One text of word numbers with a -1 after each run.
    place = ranges(starts, size + 1)
    last = np.cumsum(size + 1) - 1
    place[last] = 0
    shared = words[place]
    text = np.searchsorted(index.vocabulary, shared)
    text[last] = -1
    place[last] = -1
    order = suffix_array(text, max(p.length for p in index.passages))
    leads = {n: np.sort(_leads(shared, n)) for n in {_lead_words(p.length) for p in index.passages}}
    matches = []
    for passages in index.passages:
        first = passages.starting_like(leads[_lead_words(passages.length)])
        low, high = find_passages(text, order, index.words, first, passages.length)
        count = high - low
        start = np.repeat(first, count)
        item = np.searchsorted(index.rows, start, "right") - 1
        word = place[order[ranges(low, count)]]
        line = word - start
        sort = np.lexsort((word, line, item))
        word, line, own = word[sort], line[sort], item[sort]
        new = np.ones(len(word), bool)
        new[1:] = (own[1:] != own[:-1]) | (line[1:] != line[:-1]) | (word[1:] != word[:-1] + 1)
        # A match never runs on into the next text.
        text_of = np.searchsorted(rows, word, "right")
        new[1:] |= text_of[1:] != text_of[:-1]
        begin = np.flatnonzero(new)
        matches.append(np.stack((own[begin], word[begin], np.diff(np.append(begin, len(word)))
                                 + passages.length - 1), 1))
    return np.concatenate(matches)


def _match_pass(docs: DataFrame, text_col: str, index: BenchmarkIndex, item_type: T.DataType,
                out: str) -> DataFrame:
    """Add ``out``: a text's number of words and its matches with ``index``."""
    match = T.StructType([T.StructField("item_id", item_type), T.StructField("first_word", T.LongType()),
                          T.StructField("words", T.LongType())])
    found = T.StructType([T.StructField("n_words", T.LongType()),
                          T.StructField("matches", T.ArrayType(match))])
    schema = T.StructType([*docs.schema.fields, T.StructField(out, found)])
    text_at = docs.columns.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text_at)):
                words, rows = _words(block)
                found_here = verbatim_matches(words, rows, index)
                row = np.searchsorted(rows, found_here[:, 1], "right") - 1
                order = np.argsort(row, kind="stable")
                item, word, size = found_here[order].T
                row = row[order]
                entries = pa.StructArray.from_arrays(
                    [index.items.take(pa.array(item)), pa.array(word - rows[row]), pa.array(size)],
                    names=match.names)
                bounds = np.searchsorted(row, np.arange(len(rows))).astype(np.int32)
                result = pa.StructArray.from_arrays(
                    [pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(bounds), entries)],
                    names=found.names)
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*part.columns, result], names=schema.names)

    return docs.mapInArrow(search, schema)


def _benchmark_parts(benchmark: DataFrame, item_col: str, text_col: str, window: int
                     ) -> Iterator[BenchmarkIndex]:
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    numbered = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"),
                                F.pmod(F.xxhash64(item_col, text_col), F.lit(parts)).alias("part"))
    for part in range(parts):
        table = numbered.where(F.col("part") == part).select("item", "text").toArrow().combine_chunks()
        item, text = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns)
        yield benchmark_index(item, text, window)


def _with_matches(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str,
                  benchmark_text: str, window: int) -> tuple[DataFrame, Column, Column]:
    """``docs`` with columns of matches; their number of words; all matches."""
    added = []
    for index in _benchmark_parts(benchmark, item_col, benchmark_text, window):
        added.append(f"__found_{len(added)}")
        docs = _match_pass(docs, text_col, index, benchmark.schema[item_col].dataType, added[-1])
    return docs, F.col(added[0])["n_words"], F.concat(*[F.col(c)["matches"] for c in added])


def matched_words(matches: Column) -> Column:
    """How many words at least one match covers."""
    zero = F.lit(0).cast("long")

    def add(state: Column, match: Column) -> Column:
        end = match["first_word"] + match["words"]
        new = F.greatest(end - F.greatest(state["end"], match["first_word"]), zero)
        return F.struct(F.greatest(end, state["end"]).alias("end"), (state["hit"] + new).alias("hit"))

    in_order = F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"], m["words"])))
    return F.aggregate(in_order, F.struct(zero.alias("end"), zero.alias("hit")), add)["hit"]


def is_contaminated(n_hit: Column, n_words: Column, share: float = CONTAMINATED_SHARE) -> Column:
    return (n_hit > 0) & (n_hit * round(1 / share) >= n_words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       benchmark_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a
    match), the distinct ``item_ids`` found and all ``matches`` with their place.

    A match is a run of at least ``window`` words of an item, or a whole
    shorter item.  Null and wordless texts and items match nothing.  Items
    without an id mark words but aren't listed.
    """
    texts = docs.select(id_col, F.col(text_col).alias("__text"))
    found, n_words, matches = _with_matches(texts, benchmark, "__text", item_col, benchmark_text, window)
    return found.select(id_col, n_words.alias("n_words"), matches.alias("matches")).select(
        id_col, "n_words", matched_words(F.col("matches")).alias("n_hit"),
        F.array_compact(F.array_distinct(F.col("matches")["item_id"])).alias("item_ids"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", benchmark_text: str = "text",
                      window: int = WINDOW_WORDS, share: float = CONTAMINATED_SHARE) -> DataFrame:
    """The documents of which less than ``share`` of the words are benchmark
    text; their rows and columns stay as they are."""
    found, n_words, matches = _with_matches(docs, benchmark, text_col, item_col, benchmark_text, window)
    return found.where(~is_contaminated(matched_words(matches), n_words, share)) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])

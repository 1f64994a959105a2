"""Stretches of a text that repeat themselves: the same few words over and over.

A run of period q is a stretch of words in which words q apart are identical,
with no smaller period, that no neighbouring word extends.  It counts from
``max(LEAST_WORDS, LEAST_PERIODS * q)`` words on.

Runs are found by seed and extension on the diagonals of a text compared with
itself.  A run's text meets its own copy, shifted by q, in at least ``length - q``
words.  For periods up to 16 that is 16 words or more, and for periods between m/2
and m it is more than m.  So windows of 16, 32, 64 ... words are indexed, each
length for its range of periods.  Because a seed window is as long as the period,
its next occurrence within a run is exactly one period away: looking at each
window's next occurrence finds every run, and a text never gives more seeds per
window length than it has words.

The seeds of each lag are then read in order.  A seed one word after the last one
is already covered by the extension that began before it; only a seed beyond the
furthest covered word of its lag starts a new run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.spans import NOT_SPACE, Block, SpanHasher, text_blocks, word_spans
from quarterline.llm.word_windows import next_repeats, wider, windows_inside

LEAST_WORDS = 24
LEAST_PERIODS = 3
SEED_WORDS = 16

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def find_runs(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run in texts whose words have the
    given ``codes``, by first word and then period."""
    words = 1
    while words < SEED_WORDS:
        codes = wider(codes, words)
        words *= 2
    found = [np.empty((3, 0), np.int64)]
    longest, shortest_period = int(np.diff(rows).max(initial=0)), 1
    while longest >= max(LEAST_WORDS, LEAST_PERIODS * shortest_period):
        windows = windows_inside(rows, words, max(LEAST_WORDS, LEAST_PERIODS * shortest_period))
        seeds, again = next_repeats(codes, windows, rows)
        lag = again - seeds
        fits = (lag >= shortest_period) & (lag <= words)
        seeds, lag = seeds[fits], lag[fits]
        order = np.lexsort((seeds, lag))
        seeds, lag = seeds[order], lag[order]
        uncovered = np.append(True, (lag[1:] != lag[:-1]) | (seeds[1:] != seeds[:-1] + 1))[:len(seeds)]
        first = np.flatnonzero(uncovered)
        last = np.append(first[1:], len(seeds))[:len(first)] - 1
        period = lag[first]
        length = seeds[last] - seeds[first] + words + period
        long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([seeds[first], length, period])[:, long_enough])
        codes = wider(codes, words)
        shortest_period, words = words + 1, 2 * words
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def joined_words(block: Block, keep: np.ndarray, size: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Each text's kept words joined by single spaces; ``size`` is their bytes."""
    letters = block.data[NOT_SPACE[block.data]][np.repeat(keep, size)]
    slots = size[keep] + 1
    out = np.full(int(slots.sum()), 0x20, np.uint8)
    ends = np.cumsum(slots)
    is_letter = np.ones(len(out), bool)
    is_letter[ends - 1] = False
    out[is_letter] = letters
    # The last word of a text has no space behind it.
    upto = np.concatenate(([0], np.cumsum(keep)))[rows]
    bounds = np.concatenate(([0], ends))[upto]
    filled = np.diff(bounds) > 0
    needed = np.ones(len(out), bool)
    needed[bounds[1:][filled] - 1] = False
    offsets = bounds - np.concatenate(([0], np.cumsum(filled)))
    return pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(out[needed]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (start, length and period in words,
    by start and then period) and ``collapsed``, its words joined by single
    spaces without those that lie in any run after the run's first period.

    Words are runs of anything but ASCII white space.  A null or wordless text has
    no runs and an empty ``collapsed``.  Repeated rows each give a row, an empty
    table gives none, and other columns are ignored.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("runs", RUNS),
                           T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, rows = word_spans(block, NOT_SPACE)
                start, length, period = find_runs(SpanHasher(block.data)(starts, ends), rows)
                repeated = np.zeros(len(starts) + 1, np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, start + length, -1)
                kept = np.cumsum(repeated)[:-1] == 0
                text = np.searchsorted(rows, start, "right") - 1
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(start, rows).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(start - rows[text]), pa.array(length), pa.array(period)],
                                               names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(rows) - 1), runs,
                     joined_words(block, kept, ends - starts, rows)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(search, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; the first one of equals, null without runs."""
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUNS.elementType), stronger)


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_runs``, the strongest run (nulls without
    one) with its ``exponent_milli``, thousandths of a period, and digests of all
    runs and of the collapsed text.  Odd rows count as in ``periodic_runs``."""
    found = periodic_runs(docs, id_col, text_col).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

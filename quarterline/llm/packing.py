"""Best-fit packing of tokenised documents into training sequences.

A sequence is filled greedily: the largest piece that is left, then again and
again the largest that still fits.  Then its smallest piece is taken out if two
unpacked pieces fill the widened gap more tightly.

What goes into a sequence depends only on lengths, so the plan is made on the
number of pieces of each length, a table of at most ``capacity`` rows, and one
step plans all equal sequences together.  The pieces themselves never meet:
each finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.spans import text_blocks
from quarterline.llm.storage import stored
from quarterline.llm.tokens import word_encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def _ordinals(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number equal lengths from ``seen[length]`` on and move ``seen`` along."""
    order = np.argsort(lengths, kind="stable")
    ranked = lengths[order]
    first = np.searchsorted(ranked, ranked)
    out = np.empty(len(lengths), np.int64)
    out[order] = np.arange(len(lengths)) - first + seen[ranked]
    seen += np.bincount(lengths, minlength=len(seen))
    return out


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    A document is the ids of its whole text and one end id; null is empty, so
    every row gives at least one piece.  Only documents longer than
    ``capacity`` are cut, and only their first piece is shorter.  ``ids`` is
    left out unless ``keep_ids``; ``ids_crc32`` is the checksum of the ids as
    little-endian unsigned 32-bit integers.  ``task`` and ``ordinal`` number
    the pieces of each length.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("task", T.IntegerType()),
        T.StructField("ordinal", T.LongType())])
    if keep_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer_dir), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, rows = encoder.encode(block)
                n = len(rows) - 1
                tokens = np.insert(ids, rows[1:], END_OF_DOCUMENT).astype("<u4")
                total = np.diff(rows) + 1
                begin = rows[:-1] + np.arange(n)
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = total[row] - (pieces[row] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                length = end - start
                bounds = np.append(begin[row] + start, len(tokens))
                raw = memoryview(tokens.tobytes())
                at = (bounds * 4).tolist()
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])]
                ids_of = batch.column(0).slice(block.first, n).take(pa.array(row))
                columns = [ids_of, pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(crc, pa.int64()),
                           pa.array(np.full(len(row), task, np.int32)),
                           pa.array(_ordinals(length, seen))]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                            pa.array(tokens.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        # The worker process lives on and serves other operators.
        encoder.forget()

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _largest(left: np.ndarray, most: int) -> int:
    found = np.flatnonzero(left[:most + 1])
    return int(found[-1]) if len(found) else 0


def _two_fit(left: np.ndarray, gap: int, over: int) -> tuple[int, int] | None:
    """The two lengths with the largest sum in (``over``, ``gap``]."""
    sizes = np.flatnonzero(left[:gap])
    if not len(sizes):
        return None
    at = np.searchsorted(sizes, gap - sizes, "right") - 1
    second = np.where(at >= 0, sizes[at], 0)
    alone = (second == sizes) & (left[sizes] < 2)  # a length can't pair with its only piece
    second[alone] = np.where(at[alone] > 0, sizes[at[alone] - 1], 0)
    total = np.where(second > 0, sizes + second, 0)
    best = int(total.argmax())
    return (int(sizes[best]), int(second[best])) if total[best] > over else None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Kinds of sequences as (pieces of each length, number of sequences)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while largest := _largest(left, capacity):
        kind, gap = {largest: 1}, capacity - largest
        left[largest] -= 1
        while size := _largest(left, gap):
            take = min(int(left[size]), gap // size)
            kind[size] = kind.get(size, 0) + take
            left[size] -= take
            gap -= take * size
        smallest = min(kind)
        if gap and sum(kind.values()) > 1 and (pair := _two_fit(left, gap + smallest, smallest)):
            kind[smallest] -= 1
            left[smallest] += 1
            for size in pair:
                kind[size] = kind.get(size, 0) + 1
                left[size] -= 1
        kind = {size: n for size, n in kind.items() if n}
        more = min(int(left[size]) // n for size, n in kind.items())
        for size, n in kind.items():
            left[size] -= more * n
        plan.append((kind, 1 + more))
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """For each length, from which rank on which places are taken: columns
    length, first rank, first sequence, offset, pieces of it per sequence."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for kind, times in plan:
        offset = 0
        for size, n in sorted(kind.items(), reverse=True):
            rows.append((size, used.get(size, 0), sequence, offset, n))
            used[size] = used.get(size, 0) + n * times
            offset += size * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text",
                   keep_ids: bool = True) -> DataFrame:
    """Place every piece of ``docs`` in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``; the
    pieces of a sequence follow each other without gaps from offset 0.  Rows
    that repeat an id are packed each on its own.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_dir, capacity, id_col, text_col, keep_ids),
                    "packing")
    groups = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    columns = [c for c in pieces.columns if c not in ("task", "ordinal")]
    ranked = pieces.join(offsets, ["task", "length"]).select(
        *columns, (F.col("before") + F.col("ordinal")).alias("rank"))
    keys = slots[:, 0] << 44 | slots[:, 1]

    # Only lengths and ranks go to Python; the token ids stay where they are.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        slot = slots[np.searchsorted(keys, length << 44 | rank, "right") - 1]
        nth = rank - slot[:, 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + nth // slot[:, 4],
                             "offset": slot[:, 3] + nth % slot[:, 4] * length})

    return ranked.withColumn("place", place("length", "rank")).select(*columns, "place.*")

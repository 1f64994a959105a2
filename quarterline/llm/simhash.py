"""Near-duplicate documents by SimHash fingerprints in a Gray-order index.

Two fingerprints link when they differ in at most ``max_bits`` bits.  Cut into
``max_bits + 2`` blocks, they then agree in at least two blocks, so each
fingerprint goes once to the bucket of each pair of its blocks, and every link
shows in some bucket.

Inside a bucket the fingerprints are sorted by Gray rank, which keeps equal
leading bits together.  Equal leading patterns form the upper nodes of a tree.
Pairs of nodes are compared from the top down, their differences add up level
by level, and a pair over the limit is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.components import component_roots
from quarterline.llm.spans import LOWER, NOT_SPACE, text_blocks, word_spans
from quarterline.llm.storage import join_groups, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LEVELS = (16, 32, 48, 64)
# Node pairs held at once while a level is opened.
PAIRS_AT_ONCE = 1 << 21


def bit_majorities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row of hashes, the bits that over half of them have."""
    size = np.diff(bounds)
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    # Eight bits are counted at once in the bytes of one number, so at most
    # 255 hashes are added before the bytes are widened.
    steps = -(-size[full] // 255)
    first = np.cumsum(steps) - steps
    within = np.arange(int(steps.sum())) - np.repeat(first, steps)
    starts = np.repeat(bounds[:-1][full], steps) + within * 255
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for lane in range(8):
            major = 2 * counts[:, lane] > size[full]
            out[full[major]] |= np.uint64(1 << (8 * lane + bit))
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and the 64-bit ``fingerprint`` of every whole text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer than ``shingle_words`` words is one shingle; a null or
    wordless text has fingerprint 0.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, rows = word_spans(block, NOT_SPACE)
                # Words joined by single spaces: each keeps one byte behind it.
                size = ends - starts + 1
                begin = np.cumsum(size) - size
                spaced = np.full(int(size.sum()), 0x20, np.uint8)
                inside = NOT_SPACE[block.data]
                keep = np.ones(len(spaced), bool)
                keep[begin + size - 1] = False
                spaced[keep] = LOWER[block.data[inside]]
                count = np.diff(rows)
                shingles = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
                bounds = np.concatenate(([0], np.cumsum(shingles)))
                first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - rows[:-1], shingles)
                last = np.minimum(first + shingle_words, np.repeat(rows[1:], shingles)) - 1
                raw = spaced.tobytes()
                stop = begin[last] + size[last] - 1
                hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in
                                      zip(begin[first].tolist(), stop.tolist())), np.uint64, len(first))
                marks = bit_majorities(hashes, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(count)), pa.array(marks.view(np.int64))],
                    names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(hashed, schema)


def near_pairs(groups: np.ndarray, values: np.ndarray, max_bits: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j) of rows of equal group whose values differ in at most
    ``max_bits`` bits, in portions.  Rows are sorted by group and Gray rank."""
    # starts[k]: first row of each node on level k; level 0 are the groups.
    new = np.append(True, groups[1:] != groups[:-1])
    starts = [np.flatnonzero(new)]
    for bits in LEVELS:
        top = values >> np.uint64(64 - bits)
        new = new | np.append(True, top[1:] != top[:-1])
        starts.append(np.flatnonzero(new))

    def descend(level: int, left: np.ndarray, right: np.ndarray, apart: np.ndarray):
        if level == len(LEVELS):
            yield starts[level][left], starts[level][right]
            return
        bounds = np.searchsorted(starts[level + 1], np.append(starts[level], len(values)))
        size = np.diff(bounds)
        made = size[left] * size[right]
        upto = np.cumsum(made)
        at = 0
        while at < len(left):
            done = upto[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE, "right")))
            part = slice(at, stop)
            count, wide = made[part], np.repeat(size[right[part]], made[part])
            number = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            a = np.repeat(bounds[left[part]], count) + number // wide
            b = np.repeat(bounds[right[part]], count) + number % wide
            differ = (values[starts[level + 1][a]] ^ values[starts[level + 1][b]]) \
                >> np.uint64(64 - LEVELS[level]) & np.uint64(0xFFFF)
            total = np.repeat(apart[part], count) + np.bitwise_count(differ)
            near = (total <= max_bits) & (a <= b)
            yield from descend(level + 1, a[near], b[near], total[near])
            at = stop

    if len(values):
        roots = np.arange(len(starts[0]))
        yield from descend(0, roots, roots, np.zeros(len(roots), np.int64))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row of each component after adding the links (a, b)."""
    while True:
        low = np.minimum(root[a], root[b])
        joined = root.copy()
        np.minimum.at(joined, root[a], low)
        np.minimum.at(joined, root[b], low)
        joined = joined[joined]
        if (joined == root).all():
            return root
        root = joined


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every pair out of ``max_bits + 2`` blocks of 64 bits."""
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``distinct`` which
    differ in at most ``max_bits`` bits: within a bucket each fingerprint links
    to the first one it is connected with, so there are never more links than
    rows."""
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    bucket = F.explode(F.array(*[
        F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(signed)]))
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    buckets = distinct.select("fingerprint", rank.alias("rank")).select(
        "fingerprint", "rank", bucket.alias("bucket")).select("bucket.*", "fingerprint", "rank") \
        .repartition("blocks", "bits").sortWithinPartitions("blocks", "bits", "rank") \
        .select("blocks", "bits", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))
            values = rows[:, 2].view(np.uint64)
            root = np.arange(len(rows))
            for a, b in near_pairs(np.cumsum(new), np.ascontiguousarray(values), max_bits):
                root = join_roots(root, a, b)
            child = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[child, 2]), pa.array(rows[root[child], 2])], names=["a", "b"])

        waiting = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)
            waiting = np.concatenate((waiting, rows))
            changes = np.flatnonzero((waiting[1:, :2] != waiting[:-1, :2]).any(1))
            if len(changes):
                yield links(waiting[:changes[-1] + 1])
                waiting = waiting[changes[-1] + 1:]
        if len(waiting):
            yield links(waiting)

    return buckets.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the
    smallest id that a chain of links reaches, its own included.

    Equal texts have equal fingerprints and so share a group, null and empty
    texts too.  Null ids are never the smallest.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = marked.groupBy("fingerprint").agg(
        F.min(id_col).alias("least"), F.count(F.lit(1)).alias("size")).checkpoint()
    roots = component_roots(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", "size", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root") \
        .select("fingerprint", "component_id", "size").checkpoint()
    return join_groups(marked, groups, "fingerprint", "size", marked.count()).select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one whose
    id names the group.  Rows without an id stay; rows that repeat the id of a
    group all stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__extra"))
    return docs.join(extra, F.col(id_col) == F.col("__extra"), "left_anti")

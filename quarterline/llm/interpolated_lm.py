"""Language-model scores by deleted interpolation.

A token's probability mixes three estimates: how often it follows the token
before it, how often it occurs at all, and a uniform floor.  The weights depend
on how frequent the token before it is.  Expectation-maximisation learns them
on a part of the training texts whose own counts are left out.

N-grams are 64-bit hashes.  Texts are packed into blocks, and each block asks
once for the counts of its distinct n-grams.  The requests for one range of
hashes are answered together, and adding them up is what counts the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.spans import NOT_SPACE, SpanHasher, mix, text_blocks, word_spans
from quarterline.llm.storage import stored

START, END = np.uint64(3), np.uint64(5)
# Larger blocks than usual repeat fewer n-grams between them.
TEXT_BYTES = 4 << 20
# One in so many training texts teaches the weights.
WEIGHT_FOLD = 8
# Tokens whose requests one task answers.
TOKENS_PER_RANGE = 1_500_000
FREQUENCY_LEVELS = 48
# Probabilities are rounded to this part of a factor of two for the weights.
STEPS = 8
EM_ROUNDS = 60
NONE = 1023


def _bytes(values: np.ndarray) -> pa.Array:
    return pa.array([np.ascontiguousarray(values).tobytes()], pa.binary())


def _text_blocks(docs: DataFrame, id_type: T.DataType) -> DataFrame:
    """Blocks of texts as token numbers; ``docs`` has id, text, learn, fold."""
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("fold", T.BooleanType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("learn", T.BinaryType()),
        T.StructField("rows", T.BinaryType()), T.StructField("words", T.BinaryType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("size", T.LongType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            in_fold = batch.column("fold").to_numpy(zero_copy_only=False).astype(bool)
            for fold in (False, True):
                part = batch.filter(pa.array(in_fold == fold))
                learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
                for block in text_blocks(part.column("text"), TEXT_BYTES):
                    starts, ends, rows = word_spans(block, NOT_SPACE)
                    tokens = np.insert(SpanHasher(block.data, lower=True)(starts, ends), rows[1:], END)
                    words, tokens = np.unique(tokens, return_inverse=True)
                    rows = rows + np.arange(len(rows))
                    ids = part.column("id")[block.first:block.last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([next(number)]), pa.array([fold]),
                         pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                         _bytes(learn[block.first:block.last]), _bytes(rows), _bytes(words),
                         _bytes(tokens.astype(np.int32)), pa.array([len(tokens)])], names=schema.names)

    return docs.mapInArrow(blocks, schema)


class BlockNgrams:
    """The distinct n-grams of a block in hash order, and where each token's are."""

    def __init__(self, row: dict):
        self.rows = np.frombuffer(row["rows"], np.int64)
        learn = np.frombuffer(row["learn"], bool)
        token = np.frombuffer(row["words"], np.uint64)[np.frombuffer(row["tokens"], np.int32)]
        before = np.concatenate(([START], token[:-1]))
        before[self.rows[:-1]] = START
        # The lowest bit tells single tokens from pairs.
        single = mix(token) | np.uint64(1)
        pair = mix(token + before * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(1)
        self.grams, place = np.unique(np.concatenate((single, pair)), return_inverse=True)
        self.single, self.pair = place[:len(token)], place[len(token):]
        learned = np.repeat(learn, np.diff(self.rows))
        self.counts = np.bincount(place, np.concatenate((learned, learned)), len(self.grams)).astype(np.int64)

    def context_counts(self, counts: np.ndarray) -> np.ndarray:
        """How often each token's predecessor occurs; a text's start occurs as
        often as its end."""
        found = np.concatenate(([0], counts[self.single[:-1]]))
        found[self.rows[:-1]] = counts[self.single[self.rows[1:] - 1]]
        return found


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted numbers as the bytes of their gaps, all highest bytes first: those
    are zeros, which the shuffle's compression removes."""
    gaps = np.diff(values, prepend=np.uint64(0))
    return gaps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _requests(blocks: DataFrame, bits: int) -> DataFrame:
    schema = "range int, block long, fold boolean, grams binary, counts binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own = BlockNgrams(row)
                edges = np.searchsorted(own.grams >> np.uint64(64 - bits), np.arange(2 ** bits + 1))
                used = np.flatnonzero(np.diff(edges))
                parts = [slice(edges[r], edges[r + 1]) for r in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), row["block"])),
                     pa.array([row["fold"]] * len(used), pa.bool_()),
                     pa.array([pack_sorted(own.grams[p]) for p in parts], pa.binary()),
                     pa.array([own.counts[p].tobytes() for p in parts], pa.binary())],
                    names=["range", "block", "fold", "grams", "counts"])

    return blocks.select("block", "fold", "learn", "rows", "words", "tokens").mapInArrow(ask, schema)


def _answer(requests: pa.Table) -> pa.Table:
    """Add up the counts of one range of n-grams and answer every request:
    over all training texts, and for the fold over the others only."""
    grams = [unpack_sorted(g) for g in requests["grams"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.int64) for c in requests["counts"].to_pylist()])
    fold = requests["fold"].to_pylist()
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    size = [len(g) for g in grams]
    total = np.bincount(place, counts, len(distinct)).astype(np.int64)
    others = total - np.bincount(place, counts * np.repeat(fold, size), len(distinct)).astype(np.int64)
    single = (distinct & np.uint64(1)).astype(bool)
    ends = np.cumsum(size)
    first = np.arange(len(size)) == 0
    return pa.table({
        "range": requests["range"], "block": requests["block"],
        "total": pa.array([total[place[e - n:e]].tobytes() for e, n in zip(ends, size)], pa.binary()),
        "others": pa.array([others[place[e - n:e]].tobytes() if f else None
                            for e, n, f in zip(ends, size, fold)], pa.binary()),
        "vocabulary": pa.array(first * int((single & (total > 0)).sum())),
        "tokens": pa.array(first * int(total[single].sum())),
        "other_tokens": pa.array(first * int(others[single].sum()))})


def _estimates(own: BlockNgrams, counts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequency level of each token's context, and its two relative frequencies."""
    context = own.context_counts(counts)
    level = np.minimum(np.log2(context + 1).astype(np.int64), FREQUENCY_LEVELS - 1)
    return level, counts[own.pair] / np.maximum(context, 1), counts[own.single] / max(tokens, 1)


def _joined_counts(answers: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(answers.sort_by("range")[column].to_pylist()), np.int64)


def learn_weights(blocks: DataFrame, answers: DataFrame, tokens: int, vocabulary: int) -> np.ndarray:
    """Weights of the pair, the single and the uniform estimate per level."""
    def tally(block: pa.Table, answer: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({"code": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        own = BlockNgrams(block.to_pylist()[0])
        level, pair, single = _estimates(own, _joined_counts(answer, "others"), tokens)
        code = level
        for p in (pair, single):
            rounded = np.full(len(p), NONE)
            rounded[p > 0] = np.minimum(np.round(-STEPS * np.log2(p[p > 0])), NONE - 1)
            code = code * (NONE + 1) + rounded
        code, n = np.unique(code[np.repeat(np.frombuffer(block["learn"][0].as_py(), bool), np.diff(own.rows))],
                            return_counts=True)
        return pa.table({"code": code, "n": n})

    # At most one row for each level and pair of rounded probabilities.
    tallies = blocks.where("fold").groupBy("block").cogroup(answers.where("others is not null").groupBy("block")) \
        .applyInArrow(tally, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    code, n = tallies["code"].to_numpy(np.int64), tallies["n"].to_numpy(float)
    rounded = np.stack((code // (NONE + 1) % (NONE + 1), code % (NONE + 1)), 1)
    estimates = np.column_stack((np.where(rounded == NONE, 0, 2.0 ** (-rounded / STEPS)),
                                 np.full(len(code), 1 / (vocabulary + 1))))
    level = code // (NONE + 1) ** 2
    weights = np.full((FREQUENCY_LEVELS, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        share = estimates * weights[level]
        share *= (n / share.sum(1))[:, None]
        # One token's worth of each estimate keeps every weight above zero.
        weights = np.stack([np.bincount(level, s, FREQUENCY_LEVELS) for s in share.T], 1) + 1.0
        weights /= weights.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (add-one
    unigrams) and ``score``, both log10 probabilities of the whole text.

    The model learns from the rows for which ``learn`` is true.  Tokens are
    runs of anything but ASCII white space in lower case, and one end per text;
    a null text is just its end.  Without training texts the scores are those
    of the uniform estimate.
    """
    id_type = docs.schema[id_col].dataType
    learn = F.coalesce(learn, F.lit(False))
    fold = learn & (F.pmod(F.xxhash64(F.col(id_col), F.lit(13)), F.lit(WEIGHT_FOLD)) == 0)
    blocks = stored(_text_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                             learn.alias("learn"), fold.alias("fold")), id_type), "lm_blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(size / TOKENS_PER_RANGE + 1))))
    answers = stored(_requests(blocks, bits).groupBy("range").applyInArrow(
        _answer, "range int, block long, total binary, others binary, vocabulary long, tokens long, "
                 "other_tokens long"), "lm_counts")
    vocabulary, tokens, other_tokens = (v or 0 for v in answers.agg(
        F.sum("vocabulary"), F.sum("tokens"), F.sum("other_tokens")).first())
    weights = learn_weights(blocks, answers, other_tokens, vocabulary)
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        own = BlockNgrams(block.to_pylist()[0])
        counts = _joined_counts(answer, "total")
        level, pair, single = _estimates(own, counts, tokens)
        mixed = (weights[level] * np.column_stack((pair, single, np.full(len(pair), 1 / (vocabulary + 1))))).sum(1)
        seen = counts[own.single]
        base = np.log10((seen + 1) / (tokens + vocabulary + 1))
        per_text = [np.add.reduceat(v, own.rows[:-1]) for v in (seen > 0, base, np.log10(mixed))]
        n = len(own.rows) - 1
        return pa.table([block["ids"].combine_chunks().flatten(), pa.array(np.diff(own.rows)),
                         pa.array(per_text[0].astype(np.int64)), pa.array(np.full(n, tokens)),
                         pa.array(per_text[1]), pa.array(per_text[2])], names=schema.names)

    return blocks.groupBy("block").cogroup(answers.select("block", "range", "total").groupBy("block")) \
        .applyInArrow(score, schema)

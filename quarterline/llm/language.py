"""Language identification by unigram models over a fixed public vocabulary.

Each language has a probability for every vocabulary piece.  A word's
probability is the sum over all its segmentations into pieces, by the forward
algorithm; a text's is the product over its words.  The piece probabilities
come from expectation-maximisation on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.piece_trie import PieceVocabulary, WordTrie, distinct_words, read_pieces
from quarterline.llm.spans import NOT_SPACE, Block, text_blocks, word_spans

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Labelled texts per language that the models learn from, those of the
# smallest id hashes.
TEXTS_PER_LANGUAGE = 300
ROUNDS = 3
SMOOTHING = 0.01
UNKNOWN = "und"
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass
class LanguageModels:
    """``log_probability`` has a row per piece and a column per language."""

    languages: list[str]
    log_probability: np.ndarray


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_dir: str) -> PieceVocabulary:
    pieces = read_pieces(tokenizer_dir, VOCABULARY)
    return PieceVocabulary(pieces, max(map(len, pieces)))


def _expected_counts(texts: DataFrame, languages: list[str], log_probability: np.ndarray,
                     tokenizer_dir: str) -> np.ndarray:
    """One expectation step: each partition adds up its piece counts."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(tokenizer_dir)
        total = np.zeros_like(log_probability)
        for batch in batches:
            own = np.array([languages.index(v) for v in batch.column("lang").to_pylist()], np.int64)
            for block in text_blocks(batch.column("text")):
                starts, ends, rows = word_spans(block, NOT_SPACE)
                if len(starts):
                    data, bounds, word = distinct_words(block.data, starts, ends)
                    model = np.repeat(own[block.first:block.last], np.diff(rows))
                    counts = np.zeros((len(bounds) - 1, len(languages)))
                    np.add.at(counts, (word, model), 1)
                    total += WordTrie(data, bounds, vocabulary).expected_pieces(log_probability, counts)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])

    parts = texts.mapInArrow(expect, "counts binary").toLocalIterator()
    return sum(np.frombuffer(r["counts"]) for r in parts).reshape(log_probability.shape)


def fit_languages(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", texts: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Learn one model per non-null value of ``lang_col``; without any, every
    text is of unknown language."""
    order = F.xxhash64(F.col(id_col), F.lit(11))
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.row_number().over(
        Window.partitionBy(lang_col).orderBy(order, id_col)).alias("nth")).where(F.col("nth") <= texts)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id").select("lang", "text").repartition(8).checkpoint()
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    size = _vocabulary(tokenizer_dir).size
    log_probability = np.full((size, len(languages)), -np.log(size))
    for _ in range(ROUNDS if languages else 0):
        counts = _expected_counts(sample, languages, log_probability, tokenizer_dir) + SMOOTHING
        log_probability = np.log(counts / counts.sum(0))
    return LanguageModels(languages, log_probability)


def _has_letter(block: Block) -> np.ndarray:
    letters = np.concatenate(([0], np.cumsum(_ASCII_LETTERS[block.data])))[block.bounds]
    found = np.diff(letters) > 0
    for row in np.flatnonzero(~found & (np.diff(block.bounds) > 0)):
        text = block.data[block.bounds[row]:block.bounds[row + 1]].tobytes().decode("utf-8", "ignore")
        found[row] = any(map(str.isalpha, text))
    return found


def identify_language(docs: DataFrame, models: LanguageModels, tokenizer_dir: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the
    probability of that language given the text.

    A text without a letter, null included, is ``und`` with score 0.  Equally
    likely languages resolve to the first in alphabetical order.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(tokenizer_dir)
        names = pa.array([*models.languages, UNKNOWN], pa.string())
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, rows = word_spans(block, NOT_SPACE)
                known = _has_letter(block) & bool(models.languages)
                score, best = np.zeros(len(known)), np.full(len(known), len(models.languages))
                if known.any():
                    data, bounds, word = distinct_words(block.data, starts, ends)
                    trie = WordTrie(data, bounds, vocabulary)
                    each = trie.log_sums(models.log_probability)[trie.terminal][word]
                    total = np.concatenate((np.zeros((1, each.shape[1])), np.cumsum(each, 0)))
                    text = np.diff(total[rows], axis=0)
                    share = np.exp(text - text.max(1, keepdims=True))
                    share /= share.sum(1, keepdims=True)
                    best[known], score[known] = share.argmax(1)[known], share.max(1)[known]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.last], names.take(pa.array(best)), pa.array(score)],
                    names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(identify, schema)

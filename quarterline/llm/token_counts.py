"""Token counts of whole texts under a unigram model of vocabulary pieces.

The vocabulary's own split pattern cuts a text into pre-tokens, white space and
case kept.  They go into one trie, and the best segmentation of every prefix is
found once.  Each pre-token's end node stores its number of tokens, and a
document's count is the sum over its pre-tokens.

A piece's probability follows Zipf's law on its rank in the public vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarterline.llm.piece_trie import PieceVocabulary, WordTrie, read_pieces
from quarterline.llm.spans import NOT_SPACE, Block, SpanHasher, text_blocks, unchanged_cuts, word_spans
from quarterline.llm.tokens import SPLIT_PATTERN, VOCABULARY


@lru_cache(maxsize=1)
def unigram_model(tokenizer_dir: str) -> tuple[PieceVocabulary, np.ndarray]:
    """The vocabulary and the log probability of each piece."""
    pieces = read_pieces(tokenizer_dir, VOCABULARY)
    weight = 1.0 / np.arange(1, len(pieces) + 1)
    return PieceVocabulary(pieces, max(map(len, pieces))), np.log(weight / weight.sum())


def _block_tokens(block: Block, vocabulary: PieceVocabulary, score: np.ndarray) -> np.ndarray:
    """The number of tokens of each of the block's texts."""
    if not len(block.data):
        return np.zeros(len(block.bounds) - 1, np.int64)
    starts, ends = unchanged_cuts(block)
    _, where, part = np.unique(SpanHasher(block.data)(starts, ends), return_index=True, return_inverse=True)
    raw, split = block.data.tobytes(), regex.compile(SPLIT_PATTERN).findall
    number: dict[str, int] = {}
    found, upto = [], [0]
    for a, b in zip(starts[where].tolist(), ends[where].tolist()):
        found += [number.setdefault(t, len(number)) for t in split(raw[a:b].decode("utf-8", "replace"))]
        upto.append(len(found))
    pretokens = [t.encode() for t in number]
    bounds = np.concatenate(([0], np.cumsum([*map(len, pretokens)])))
    trie = WordTrie(np.frombuffer(b"".join(pretokens), np.uint8), bounds, vocabulary)
    tokens = np.concatenate(([0], np.cumsum(trie.best_counts(score)[found])))
    tokens = np.concatenate(([0], np.cumsum(np.diff(tokens[upto])[part])))
    return np.diff(tokens[np.searchsorted(starts, block.bounds)])


def count_tokens(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens``.

    Words are runs of anything but ASCII white space.  Tokens cover the whole
    text, white space included.  Null and empty texts have no tokens.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, score = unigram_model(tokenizer_dir)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                _, _, rows = word_spans(block, NOT_SPACE)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.last], pa.array(np.diff(rows)),
                     pa.array(_block_tokens(block, vocabulary, score))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(count, schema)

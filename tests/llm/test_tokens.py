import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from quarterline.llm import packing, token_counts
from quarterline.llm.piece_trie import read_pieces
from quarterline.llm.spans import text_blocks
from quarterline.llm.tokens import SPLIT_PATTERN, word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", "a", "It's  1 test\n\n of\t white   space \n", " lead and trail ", "é x  y z", "x y",
         "<|endoftext|> is text", "a <|endoftext|>b  <|endoftext|>  c<|endoftext|><|endoftext|>\n", "日本語 text", "word " * 5000, "one\r\ntwo", "tab\t\tend  ",
         "price \u00a0 \u00a0 \u00a0 next", "a\u2003 b \u3000c \x85 d\u1680 \u205f e — f \u200b g"]


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int")


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = TEXTS * 3 + [f"made up text number {k} " * (k % 60) for k in range(200)]
    rows = packing.pack_documents(docs_of(spark, texts), FOLDER, capacity=256).collect()
    sequences = {}
    for r in rows:
        assert r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        ids = [i for r in own for i in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 256 for r in own[1:])
        assert [r["start"] for r in own] == [sum(o["length"] for o in own[:n]) for n in range(len(own))]
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 256) + 3


def test_word_ids_equal_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rng = random.Random(6)
    signs = [" "] * 9 + [*"aB1.'s\n\t\x1c\x1f\x85\xa0\u1680\u180e\u2000\u200a\u200b\u2028\u202f\u205f\u3000\ufeff—é語"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)]
    encoder = word_encoder(FOLDER)
    for block in text_blocks(pa.array(texts)):
        ids, rows = encoder.encode(block)
        for k, text in enumerate(texts[block.first:block.last]):
            assert ids[rows[k]:rows[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("counts", [{}, {5: 1}, {10: 7}, {1: 100}, {6: 5, 5: 5, 3: 9, 2: 4}])
def test_plan_uses_every_piece_once(counts):
    plan = packing.plan_sequences(counts, 10)
    used = {}
    for kind, times in plan:
        assert sum(size * n for size, n in kind.items()) <= 10
        for size, n in kind.items():
            used[size] = used.get(size, 0) + n * times
    assert used == counts


def test_two_pieces_replace_the_smallest():
    # 6 + 3 leaves a gap of 1; 2 + 2 in place of 3 closes it.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ({6: 1, 2: 2}, 1)


def test_token_counts_match_plain_dynamic_programming(spark):
    _, score = token_counts.unigram_model(FOLDER)
    pieces = {p: score[k] for k, p in enumerate(read_pieces(FOLDER, token_counts.VOCABULARY))}
    longest = max(map(len, pieces))

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[a][0] + pieces[word[a:end]], best[a][1] - 1)
                            for a in range(max(0, end - longest), end) if word[a:end] in pieces))
        return -best[-1][1]

    texts = [*TEXTS, " responsibilities", "NASA and Paris", "def f(x):\n        return x\n\n", "-" * 300, "x" * 999]
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs_of(spark, texts), FOLDER).collect()}
    for k, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        parts = regex.findall(SPLIT_PATTERN, text or "")
        assert "".join(parts) == (text or "")
        assert (got[k]["n_words"], got[k]["n_tokens"]) == (len(words), sum(count(p.encode()) for p in parts))
    assert got[len(TEXTS)]["n_tokens"] == 1


def test_empty_tables(spark):
    empty = docs_of(spark, [])
    assert packing.pack_documents(empty, FOLDER).count() == 0
    assert token_counts.count_tokens(empty, FOLDER).count() == 0

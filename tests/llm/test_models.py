import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from quarterline.llm import interpolated_lm, language, quality

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", "   ", "12 -- 34", "x" * 20_000]


def made_up(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["ba", "no", "ti"], "bb": ["schu", "ge", "ein"], "cc": ["é", "ou", "ti"]}
    rows = [(k, made_up(rng, kinds[lang], 30), lang, 0.5) for k, lang in enumerate(["aa", "bb", "cc"] * 40)]
    rows += [(900 + k, t, None, 0.5) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    models = language.fit_languages(docs.where("doc_id < 90 or lang is null"), FOLDER)
    got = {r["doc_id"]: r for r in language.identify_language(docs, models, FOLDER).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang, _ in rows if lang)
    assert [got[900 + k]["lang_pred"] for k in range(4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.fit_languages(docs.limit(0), FOLDER)
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing, FOLDER).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    good = [made_up(rng, ["ba", "no", "ti", "re"], 60).capitalize() + "." for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    rows = [(k, t, "x") for k, t in enumerate(good + bad)] + [(900 + k, t, "x") for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(240) if k % 3] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[k] >= quality.THRESHOLD) == (k < 120) for k in range(240))
    kept = quality.drop_low_quality(docs.where("doc_id < 240"), model)
    assert kept.columns == docs.columns and kept.count() == 120
    assert quality.drop_low_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == len(rows)


def test_language_model_counts_and_probabilities(spark):
    rng = random.Random(5)
    # In these made-up texts each word mostly calls for one certain next word.
    texts = []
    for _ in range(80):
        word, words = rng.randrange(30), []
        for _ in range(rng.randrange(0, 40)):
            words.append(f"w{word}")
            word = (7 * word + 1) % 30 if rng.random() < 0.9 else rng.randrange(30)
        texts.append(" ".join(words))
    texts += ODD
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = interpolated_lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    tokens = {k: (t or "").split() + [None] for k, t in enumerate(texts)}
    counts = Counter(w for k, ws in tokens.items() if k % 4 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for r in got:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    held_out = [r for r in got if r["doc_id"] % 4 == 0 and r["doc_id"] < 80]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert interpolated_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r["score"] <= 0 for r in interpolated_lm.score_texts(docs, F.lit(False)).collect())


def test_words_are_summed_over_every_segmentation():
    """Short words against full enumeration, and one long word without underflow."""
    import numpy as np
    from quarterline.llm import piece_trie
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab", b"bababababababab"]
    vocabulary = piece_trie.PieceVocabulary(pieces, max(map(len, pieces)))
    log_p = np.log(np.random.default_rng(5).dirichlet(np.ones(len(pieces)), 2).T)
    words = [b" a", b" abab", b" babababababababa", b" " + b"ab" * 3_000]
    bounds = np.cumsum([0, *map(len, words)])
    trie = piece_trie.WordTrie(np.frombuffer(b"".join(words), np.uint8), bounds, vocabulary)
    got = trie.log_sums(log_p)[trie.terminal]

    def ways(rest):
        if not rest:
            return [[]]
        return [[k, *more] for k, piece in enumerate(pieces) if rest.startswith(piece) for more in ways(rest[len(piece):])]

    used = np.zeros((len(pieces), 2))
    for word, found in zip(words[:3], got):
        for model in range(2):
            weights = [np.exp(log_p[way, model].sum()) for way in ways(word)]
            assert abs(np.log(sum(weights)) - found[model]) < 1e-9
            for way, weight in zip(ways(word), weights):
                np.add.at(used[:, model], way, weight / sum(weights))
    assert np.isfinite(got).all()
    short = piece_trie.WordTrie(np.frombuffer(b"".join(words[:3]), np.uint8), bounds[:4], vocabulary)
    assert np.allclose(short.expected_pieces(log_p, np.ones((3, 2))), used)

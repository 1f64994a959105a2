import random
import re
from collections import Counter
from itertools import product

import numpy as np

from quarterline.llm import line_labels

SCHEMA = "doc_id long, text string, kept string, label int"


def sentence(rng):
    return " ".join(rng.choice(["river", "boat", "bread", "école", "field", "rain"]) for _ in range(9)).capitalize() + "."


def test_lines_of_held_out_texts(spark):
    rng = random.Random(2)
    good = ["\n".join(sentence(rng) for _ in range(5)) for _ in range(80)]
    poor = ["\n".join(" | ".join(sentence(rng)[:-1].upper().split()) for _ in range(5)) for _ in range(80)]
    mixed = [good[0] + "\n\n" + poor[0].split("\n")[0], poor[1] + "\n" + good[1].split("\n")[0]]
    odd = [None, "", "  \n ", "x" * 9_000, "word " * 400]
    texts = good + poor + mixed + odd
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 80), "x") for k in range(160) if k % 3] + [(None, 1, "x"), (4, None, "x")],
                                   "doc_id long, quality int, text string")
    field = line_labels.fit_lines(docs, labels)
    got = {r["doc_id"]: r for r in line_labels.apply_quality_rules(docs, field).collect()}
    assert len(got) == len(texts)
    assert [got[k]["kept"] for k in range(160)] == [k < 80 for k in range(160)]
    assert (got[160]["kept"], got[160]["boilerplate"]) == (True, [6])
    assert (got[161]["kept"], got[161]["boilerplate"]) == (False, [0, 1, 2, 3, 4])
    assert all(got[162 + k]["base_failed"] and not got[162 + k]["kept"] for k in range(len(odd)))
    unlearned = line_labels.fit_lines(docs, labels.limit(0))
    assert all(r["kept"] != r["base_failed"] for r in line_labels.apply_quality_rules(docs, unlearned).collect())
    assert line_labels.apply_quality_rules(docs.limit(0), field).count() == 0


def test_counts_match_plain_ones(spark):
    rng = random.Random(9)
    texts = [None, "", "a  b\n a b\n a b\nA b", "| \n| \n#é*\r\n#é*\r\n"]
    texts += [" ".join(rng.choice(["a", "b", "é$", "c\n"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in enumerate(texts)], SCHEMA)
    field = line_labels.fit_field([], [])
    for r in line_labels.apply_quality_rules(docs, field).collect():
        text = texts[r["doc_id"]] or ""
        words = text.split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + d for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for d in range(8)}
        lines = Counter(line for line in text.split("\n") if line.strip())
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(repeated))


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(4)
    for _ in range(200):
        field = line_labels.LineField(np.zeros(1), rng.normal(size=(2, 2)))
        evidence = rng.normal(size=rng.integers(1, 8)).tolist()

        def weight(labels):
            return sum(e for e, y in zip(evidence, labels) if y) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(evidence)), key=weight)
        assert tuple(map(int, field.decode(evidence))) == best

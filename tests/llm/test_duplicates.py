import hashlib
import random

import pytest
import xxhash

from quarterline.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, digest string, n_words long"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def odd_docs():
    texts = [None, "", " ", "The river", "the RIVER", "ÉCOLE", "école", "École", "x" * 50_000,
             "X" * 50_000, "alone"] + ["copied text"] * 40
    return [(k, t, "own", None) for k, t in enumerate(texts)]


@pytest.mark.parametrize("rows_per_filter", [1 << 20, 15])
def test_exact_copies_match_plain_grouping(spark, rows_per_filter):
    docs = odd_docs()
    marks = exact_dedup.mark_exact_duplicates(spark.createDataFrame(docs, SCHEMA), rows_per_filter=rows_per_filter)
    got = {r["doc_id"]: r for r in marks.collect()}
    groups = {}
    for k, text, *_ in docs:
        groups.setdefault(lowered(text), []).append(k)
    assert len(got) == len(docs)
    for text, ids in groups.items():
        for k in ids:
            assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (max(ids), len(ids), k == max(ids))
            assert got[k]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_unique_rows_are_seldom_taken_for_repeats(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', if(id < 400, id % 200, id)) as text")
    for rows_per_filter in (1 << 20, 6000):
        flagged, total = exact_dedup.flagged_digests(docs, "doc_id", "text", rows_per_filter)
        found = {r["id"] for r in flagged.where("possible").collect()}
        assert total == flagged.count() == 20_000
        assert found >= set(range(400)) and len(found) < 400 + 0.03 * total


@pytest.mark.parametrize("broadcast_texts", [1 << 20, 1])
def test_dropping_keeps_one_whole_row_per_text(spark, broadcast_texts):
    docs = odd_docs() + [(50, "copied text", "own", None), (None, "no id", "own", 1), (None, "no id", "own", 1)]
    docs += [(51, "said twice", "own", 2)] * 2 + [(3, "said twice", "own", 2)]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(docs, SCHEMA), broadcast_texts=broadcast_texts)
    assert kept.columns == ["doc_id", "text", "digest", "n_words"]
    rows = kept.collect()
    assert sorted(lowered(r["text"]) for r in rows) == sorted({lowered(t) for _, t, *_ in docs})
    assert max(r["doc_id"] for r in rows if r["text"] == "copied text") == 50


def test_empty_table_has_no_duplicates(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0


def plain_fingerprint(text):
    words = lowered(text).split()
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(5)
    base = [f"word{rng.randrange(900)}" for _ in range(600)]
    texts = [None, "", "one two", "One  TWO", "é x y z"]
    for k in range(40):  # copies with a few words changed
        words = list(base)
        for _ in range(k % 7):
            words[rng.randrange(600)] = f"new{rng.randrange(99)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    docs = [(k, t, "own", 1) for k, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(spark.createDataFrame(docs, SCHEMA)).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    assert [got[k]["fingerprint"] % 2**64 for k in range(len(texts))] == marks
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert [got[k]["component_id"] for k in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(spark.createDataFrame(docs, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == ["doc_id", "text", "digest", "n_words"]

import random
import re

from quarterline.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "the quick brown fox jumps over the lazy dog while seven small owls watch it from above"


def test_matches_equal_window_search(spark):
    items = [(1, PASSAGE), (2, "Short Item"), (3, None), (4, "..."), (5, PASSAGE), (None, "lost number nine"),
             (6, "lazy")]
    other = " ".join(f"filler{k}" for k in range(300))
    texts = [None, "", "—", PASSAGE.upper(), f"{other} {PASSAGE} {other}", PASSAGE.replace("fox", "cat"),
             "a short, item here", f"{PASSAGE} {PASSAGE}", "lost number nine lost number", other * 30,
             "short", "item short", "school école short item", PASSAGE[:40]]
    docs = [(k, t, 7) for k, t in enumerate(texts)]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, n_hit int"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    for row in found:
        words = WORD.findall((texts[row["doc_id"]] or "").lower())
        hit, ids = set(), set()
        for item, text in items:
            passage = WORD.findall((text or "").lower())
            size = min(13, len(passage))
            windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids.add(item)
        assert (row["n_words"], row["n_hit"], set(row["item_ids"])) == (len(words), len(hit), ids - {None})


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, f"well then {PASSAGE} indeed")], "doc_id long, text string")
    items = spark.createDataFrame([("a", f"see {PASSAGE}")], "item_id string, text string")
    assert [tuple(m) for m in decontamination.find_contamination(docs, items).first()["matches"]] == [("a", 2, 17)]


def test_dropping_follows_the_share(spark):
    filler = " ".join(f"filler{k}" for k in range(400))
    docs = spark.createDataFrame([(1, PASSAGE, 0), (2, f"{PASSAGE} {filler}", 0), (3, None, 0)],
                                 "doc_id long, text string, matches int")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 3
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0


def test_overlapping_passages_of_few_words(spark):
    rng = random.Random(8)
    items = [(k, " ".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))) for k in range(30)]
    docs = [(k, " ".join(rng.choice("abcd") for _ in range(rng.randrange(60)))) for k in range(60)]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"), window=6)
    for row in found.collect():
        words, hit, ids = docs[row["doc_id"]][1].split(), set(), set()
        for item, text in items:
            passage = text.split()
            size = min(6, len(passage))
            for k in range(len(words) - size + 1):
                if any(words[k:k + size] == passage[j:j + size] for j in range(len(passage) - size + 1)):
                    hit |= set(range(k, k + size))
                    ids.add(item)
        assert (row["n_hit"], set(row["item_ids"])) == (len(hit), ids)

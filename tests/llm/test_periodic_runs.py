import hashlib
import random

from quarterline.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start long"


def plain_runs(words):
    """Every lag on its own, keeping the stretches without a smaller period."""
    runs = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(24, 3 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                runs.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "A a " * 30, "\t".join(["x", "y", "z"] * 300)]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            loop = [rng.choice("abcé") for _ in range(rng.randrange(1, 50))]
            words += (loop * 8)[:rng.randrange(1, 6 * len(loop) + 1)]
        texts.append(" ".join(words))
    return texts + texts[-1:]


def test_runs_match_a_search_over_every_lag(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    short = {r["doc_id"]: r for r in periodic_runs.summarize_runs(docs).collect()}
    assert len(got) == len(short) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in got[k]["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0]), default=(None, None, None))
        assert (short[k]["start"], short[k]["length"], short[k]["period"]) == best
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert short[k]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_empty_table_has_no_runs(spark):
    assert periodic_runs.summarize_runs(spark.createDataFrame([], SCHEMA)).count() == 0

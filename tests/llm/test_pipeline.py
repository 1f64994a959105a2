import hashlib
import random
import zlib

import corpus_pipeline
from quarterline.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up(rng, words):
    return " ".join("".join(rng.choice(["ba", "no", "ti", "re", "sol"]) for _ in range(rng.randrange(1, 4)))
                    for _ in range(words)).capitalize() + "."


def write_tables(spark, folder):
    """Documents made up for this test: ids 0 to 149 are good, 200 to 249 shouted, 300
    to 302 copies of document 0, 310 a near copy of 1, 320 holds a benchmark text."""
    rng = random.Random(12)
    texts = {k: made_up(rng, 700 if k == 1 else 80) for k in range(150)}
    texts |= {200 + k: " ".join(f"{w.upper()}!!" for w in texts[k].split()) for k in range(50)}
    texts |= {300 + k: texts[0].upper().lower().capitalize() for k in range(3)}
    texts[310] = texts[1][:-1] + " too."
    passage = made_up(rng, 60)
    texts |= {320: f"{made_up(rng, 30)} {passage}", 400: None, 401: ""}
    rows = [(k, t, "en", "own", len(t or "")) for k, t in texts.items()]
    tables = {"documents": (rows, DOCUMENTS), "benchmark": ([("b1", passage), (None, None)], "item_id string, text string"),
              "labels": ([(k, int(k < 150), 0) for k in texts if k < 250 and k % 5], "doc_id long, quality int, toxic int")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return texts


def test_each_stage_drops_what_it_should(spark, tmp_path):
    texts = write_tables(spark, str(tmp_path))
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "best-fit packing"
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert not kept & set(range(200, 250)) and 320 not in kept
    assert kept & {0, 300, 301, 302} == {302} and kept & {1, 310} == {1}
    assert kept >= set(range(2, 150)) and kept <= set(texts)


def test_reported_columns(spark, tmp_path):
    texts = write_tables(spark, str(tmp_path))
    root = str(tmp_path)
    found = {r["doc_id"]: r for r in jobs.contaminated_documents(spark, root).collect()}
    assert set(found) == set(texts) and found[320]["contaminated"] and found[320]["n_items"] == 1
    assert found[320]["items_sha256"] == hashlib.sha256(b"b1").hexdigest()
    assert found[2]["items_sha256"] == hashlib.sha256(b"").hexdigest() and not found[2]["contaminated"]
    for job in (jobs.scored_quality, jobs.identified_languages):
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in job(spark, root).collect())
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in jobs.scored_quality(spark, root).collect())
    marks = {r["doc_id"]: r for r in jobs.near_duplicates(spark, root).collect()}
    assert marks[400]["fingerprint"] == marks[401]["fingerprint"] == "0" * 16 and marks[401]["component_id"] == 400
    assert all(len(r["fingerprint"]) == 16 for r in marks.values())

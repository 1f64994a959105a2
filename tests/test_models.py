import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterline import jobs
from quarterline.plans import models as M
from quarterline.plans import models_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("persistence_confusion", S.PERSISTENCE_CONFUSION_SQL),
    ("persistence_scores", S.PERSISTENCE_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"{folder} tables absent")
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql, digits=8)


def _pairs(spark, text):
    return spark.createDataFrame([(p[0], p[1]) for p in text.split()],
                                 "return_type string, predicted_label string")


def _brute_predict(train, query, k, weights, p):
    """Plain Python k-NN with the same tie rules."""
    dist = []
    for rid, key, label, x in train:
        s = sum(abs(a - b) ** p for a, b in zip(query, x))
        d = s if p == 1 else math.sqrt(s)
        dist.append((d, key, rid, label))
    dist.sort()
    near = dist[:k]
    votes = {}
    zeros = [n for n in near if n[0] == 0]
    for d, _, _, label in near:
        if weights == "uniform":
            w = 1.0
        elif zeros:
            w = 1.0 if d == 0 else 0.0
        else:
            w = 1.0 / d
        votes[label] = votes.get(label, 0.0) + w
    best = max(votes.values())
    return min(lab for lab, v in votes.items() if v == best)


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    return jobs.model_matrix(spark, sf001)


def test_model_matrix_laws(spark, matrix):
    n = matrix.n_train + matrix.n_test
    assert matrix.n_test == math.ceil(0.25 * n)
    counts = {r.split: r.n for r in matrix.frame.groupBy("split")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"train": matrix.n_train, "test": matrix.n_test}
    lo_hi = matrix.train().select(F.explode("features").alias("x")).agg(
        F.min("x"), F.max("x")).collect()[0]
    assert 0.0 <= lo_hi[0] and lo_hi[1] <= 1.0
    width = {len(r.features) for r in matrix.frame.collect()}
    assert width == {6 + len(matrix.sectors)}


def test_split_is_partition_free(spark, sf001, matrix):
    feats = jobs.features(jobs._tables(spark, sf001))
    again = M.model_matrix(feats.repartition(5, "sector"))
    key = ["adsh", "split"]
    assert sorted(map(tuple, matrix.frame.select(*key).collect())) == \
        sorted(map(tuple, again.frame.select(*key).collect()))


def test_folds_are_balanced(spark, matrix):
    folded = M.stratified_folds(matrix.train(), 5)
    per = {}
    for r in M.fold_counts(folded).collect():
        per.setdefault(r.return_type, {})[r.fold] = r.n
    total = 0
    for cls, sizes in per.items():
        values = [sizes.get(f, 0) for f in range(5)]
        assert max(values) - min(values) <= 1
        assert values == sorted(values, reverse=True)
        total += sum(values)
    assert total == matrix.n_train
    assert folded.select("row_id").distinct().count() == matrix.n_train


def test_majority_law(spark, matrix):
    r = M.majority_eval(matrix).collect()[0]
    assert r.weighted_precision == pytest.approx(r.accuracy ** 2)
    assert r.n_test == math.ceil(0.25 * (r.n_train + r.n_test))


@pytest.mark.parametrize("kind", ["knn", "forest", "svm"])
def test_stored_model_scores_like_the_live_one(spark, sf001, matrix, tmp_path, kind):
    if kind == "knn":
        fitted = M.refit_knn(matrix, {"k": 7, "weights": "distance", "p": 1})
        live = M.knn_predict(matrix.train(), matrix.test(), 7, "distance", 1)
    elif kind == "forest":
        fitted = M.fit_classifier(M.forest_classifier(trees=3), matrix.train())
        live = fitted.predict(matrix.test())
    else:
        fitted = M.fit_svm(matrix.train(), len(matrix.mins), matrix.n_train)
        live = fitted.predict(matrix.test())
    path = M.save_model(spark, matrix, fitted, str(tmp_path / "model"))
    scored = M.score_with_saved_model(spark.newSession(), path, jobs.features(jobs._tables(spark, sf001)))
    stored = {r.adsh: r.predicted_label for r in scored.collect()}
    assert all(stored[r.adsh] == r.predicted_label for r in live.collect())


def test_grid_search_matches_plain_cross_validation(spark, matrix):
    grid = M.knn_grid_search(matrix.train(), ks=(5, 6), ps=(1,)).collect()
    folded = M.stratified_folds(matrix.train()).collect()
    for r in grid:
        hits = sum(_brute_predict([(t.row_id, t.adsh, t.return_type, t.features) for t in folded if t.fold != q.fold],
                                  q.features, r.n_neighbors, r.weights, r.p) == q.return_type for q in folded)
        assert r.cv_accuracy == pytest.approx(hits / len(folded))
    order = sorted(grid, key=lambda r: (-r.cv_accuracy, r.n_neighbors, r.p, r.weights != "uniform"))
    assert [r["rank"] for r in order] == [1, 2, 3, 4]


def test_neighbour_table_is_ordered_and_complete(matrix):
    rows = M.neighbour_table(matrix, k=4).collect()
    assert len(rows) == 4 * matrix.n_test
    assert {r["rank"] for r in rows} == {1, 2, 3, 4}


def _separated(spark):
    """Two well-separated classes in two features."""
    rng = np.random.default_rng(11)
    rows = [(i, f"a{i}", ("negative", "positive")[i % 2], "test" if i % 4 > 1 else "train",
             [float(x) for x in rng.normal(i % 2, 0.1, 2)]) for i in range(400)]
    frame = spark.createDataFrame(rows, "row_id long, adsh string, return_type string, split string, features array<double>")
    return M.ModelMatrix(frame, [], [0.0, 0.0], [1.0, 1.0], 200, 200)


def test_models_beat_the_majority_on_separated_classes(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    mm = _separated(spark)
    majority = M.majority_eval(mm).first().accuracy
    for found in (M.random_forest_eval(mm), M.svm_eval(mm), M.classifier_eval(mm, DecisionTreeClassifier(), "tree")):
        assert found.first().accuracy > 0.95 > majority


def test_forest_does_not_depend_on_partitions(matrix):
    def labels(train):
        found = M.fit_classifier(M.forest_classifier(), train).predict(matrix.test())
        return {r.row_id: r.predicted_label for r in found.collect()}
    assert labels(matrix.train()) == labels(matrix.train().repartition(7, "adsh"))


def test_forest_is_not_sent_to_every_task(matrix):
    """Rows keep their places in the trees, and the forest is the same as without."""
    def labels(classifier):
        found = M.fit_classifier(classifier, matrix.train()).predict(matrix.test())
        return {r.row_id: r.predicted_label for r in found.collect()}
    assert M.forest_classifier().getCacheNodeIds()
    assert labels(M.forest_classifier()) == labels(M.forest_classifier().setCacheNodeIds(False))


def _clustered(spark, per_cluster, clusters=12, seed=5):
    """Rows around far-apart centres; one centre holds a third of them as copies."""
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 100, size=(clusters, 4))
    points = [c + rng.normal(0, 0.5, 4) for c in centres for _ in range(per_cluster)]
    points += [centres[0]] * (len(points) // 2)
    return [(i, f"k{i % 97:02d}", "positive", list(map(float, x)), i % 5) for i, x in enumerate(points)]


def test_training_rows_are_dealt_to_many_tasks(spark, monkeypatch):
    from pyspark.ml.classification import LogisticRegression
    parts = []
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()))
    train = spark.range(45_000).select(
        F.col("id").alias("row_id"), F.lit("a").alias("adsh"), F.array(F.rand(1)).alias("features"),
        F.when(F.col("id") % 2 == 0, "positive").otherwise("negative").alias("return_type"))
    M.fit_classifier(LogisticRegression(), train)
    assert parts == [5]


@pytest.fixture
def unmerged(spark):
    """Small shuffle partitions stay apart, as those of a large job do."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    yield
    spark.conf.set(merging, "true")

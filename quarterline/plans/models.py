"""Model matrix, classifiers and their evaluation on the feature table.

The feature table has one row per complete filing.  ``model_matrix`` encodes
the sector as indicators, splits the rows with a seeded hash rank (exactly
ceil(25%) test rows, the same under any partitioning) and scales each feature
to the training range.  The classifiers are:

* a majority baseline;
* exact k-nearest neighbours through the blocked join of
  :mod:`quarterline.operators.neighbours`, with a cross-validated grid search
  that reuses one neighbour table per distance metric for every k and weighting;
* a Spark ML random forest;
* a Gaussian-kernel support-vector classifier, the kernel approximated with
  random Fourier features and the classes handled one against the rest.

Every score is an aggregation of a prediction table; see
:mod:`quarterline.operators.metrics`.
"""

from __future__ import annotations

import functools
import logging
import math
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.functions import RETURN_CLASSES, is_finite, log_return, return_class
from quarterline.operators import metrics, neighbours
from quarterline.operators.nearest_classifier import NearestNeighbours
from quarterline.operators.ranking import seeded_rank
from quarterline.plans.dataset import FEATURE_COLUMNS
from quarterline.session import stored

log = logging.getLogger("quarterline.models")

SEED = 1205
TEST_SHARE = 0.25
MAX_TREE_DEPTH = 30  # the deepest that Spark ML grows
TRAIN_PARTITION_ROWS = 10_000  # 40 MB of kernel features
LABEL = "return_type"
GRID_K = tuple(range(5, 50))
GRID_WEIGHTS = ("uniform", "distance")
GRID_P = (1, 2)
CANDIDATES_AT_ONCE = 4
EVAL_COLUMNS = ["model", "n_train", "n_test", "accuracy", "weighted_precision"]


# ------------------------------------------------------------ persistence

def _classed_quarters(qprices: DataFrame) -> DataFrame:
    r = log_return("stock_price", "next_period_price")
    return (qprices.select("ticker", "period", "next_period", return_class(r).alias("cls"),
                           F.abs(r).alias("move"))
            .where(F.col("cls").isNotNull()))


def persistence_pairs(qprices: DataFrame) -> DataFrame:
    """(true, predicted) class pairs of the forecast 'next quarter's class is
    this quarter's': a row is paired with the same ticker's row that ends
    where it starts.  ``move`` is the size of the true row's log return."""
    now = _classed_quarters(qprices)
    before = now.select("ticker", F.col("next_period").alias("period"),
                        F.col("cls").alias("predicted_label"))
    return (now.join(before, ["ticker", "period"])
            .select(F.col("cls").alias("true_label"), "predicted_label", "move"))


def weighted_confusion(qprices: DataFrame, labels: tuple[str, ...] = RETURN_CLASSES,
                       sample_weight: str = "move", normalize: str | None = "precision") -> DataFrame:
    """The persistence forecast's mistakes by the size of the moves missed."""
    return metrics.weighted_confusion(persistence_pairs(qprices), sample_weight, labels, normalize)


def persistence_confusion(qprices: DataFrame) -> DataFrame:
    return metrics.confusion(persistence_pairs(qprices), "true_label", "predicted_label")


def persistence_scores(qprices: DataFrame,
                       labels: tuple[str, ...] = RETURN_CLASSES) -> DataFrame:
    s = metrics.scores(persistence_pairs(qprices), "true_label", "predicted_label", labels)
    return s.select(F.col("rows").alias("pairs"), "accuracy", "weighted_precision")


# ----------------------------------------------------------- model matrix

@dataclass
class ModelMatrix:
    """Scaled rows (row_id, adsh, return_type, split, features) and the
    encoding they were built with."""

    frame: DataFrame
    sectors: list[str]
    mins: list[float]
    maxs: list[float]
    n_train: int
    n_test: int

    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")


def finite_rows(features: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & is_finite(c)
    return features.where(cond)


def encode(features: DataFrame, sectors: list[str]) -> DataFrame:
    """``raw``: the six numeric features then one 0/1 indicator per sector of
    ``sectors``; a sector not in the list gets all zeros."""
    indicators = [(F.col("sector") == F.lit(s)).cast("double") for s in sectors]
    indicators = [F.coalesce(x, F.lit(0.0)) for x in indicators]
    return features.withColumn(
        "raw", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS], *indicators))


def scale(df: DataFrame, mins: list[float], maxs: list[float]) -> DataFrame:
    """``features``: each position of ``raw`` as (x - min) / (max - min), 0
    where max = min; values outside the range are not clipped."""
    lo = F.array(*[F.lit(float(v)) for v in mins])
    span = F.array(*[F.lit(float(b) - float(a)) for a, b in zip(mins, maxs)])
    scaled = F.transform(
        "raw", lambda x, i: F.when(span[i] == 0, F.lit(0.0)).otherwise((x - lo[i]) / span[i]))
    return df.withColumn("features", scaled).drop("raw")


def sector_names(rows: DataFrame) -> list[str]:
    """The distinct sectors of ``rows``, sorted."""
    found = rows.select("sector").where(F.col("sector").isNotNull()).distinct().collect()
    return sorted(r[0] for r in found)


def feature_range(rows: DataFrame, sectors: list[str]) -> tuple[list[float], list[float]]:
    """Smallest and largest value of each position of ``raw``; 0 without rows."""
    bounds = (rows.select(F.posexplode("raw").alias("i", "x"))
              .groupBy("i").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect())
    found = {r["i"]: (r["lo"], r["hi"]) for r in bounds}
    both = [found.get(i, (0.0, 0.0)) for i in range(len(FEATURE_COLUMNS) + len(sectors))]
    return [lo for lo, _ in both], [hi for _, hi in both]


def model_matrix(features: DataFrame, seed: int = SEED,
                 test_share: float = TEST_SHARE) -> ModelMatrix:
    """Encode, split and scale the finite feature rows; the result is
    checkpointed so every model reads the same rows."""
    rows = finite_rows(features).select("adsh", LABEL, "sector", *FEATURE_COLUMNS)
    sectors = sector_names(rows)
    ranked = seeded_rank(encode(rows, sectors), ["adsh"], seed, out="row_id").checkpoint()
    n = ranked.count()
    n_test = math.ceil(test_share * n)
    split = ranked.withColumn(
        "split", F.when(F.col("row_id") <= n_test, "test").otherwise("train"))
    mins, maxs = feature_range(split.where(F.col("split") == "train"), sectors)
    frame = scale(split, mins, maxs).select(
        F.col("row_id").cast("long"), "adsh", LABEL, "split", "features").checkpoint()
    return ModelMatrix(frame, sectors, mins, maxs, n - n_test, n_test)


def stratified_folds(train: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """``fold`` 0..k-1 within each return class, sizes differing by at most
    one with the larger folds first (fold = seeded rank mod k)."""
    ranked = seeded_rank(train, ["adsh"], seed + 1, groups=[LABEL], out="_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_r")


def fold_counts(folded: DataFrame) -> DataFrame:
    return folded.groupBy(LABEL, "fold").agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------- evaluation

def eval_row(model: str, preds: DataFrame, n_train: int, n_test: int) -> DataFrame:
    s = metrics.scores(preds, LABEL, "predicted_label")
    return s.select(F.lit(model).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
                    F.lit(n_test).cast("bigint").alias("n_test"), "accuracy",
                    "weighted_precision")


def majority_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every test row predicted as the most frequent training class, ties to
    the alphabetically first."""
    top = (train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(LABEL)).first())
    return test.withColumn("predicted_label", F.lit(top[LABEL] if top else None).cast("string"))


def _queries(df: DataFrame, fold: str | None = None) -> DataFrame:
    return df.select(F.col("row_id").alias("q_id"),
                     (F.col(fold) if fold else F.lit(None)).cast("int").alias("q_fold"),
                     "features")


def _reference(df: DataFrame, fold: str | None = None) -> DataFrame:
    return df.select(F.col("row_id").alias("r_id"), F.col("adsh").alias("r_key"),
                     F.col(LABEL).alias("r_label"),
                     (F.col(fold) if fold else F.lit(None)).cast("int").alias("r_fold"),
                     "features")


def knn_predict(train: DataFrame, rows: DataFrame, k: int = 5, weights: str = "uniform",
                p: int = 2) -> DataFrame:
    """``rows`` with ``predicted_label`` by exact k-nearest neighbours among
    ``train`` (both carry row_id, adsh, return_type and scaled features)."""
    near = neighbours.nearest(_queries(rows), _reference(train), k, p)
    voted = neighbours.vote(near, [k]).where(F.col("weights") == weights)
    return rows.join(voted.select(F.col("q_id").alias("row_id"), "predicted_label"),
                     "row_id", "left")


def _vectors(df: DataFrame, col: str = "features") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn("vec", array_to_vector(col))


@dataclass
class Kernel:
    """Random Fourier features that a classifier reads instead of the scaled ones."""

    width: int
    gamma: float
    seed: int = SEED

    def features(self, df: DataFrame) -> DataFrame:
        return fourier_features(df, self.width, self.gamma, seed=self.seed)


@dataclass
class FittedClassifier:
    """Any fitted Spark ML classifier with the classes its numbers stand for.
    Without a model, the one class is predicted for every row."""

    classes: list[str]
    model: object | None = None
    kernel: Kernel | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``predicted_label``."""
        if self.model is None:
            return rows.withColumn("predicted_label", F.lit(self.classes[0] if self.classes else None).cast("string"))
        inputs = _vectors(self.kernel.features(rows), "rff") if self.kernel else _vectors(rows)
        names = F.array(*[F.lit(c) for c in self.classes])
        return self.model.transform(inputs).select(
            *rows.columns, F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_label"))

    def save(self, spark: SparkSession, path: str) -> None:
        kernel = self.kernel and (self.kernel.width, self.kernel.gamma, self.kernel.seed)
        spark.createDataFrame([(self.classes, self.model is not None, kernel)],
                              "classes array<string>, has_model boolean, "
                              "kernel struct<width: int, gamma: double, seed: int>") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/classes")
        if self.model is not None:
            self.model.write().save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedClassifier:
        from pyspark.ml.util import DefaultParamsReader
        found = spark.read.parquet(f"{path}/classes").first()
        model = DefaultParamsReader.loadParamsInstance(f"{path}/model", spark) if found["has_model"] else None
        return cls(list(found["classes"]), model, Kernel(*found["kernel"]) if found["kernel"] else None)


def fit_classifier(classifier, train: DataFrame, kernel: Kernel | None = None) -> FittedClassifier:
    """Fit any Spark ML classifier, given ready to fit but for its input columns.

    Training rows are dealt by ``row_id`` and sorted, so a seeded classifier
    sees them in the same order however ``train`` was partitioned.  Only classes
    with training rows are learned.
    """
    sizes = {r[0]: r[1] for r in train.groupBy(LABEL).count().collect()}
    present = sorted(c for c in RETURN_CLASSES if c in sizes)
    if len(present) < 2:
        return FittedClassifier(present)
    classes = F.array(*[F.lit(c) for c in present])
    inputs = stored(kernel.features(train), "kernel_features") if kernel else train
    rows = _vectors(inputs, "rff" if kernel else "features").where(F.col(LABEL).isin(*present)).select(
        "row_id", "adsh", "vec", (F.array_position(classes, F.col(LABEL)) - 1).cast("double").alias("label"))
    parts = max(1, math.ceil(sum(sizes.values()) / TRAIN_PARTITION_ROWS))
    ordered = rows.repartition(parts, "row_id").sortWithinPartitions("row_id")
    model = classifier.copy({classifier.featuresCol: "vec", classifier.labelCol: "label"}) \
        .fit(ordered)
    deepest = max((tree.depth for tree in getattr(model, "trees", [])), default=0)
    if deepest >= MAX_TREE_DEPTH:
        log.warning("a tree reached the depth limit of %d; its leaves may be mixed", deepest)
    return FittedClassifier(present, model, kernel)


def forest_classifier(seed: int = SEED, trees: int = 10, bins: int = 256):
    """Bootstrap forest of Gini trees grown to Spark's depth limit, √d features
    tried per split; the highest mean class probability wins.  Splits are chosen
    among ``bins`` quantiles of a feature; more bins cost memory.

    Spark keeps each row's place in the trees.  Otherwise every task would get all
    trees again at each level, and deep trees have about as many nodes as rows."""
    from pyspark.ml.classification import RandomForestClassifier
    return RandomForestClassifier(
        numTrees=trees, maxDepth=MAX_TREE_DEPTH, maxBins=bins, minInstancesPerNode=1,
        featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True, subsamplingRate=1.0,
        cacheNodeIds=True, seed=seed)


def fourier_features(df: DataFrame, width: int, gamma: float, dims: int = 512,
                     seed: int = SEED) -> DataFrame:
    """``rff``: random Fourier features whose inner products approximate the
    kernel exp(-gamma·|x - y|²) (Rahimi and Recht, 2007)."""
    from pyspark.sql.functions import pandas_udf
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(width, dims))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    norm = math.sqrt(2.0 / dims)

    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy()).astype(np.float64)
        z = norm * np.cos(m @ w + b)
        return pd.Series(list(z))

    return df.withColumn("rff", project("features"))


def fit_svm(train: DataFrame, width: int, n_train: int, c: float = 1.0,
            seed: int = SEED) -> FittedClassifier:
    """Gaussian-kernel SVM with gamma = 1/d and penalty C, on random Fourier
    features with one linear SVM per class against the rest."""
    from pyspark.ml.classification import LinearSVC, OneVsRest
    svc = LinearSVC(regParam=1.0 / (c * max(1, n_train)), maxIter=100, tol=1e-3, standardization=False,
                    featuresCol="vec", labelCol="label", fitIntercept=True)
    # The per-class fits are independent, so they run side by side.
    return fit_classifier(OneVsRest(classifier=svc, parallelism=len(RETURN_CLASSES)), train,
                          Kernel(width, 1.0 / max(1, width), seed))


def majority_eval(mm: ModelMatrix) -> DataFrame:
    return eval_row("majority", majority_predict(mm.train(), mm.test()), mm.n_train, mm.n_test)


def knn_eval(mm: ModelMatrix, k: int = 5, weights: str = "uniform", p: int = 2,
             model: str = "knn") -> DataFrame:
    return eval_row(model, knn_predict(mm.train(), mm.test(), k, weights, p),
                    mm.n_train, mm.n_test)


def random_forest_eval(mm: ModelMatrix, seed: int = SEED) -> DataFrame:
    return classifier_eval(mm, forest_classifier(seed), "random_forest")


def svm_eval(mm: ModelMatrix, seed: int = SEED) -> DataFrame:
    fitted = fit_svm(mm.train(), len(mm.mins), mm.n_train, seed=seed)
    return eval_row("svm", fitted.predict(mm.test()), mm.n_train, mm.n_test)


def classifier_eval(mm: ModelMatrix, classifier, name: str) -> DataFrame:
    """Test scores of any Spark ML classifier on the shared split."""
    return eval_row(name, fit_classifier(classifier, mm.train()).predict(mm.test()),
                    mm.n_train, mm.n_test)


def neighbour_table(mm: ModelMatrix, k: int = 5, p: int = 2) -> DataFrame:
    """Each test row's ``k`` nearest training rows, nearest first."""
    near = neighbours.nearest(_queries(mm.test()), _reference(mm.train()), k, p)
    tested = mm.test().select(F.col("row_id").alias("q_id"), "adsh", LABEL)
    return near.join(tested, "q_id").select(
        "adsh", LABEL, F.col("rank").cast("int").alias("rank"),
        F.col("r_key").alias("neighbour_adsh"), F.col("r_label").alias("neighbour_return_type"),
        "distance")


# ------------------------------------------------------------ grid search

def knn_grid_search(train: DataFrame, folds: int = 5, ks=GRID_K, weightings=GRID_WEIGHTS,
                    ps=GRID_P, scoring: str = "accuracy", seed: int = SEED) -> DataFrame:
    """Cross-validated score of every (n_neighbors, weights, p), pooled over
    the training rows, with its rank.

    One neighbour table per metric holds each row's max(ks) nearest rows of
    the other folds; running vote sums give every k and weighting from it.
    """
    folded = stratified_folds(train, folds, seed).checkpoint()
    kmax = max(ks)
    truth = folded.select(F.col("row_id").alias("q_id"), LABEL)
    tables = []
    for p in ps:
        near = neighbours.nearest(_queries(folded, "fold"), _reference(folded, "fold"), kmax, p)
        voted = neighbours.vote(near, ks).where(F.col("weights").isin(*weightings))
        preds = voted.join(truth, "q_id")
        if scoring == "accuracy":
            score = preds.groupBy("k", "weights").agg(
                F.avg((F.col(LABEL) == F.col("predicted_label")).cast("double"))
                .alias("cv_accuracy"))
        else:
            score = _pooled_precision(preds)
        tables.append(score.withColumn("p", F.lit(p)))
    scores = tables[0]
    for t in tables[1:]:
        scores = scores.unionByName(t)
    # The grid has a fixed, small number of candidates.
    order = Window.orderBy(F.desc("cv_accuracy"), F.asc("k"), F.asc("p"),
                           F.when(F.col("weights") == "uniform", 0).otherwise(1))
    return scores.select(F.col("k").cast("int").alias("n_neighbors"), "weights",
                         F.col("p").cast("int").alias("p"), "cv_accuracy",
                         F.row_number().over(order).cast("int").alias("rank"))


def _pooled_precision(preds: DataFrame) -> DataFrame:
    cells = preds.groupBy("k", "weights", LABEL, "predicted_label").agg(
        F.count(F.lit(1)).alias("n"))
    true_n = cells.groupBy("k", "weights", F.col(LABEL).alias("label")).agg(
        F.sum("n").alias("true_n"))
    pred_n = cells.groupBy("k", "weights", F.col("predicted_label").alias("label")).agg(
        F.sum("n").alias("pred_n"),
        F.sum(F.when(F.col(LABEL) == F.col("predicted_label"), F.col("n")).otherwise(0))
        .alias("hit_n"))
    per = (true_n.join(pred_n, ["k", "weights", "label"], "full")
           .where(F.col("label").isin(*RETURN_CLASSES))
           .select("k", "weights", F.coalesce("true_n", F.lit(0)).alias("true_n"),
                   F.when(F.col("pred_n") > 0, F.col("hit_n") / F.col("pred_n"))
                   .otherwise(0.0).alias("prec")))
    return per.groupBy("k", "weights").agg(
        (F.sum(F.col("true_n") * F.col("prec")) / F.sum("true_n")).alias("cv_accuracy"))


def best_candidate(grid: DataFrame) -> dict:
    """The rank-1 row of a grid-search table."""
    row = grid.where(F.col("rank") == 1).collect()[0]
    return {"k": int(row["n_neighbors"]), "weights": row["weights"], "p": int(row["p"])}


def tuned_predictions(mm: ModelMatrix, scoring: str = "accuracy") -> tuple[DataFrame, dict]:
    grid = knn_grid_search(mm.train(), scoring=scoring)
    best = best_candidate(grid)
    print(f"tuned k-NN: n_neighbors={best['k']} weights={best['weights']} p={best['p']}")
    return knn_predict(mm.train(), mm.test(), best["k"], best["weights"], best["p"]), best


def tuned_knn_report(mm: ModelMatrix) -> DataFrame:
    preds, _ = tuned_predictions(mm)
    preds = preds.checkpoint()
    cm = metrics.confusion(preds, LABEL, "predicted_label")
    s = metrics.scores(preds, LABEL, "predicted_label").first()
    return cm.select("true_label", "predicted_label", "n", "by_predicted",
                     F.lit(s["accuracy"]).cast("double").alias("accuracy"),
                     F.lit(s["weighted_precision"]).cast("double").alias("weighted_precision"))


def compare_models(mm: ModelMatrix) -> DataFrame:
    tuned, _ = tuned_predictions(mm)
    rows = [majority_eval(mm), svm_eval(mm), random_forest_eval(mm), knn_eval(mm),
            eval_row("knn_tuned", tuned, mm.n_train, mm.n_test)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ----------------------------------------------------------- stored models

def refit_knn(mm: ModelMatrix, best: dict) -> FittedClassifier:
    """The chosen k-NN setting fitted on all training rows."""
    return fit_classifier(NearestNeighbours(**best), mm.train())


def save_model(spark: SparkSession, mm: ModelMatrix, fitted: FittedClassifier, path: str) -> str:
    """Write any fitted classifier with the sector list and scaling bounds that
    its inputs need, under ``path``."""
    bounds = spark.createDataFrame([(mm.sectors, [float(x) for x in mm.mins], [float(x) for x in mm.maxs])],
                                   "sectors array<string>, mins array<double>, maxs array<double>")
    bounds.coalesce(1).write.mode("errorifexists").parquet(f"{path}/inputs")
    fitted.save(spark, f"{path}/classifier")
    return path


def score_with_saved_model(spark: SparkSession, path: str, features: DataFrame) -> DataFrame:
    """Load a stored model and predict every finite feature row."""
    inputs = spark.read.parquet(f"{path}/inputs").first()
    rows = finite_rows(features).select("adsh", LABEL, "sector", *FEATURE_COLUMNS)
    scaled = scale(encode(rows, list(inputs["sectors"])), list(inputs["mins"]), list(inputs["maxs"]))
    queries = seeded_rank(scaled, ["adsh"], SEED, out="row_id").checkpoint()
    return FittedClassifier.load(spark, f"{path}/classifier").predict(queries) \
        .select("adsh", LABEL, "predicted_label")


# -------------------------------------------------- search for any classifier

def candidate_settings(classifier, settings: dict) -> str:
    named = {getattr(param, "name", param): value for param, value in settings.items()}
    return ", ".join([type(classifier).__name__, *(f"{k}={named[k]}" for k in sorted(named))])


def cross_validate(classifier, settings: dict, folded: DataFrame, folds: int) -> DataFrame:
    """Every row of ``folded`` predicted by a model that was fitted on the other
    folds only."""
    parts = []
    for fold in range(folds):
        held_out = F.col("fold") == fold
        fitted = fit_classifier(classifier.copy(settings), folded.where(~held_out))
        parts.append(fitted.predict(folded.where(held_out)).select(LABEL, "predicted_label"))
    return functools.reduce(DataFrame.unionByName, parts)


def tune_classifier(mm: ModelMatrix, candidates: list[tuple], path: str, folds: int = 5,
                    scoring: str = "accuracy", seed: int = SEED) -> DataFrame:
    """Rank candidates, given as (Spark ML classifier, parameter map), by their
    score pooled over all training rows; ``scoring`` is ``accuracy`` or
    ``weighted_precision``.

    The best one is fitted on all training rows and stored under ``path``.  The copy
    read back from there gives the test scores.  Test rows play no part before.
    """
    spark = mm.frame.sparkSession
    folded = stratified_folds(mm.train(), folds, seed).checkpoint()

    def score(candidate: tuple) -> float:
        preds = cross_validate(*candidate, folded, folds)
        return metrics.scores(preds, LABEL, "predicted_label").first()[scoring]

    with ThreadPool(CANDIDATES_AT_ONCE) as pool:
        found = pool.map(inheritable_thread_target(spark)(score), candidates)
    order = sorted(range(len(candidates)), key=lambda i: (-(found[i] or 0.0), i))
    classifier, settings = candidates[order[0]]
    save_model(spark, mm, fit_classifier(classifier.copy(settings), mm.train()), path)
    best = FittedClassifier.load(spark, f"{path}/classifier").predict(mm.test())
    tested = metrics.scores(best, LABEL, "predicted_label").first()
    rows = [(i + 1, candidate_settings(*candidates[i]), found[i], rank,
             *((tested["accuracy"], tested["weighted_precision"]) if rank == 1 else (None, None)))
            for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(rows, "candidate int, settings string, cv_score double, rank int, "
                                       "test_accuracy double, test_precision double")

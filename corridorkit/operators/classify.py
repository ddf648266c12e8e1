"""Pixel classifiers on the feature table: logistic regression, random forest, naive Bayes.

Models are Spark ML estimators fitted on the training split.  Inputs are the eight bands
narrowed to 32-bit floats in fixed order.  Training data is repartitioned by cell hash into a
fixed number of partitions and sorted before fitting, so a seeded forest gives the same
trees however the input arrived.  Only model parameters (a few numbers per class) ever
reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridorkit.operators import metrics
from corridorkit.operators.examples import _EXAMPLES_SQL, CELL_KEY, feature_array
from corridorkit.sources.feature_table import FEATURES

MODEL_NAMES = ("logistic", "forest", "bayes")


@dataclass(frozen=True)
class ModelSettings:
    """Estimator settings; the defaults are the workload's reference settings."""

    lr_max_iter: int = 10
    lr_reg: float = 0.3
    lr_elastic_net: float = 0.8
    lr_tol: float = 1e-6
    rf_trees: int = 20
    rf_depth: int = 5
    rf_bins: int = 32
    rf_seed: int = 42
    nb_smoothing: float = 1.0
    nb_type: str = "multinomial"


def with_vector(df: DataFrame) -> DataFrame:
    """Add the model input ``features`` vector: [b1..b7, b10] as 32-bit floats.

    A missing band (possible on corridor cells whose scene lacks a band) enters as NaN,
    which tree models route the same way every time, so such rows are still scored.
    """
    filled = F.transform(feature_array(), lambda v: F.coalesce(v, F.lit(float("nan")).cast("float")))
    return df.withColumn("features", array_to_vector(filled))


def fit_input(train: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows in a layout that does not depend on how the input was partitioned.

    They are spread over ``partitions`` tasks, by default as many as the session's shuffles.
    """
    partitions = partitions or int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_vector(train)
        .repartition(partitions, *CELL_KEY)
        .sortWithinPartitions(*CELL_KEY, *FEATURES, "label")
        .select(*CELL_KEY, "features", "label")
    )


def logistic(settings: ModelSettings = ModelSettings()) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial",
        maxIter=settings.lr_max_iter, regParam=settings.lr_reg,
        elasticNetParam=settings.lr_elastic_net, tol=settings.lr_tol,
        fitIntercept=True, standardization=True,
    )


def forest(settings: ModelSettings = ModelSettings()) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=settings.rf_trees,
        maxDepth=settings.rf_depth, maxBins=settings.rf_bins, impurity="gini",
        bootstrap=True, featureSubsetStrategy="auto", seed=settings.rf_seed,
    )


def bayes(settings: ModelSettings = ModelSettings()) -> NaiveBayes:
    return NaiveBayes(
        featuresCol="features", labelCol="label", modelType=settings.nb_type,
        smoothing=settings.nb_smoothing,
    )


def fit_models(train: DataFrame, settings: ModelSettings = ModelSettings()) -> dict[str, Model]:
    """Fit the three classifiers on the same (cached) training rows."""
    data = fit_input(train).cache()
    try:
        return {
            "logistic": logistic(settings).fit(data),
            "forest": forest(settings).fit(data),
            "bayes": bayes(settings).fit(data),
        }
    finally:
        data.unpersist()


def score(model: Model, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predictions with p1 (probability of class 1; 0 when the model knows no class 1)."""
    scored = model.transform(with_vector(rows))
    p1 = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return scored.select(
        *CELL_KEY, *keep, p1.alias("p1"), F.col("prediction").cast("int").alias("prediction")
    )


def score_by_threshold(model: Model, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predictions whose class is 1 exactly when p1 > 0.5."""
    out = score(model, rows, keep)
    return out.withColumn("prediction", F.when(F.col("p1") > 0.5, 1).otherwise(0))


def logistic_coefficients(spark: SparkSession, model: Model) -> DataFrame:
    """(label, term, coefficient) for the intercept and each band, original scale."""
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    labels = [int(v) for v in range(coef.shape[0])]
    rows = []
    for i, label in enumerate(labels):
        rows.append((label, "intercept", float(icpt[i])))
        for j, name in enumerate(FEATURES):
            rows.append((label, name, float(coef[i, j])))
    return spark.createDataFrame(rows, "label int, term string, coefficient double")


def naive_bayes_parameters(train: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Closed-form multinomial naive Bayes parameters from the training rows.

    prior = (n_k + a) / (n + K a); likelihood = (s_kj + a) / (s_k + D a), a = smoothing,
    with 32-bit float features.  One grouped aggregation; the result has K * D rows.
    """
    x = [F.col(b).cast("float").cast("double") for b in FEATURES]
    per_class = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_k"), *[F.sum(c).alias(f"s_{b}") for c, b in zip(x, FEATURES)]
    )
    everything = Window.partitionBy()  # K rows, one per class
    per_class = per_class.withColumn("_n", F.sum("n_k").over(everything)).withColumn(
        "_K", F.count(F.lit(1)).over(everything)
    )
    s_k = sum((F.col(f"s_{b}") for b in FEATURES[1:]), F.col(f"s_{FEATURES[0]}"))
    per_class = per_class.withColumn("_s_k", s_k)
    d = len(FEATURES)
    stacked = per_class.select(
        "label", "n_k", "_n", "_K", "_s_k",
        F.explode(F.array(*[F.struct(F.lit(b).alias("feature"), F.col(f"s_{b}").alias("s")) for b in FEATURES])).alias("f"),
    )
    return stacked.select(
        F.col("label").cast("int"),
        F.col("f.feature").alias("feature"),
        ((F.col("n_k") + smoothing) / (F.col("_n") + F.col("_K") * smoothing)).alias("prior"),
        ((F.col("f.s") + smoothing) / (F.col("_s_k") + d * smoothing)).alias("likelihood"),
    )


def naive_bayes_posteriors(params: DataFrame, rows: DataFrame) -> DataFrame:
    """log_odds = log score_1 - log score_0 and the more likely class (ties to 0).

    The fitted parameters are K * D numbers (classes times bands), fixed by the model and
    not by the data, so they are read once and applied as literals on the executors.
    """
    fitted = {(r["label"], r["feature"]): (r["prior"], r["likelihood"]) for r in params.collect()}
    x = {b: F.col(b).cast("float").cast("double") for b in FEATURES}
    log_score = {}
    for k in (0, 1):
        if (k, FEATURES[0]) not in fitted:
            log_score[k] = F.lit(None).cast("double")
            continue
        total = F.lit(math.log(fitted[(k, FEATURES[0])][0]))
        for b in FEATURES:
            total = total + x[b] * F.lit(math.log(fitted[(k, b)][1]))
        log_score[k] = total
    s0, s1 = log_score[0], log_score[1]
    pred = F.when(s0.isNull(), 1).when(s1.isNull(), 0).when(s1 > s0, 1).otherwise(0)
    return rows.select(*CELL_KEY, "label", (s1 - s0).alias("log_odds"), pred.alias("prediction"))


def model_predictions(models: dict[str, Model], split_examples: DataFrame) -> DataFrame:
    """Predictions of every model on both splits: (model, split, cell, label, prediction, score)."""
    parts = []
    for name in MODEL_NAMES:
        s = score(models[name], split_examples, keep=("label", "split"))
        parts.append(s.select(F.lit(name).alias("model"), "split", *CELL_KEY, "label", "prediction", F.col("p1").alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_metrics(preds: DataFrame) -> DataFrame:
    """Long table (model, split, metric, value) of rows, accuracy, weighted F1, AUC, precision."""
    groups = ["model", "split"]
    conf = metrics.confusion_counts(preds, groups)
    rows = preds.groupBy(*groups).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    acc = metrics.accuracy_and_f1(conf, groups)
    auc = metrics.roc_auc(preds, groups)
    prec = metrics.precision_by_label(conf, groups).where(F.col("label").isin(0, 1)).groupBy(*groups).agg(
        F.max(F.when(F.col("label") == 0, F.col("precision"))).alias("precision_0"),
        F.max(F.when(F.col("label") == 1, F.col("precision"))).alias("precision_1"),
    )
    wide = rows.join(acc, groups, "left").join(auc, groups, "left").join(prec, groups, "left")
    names = ["rows", "accuracy", "weighted_f1", "auc", "precision_0", "precision_1"]
    stacked = wide.select(
        *groups,
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m"),
    )
    return stacked.select(*groups, "m.metric", "m.value")


# Reference SQL (DuckDB) for the closed-form naive Bayes, used by the tests.
NAIVE_BAYES_PARAMETERS_SQL = _EXAMPLES_SQL + """,
tr AS (SELECT * FROM ex WHERE split = 'train'),
pk AS (
  SELECT label, count(*) AS n_k,
""" + ",\n".join(f"         sum(CAST(CAST({b} AS FLOAT) AS DOUBLE)) AS s_{b}" for b in FEATURES) + """
  FROM tr GROUP BY label),
tot AS (SELECT sum(n_k) AS n, count(*) AS k FROM pk),
long AS (
""" + "\n  UNION ALL\n".join(f"  SELECT label, n_k, '{b}' AS feature, s_{b} AS s, " + " + ".join(f"s_{x}" for x in FEATURES) + " AS s_k FROM pk" for b in FEATURES) + """)
SELECT CAST(label AS INTEGER) AS label, feature, (n_k + 1.0) / (tot.n + tot.k) AS prior, (s + 1.0) / (s_k + 8) AS likelihood
FROM long, tot
"""

"""Classifiers tested on scenes that they never saw.

Neighbouring pixels look alike, so a random split lets a model recognise what it was trained on. Here all
examples of a scene lie in one fold, and each fold is predicted by models fitted on the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorkit.operators import classify, metrics
from corridorkit.operators.bayes import as_seen, larger_score
from corridorkit.operators.numbering import number_rows
from corridorkit.session import bounded_broadcast
from corridorkit.sources.feature_table import FEATURES

FOLDS = 5


def scene_folds(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``examples`` with ``fold``: scenes are numbered by ascending id and dealt out in turn."""
    scenes = number_rows(examples.select("scene_id").distinct(), ["scene_id"], name="place")
    return examples.join(bounded_broadcast(scenes), "scene_id").withColumn("fold", (F.col("place") % folds).cast("int")).drop("place")


def fold_sums(folded: DataFrame) -> dict[int, dict[int, list[float]]]:
    """Per fold and class the number of examples and the sum of each band; a few numbers whatever the data."""
    sums = folded.groupBy("fold", "label").agg(F.count("*").alias("n"), *[F.sum(as_seen(b)).alias(b) for b in FEATURES])
    found: dict[int, dict[int, list[float]]] = {}
    for r in sums.collect():
        found.setdefault(r.fold, {})[r.label] = [r.n, *[r[b] for b in FEATURES]]
    return found


def other_folds(sums: dict[int, dict[int, list[float]]], fold: int) -> dict[int, list[float]]:
    """Sums by class over all folds but one."""
    total: dict[int, list[float]] = {}
    for _, classes in sorted((k, v) for k, v in sums.items() if k != fold):
        for label, values in classes.items():
            total[label] = [a + b for a, b in zip(total.get(label, [0] * len(values)), values)]
    return total


def multinomial_prediction(sums: dict[int, list[float]], smoothing: float = 1.0) -> Column:
    """Class that multinomial naive Bayes predicts, from the sums by class of its training examples."""
    n, scores = sum(v[0] for v in sums.values()), {}
    for label, (n_k, *bands) in sums.items():
        score, mass = F.lit(math.log((n_k + smoothing) / (n + len(sums) * smoothing))), sum(bands) + len(bands) * smoothing
        for b, s in zip(FEATURES, bands):
            score = score + as_seen(b) * F.lit(math.log((s + smoothing) / mass))
        scores[label] = score
    return larger_score(scores)


def fold_predictions(folded: DataFrame, settings: classify.ModelSettings = classify.ModelSettings()) -> DataFrame:
    """Predictions of every model for each fold that has examples inside and outside: (model, fold, label, prediction).

    Logistic regression and forest are fitted once for each fold. Naive Bayes needs no pass of its own: what it
    learns from a set of folds is the total of their sums.
    """
    sums = fold_sums(folded)
    parts = []
    for fold in sorted(sums):
        seen = other_folds(sums, fold)
        if not seen:
            continue
        test = folded.where(F.col("fold") == fold)

        def predicted(model: str, rows: DataFrame, value: Column) -> DataFrame:
            return rows.select(F.lit(model).alias("model"), F.lit(fold).alias("fold"), "label", value.cast("int").alias("prediction"))

        parts.append(predicted("bayes", test, multinomial_prediction(seen, settings.nb_smoothing)))
        if len(seen) == 1:
            parts += [predicted(m, test, F.lit(next(iter(seen)))) for m in ("logistic", "forest")]
            continue
        data = classify.fit_input(folded.where(F.col("fold") != fold)).cache()
        try:
            for name, estimator in (("logistic", classify.logistic(settings)), ("forest", classify.forest(settings))):
                parts.append(predicted(name, classify.score(estimator.fit(data), test, keep=("label",)), F.col("prediction")))
        finally:
            data.unpersist()
    out = folded.limit(0).select(F.lit("").alias("model"), "fold", "label", F.lit(0).alias("prediction"))
    for part in parts:
        out = out.union(part)
    return out


def fold_scores(preds: DataFrame, n_examples: int) -> DataFrame:
    """Accuracy and weighted F1 of each model on each fold, with the numbers of examples it was fitted and tested on."""
    groups = ["model", "fold"]
    tested = preds.groupBy(*groups).agg(F.count("*").alias("n_test"))
    scores = metrics.accuracy_and_f1(metrics.confusion_counts(preds, groups), groups)
    return tested.join(scores, groups).select(*groups, (F.lit(n_examples) - F.col("n_test")).alias("n_train"), "n_test", "accuracy", "weighted_f1")

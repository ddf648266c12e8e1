"""Naive Bayes from grouped sums: the multinomial and the Gaussian form side by side.

Both models are a few numbers for each class and band. They come out of one aggregation and are applied as
plain expressions, so scoring needs no model object and no Python on the executors.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorkit.operators import classify, metrics
from corridorkit.operators.examples import split_column
from corridorkit.sources.feature_table import FEATURES

# Share of the largest variance of any band that every variance is raised by, so none is zero.
VARIANCE_SHARE = 1e-9


def as_seen(band: str) -> Column:
    """A band's value as the models see it, a 32-bit float."""
    return F.col(band).cast("float").cast("double")


def larger_score(scores: dict[int, Column]) -> Column:
    """The class with the largest score, ties to the smaller class."""
    best, classes = None, sorted(scores)
    for k in reversed(classes):
        wins = F.lit(True)
        for other in classes:
            if other != k:
                wins = wins & (scores[k] >= scores[other])
        best = F.lit(k) if best is None else F.when(wins, k).otherwise(best)
    return best


def gaussian_scores(train: DataFrame) -> dict[int, Column]:
    """Log prior plus log densities of a normal distribution for each class and band, fitted on ``train``.

    Spark merges means and variances of partitions through their centred moments, which loses no precision.
    """
    moments = [f(as_seen(b)).alias(f"{name}_{b}") for b in FEATURES for name, f in (("mean", F.avg), ("var", F.var_pop))]
    fitted = train.groupBy("label").agg(F.count("*").alias("n"), *moments).collect()  # one row for each class
    spread = train.agg(F.greatest(*[F.var_pop(as_seen(b)) for b in FEATURES]).alias("v")).first().v or 0.0
    total, scores = sum(r.n for r in fitted), {}
    for r in fitted:
        score = F.lit(math.log(r.n / total))
        for b in FEATURES:
            variance = max(r[f"var_{b}"] + VARIANCE_SHARE * spread, sys.float_info.min)
            off = as_seen(b) - F.lit(r[f"mean_{b}"])
            score = score - F.lit(math.log(2 * math.pi * variance) / 2) - off * off / F.lit(2 * variance)
        scores[r.label] = score
    return scores


def compare_bayes_types(examples: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 of both forms on each split, fitted on the training split.

    Without training examples there are no rows; a class that is alone in training is always predicted.
    """
    train = examples.where(F.col("split") == "train")
    gaussian = gaussian_scores(train)
    parts = [classify.naive_bayes_posteriors(classify.naive_bayes_parameters(train), examples).select(F.lit("multinomial").alias("model_type"), split_column().alias("split"), "label", "prediction")]
    if gaussian:
        parts.append(examples.select(F.lit("gaussian").alias("model_type"), "split", "label", larger_score(gaussian).alias("prediction")))
    preds = parts[0].union(parts[1]) if gaussian else parts[0].limit(0)
    groups = ["model_type", "split"]
    scores = metrics.accuracy_and_f1(metrics.confusion_counts(preds, groups), groups)
    return preds.groupBy(*groups).agg(F.count("*").alias("n")).join(scores, groups)

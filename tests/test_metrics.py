"""Metric definitions on small made-up predictions, and agreement with Spark ML."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

from corridorkit.operators import metrics


def _preds(spark, matrix):
    rows = []
    for label, counts in enumerate(matrix):
        for prediction, n in enumerate(counts):
            rows += [("test", label, prediction)] * n
    return spark.createDataFrame(rows, "split string, label int, prediction int")


def test_precision_accuracy_and_weighted_f1_example(spark):
    conf = metrics.confusion_counts(_preds(spark, [[5, 1], [2, 2]]), ["split"])
    prec = {r.label: r.precision for r in metrics.precision_by_label(conf, ["split"]).collect()}
    assert prec == pytest.approx({0: 5 / 7, 1: 2 / 3})
    row = metrics.accuracy_and_f1(conf, ["split"]).first()
    assert row.accuracy == pytest.approx(0.7)
    assert row.weighted_f1 == pytest.approx(0.69010989, abs=1e-8)


def test_class_predicted_but_never_true_keeps_its_rows(spark):
    df = spark.createDataFrame([("t", 0, 0), ("t", 0, 2), ("t", 1, 1)], "split string, label int, prediction int")
    conf = metrics.confusion_counts(df, ["split"]).collect()
    assert len(conf) == 9 and sum(r.n for r in conf) == 3
    assert {(r.label, r.prediction): r.n for r in conf}[(0, 2)] == 1


def test_auc_example_with_ties(spark):
    df = spark.createDataFrame([("t", 0.1, 0), ("t", 0.4, 0), ("t", 0.4, 1), ("t", 0.8, 1)], "split string, score double, label int")
    assert metrics.roc_auc(df, ["split"]).first().auc == pytest.approx(0.875)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("t", 0.1, 0), ("t", 0.4, 0)], "split string, score double, label int")
    assert metrics.roc_auc(df, ["split"]).first().auc is None


def test_agrees_with_spark_ml_evaluators(spark):
    import random

    rng = random.Random(7)
    rows = [("t", float(rng.randint(0, 20)), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "split string, score double, label int")
    df = df.withColumn("prediction", (df.score > 10).cast("int"))
    ours = metrics.roc_auc(df, ["split"]).first().auc
    ml = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.selectExpr("score", "cast(label as double) label")
    )
    assert ours == pytest.approx(ml, abs=1e-12)
    conf = metrics.confusion_counts(df, ["split"])
    f1 = metrics.accuracy_and_f1(conf, ["split"]).first().weighted_f1
    ml_f1 = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1").evaluate(
        df.selectExpr("cast(label as double) label", "cast(prediction as double) prediction")
    )
    assert f1 == pytest.approx(ml_f1, abs=1e-12)

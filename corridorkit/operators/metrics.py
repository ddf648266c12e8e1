"""Classification metrics as grouped aggregations over a predictions table.

A predictions table has one row per scored example with ``label`` (true class),
``prediction`` and optionally a ``score`` for class 1, plus grouping columns such as
(model, split).  Every metric is an aggregation keyed by the groups, so scoring millions
of examples never moves them to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorkit.operators.examples import _EXAMPLES_SQL
from corridorkit.operators.numbering import prefix_sums

# Stand-in scoring rule of the metric reports: a cell is predicted road when its red
# reflectance (b4) is above this value.
B4_THRESHOLD = 0.115


def threshold_predictions(examples: DataFrame) -> DataFrame:
    """Predict 1 when b4 > 0.115, scoring each example by its b4."""
    return examples.withColumn(
        "prediction", F.when(F.col("b4") > B4_THRESHOLD, 1).otherwise(0)
    ).withColumn("score", F.col("b4"))


def confusion_counts(preds: DataFrame, groups: Sequence[str], classes_per_group: bool = True) -> DataFrame:
    """Counts per (groups, label, prediction), zero-filled over all pairs of classes.

    Classes are the union of true labels and predictions, per group when
    ``classes_per_group`` is set, else over the whole table.  The class grid is built by
    exploding the (small, bounded) class sets, never by a cross join of the examples.
    """
    counts = preds.groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    class_sets = counts.groupBy(*groups).agg(
        F.array_union(F.collect_set("label"), F.collect_set("prediction")).alias("_cls")
    )
    if not classes_per_group:
        # one row per group (a handful); the window spans that small table only
        everywhere = Window.partitionBy()
        class_sets = class_sets.withColumn(
            "_cls", F.array_distinct(F.flatten(F.collect_list("_cls").over(everywhere)))
        )
    grid = class_sets.select(*groups, F.explode("_cls").alias("label"), "_cls").select(
        *groups, "label", F.explode("_cls").alias("prediction")
    )
    return grid.join(counts, [*groups, "label", "prediction"], "left").select(
        *groups, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def per_class(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    """TP, FP, FN and support per (groups, class) from zero-filled confusion counts."""
    as_true = confusion.groupBy(*groups, F.col("label").alias("k")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    as_pred = confusion.groupBy(*groups, F.col("prediction").alias("k")).agg(F.sum("n").alias("predicted"))
    out = as_true.join(as_pred, [*groups, "k"], "full_outer")
    return out.select(
        *groups,
        "k",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        (F.coalesce("predicted", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fp"),
        (F.coalesce("support", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fn"),
    )


def precision_by_label(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    """TP / (TP + FP) per class; 0 for a class that is never predicted."""
    pc = per_class(confusion, groups)
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    return pc.select(*groups, F.col("k").cast("int").alias("label"), prec.alias("precision"))


def accuracy_and_f1(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Accuracy and support-weighted F1 per group (a term with zero denominator is 0)."""
    pc = per_class(confusion, groups)
    f1 = F.coalesce(
        F.try_divide(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)
    )
    agg = pc.groupBy(*groups).agg(
        F.sum("support").alias("_n"),
        F.sum("tp").alias("_correct"),
        F.sum(F.col("support") * f1).alias("_wf1"),
    )
    return agg.where(F.col("_n") > 0).select(
        *groups,
        (F.col("_correct") / F.col("_n")).alias("accuracy"),
        (F.col("_wf1") / F.col("_n")).alias("weighted_f1"),
    )


def roc_auc(preds: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group, class 1 positive, ties counting half.

    Scores are counted per (group, score); a distributed prefix sum over ascending scores
    gives, for each score, the negatives below it.  AUC = sum over scores of
    pos * (neg_below + neg_at / 2) / (P * N); null when a group lacks either class.
    """
    by_score = preds.groupBy(*groups, F.col(score).alias("_s")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("_pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("_neg"),
    )
    cum = prefix_sums(by_score, order=["_s"], groups=list(groups), value="_neg", name="_neg_below")
    term = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)
    agg = cum.groupBy(*groups).agg(
        F.sum(term).alias("_t"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q")
    )
    return agg.select(
        *groups,
        F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_t") / (F.col("_p").cast("double") * F.col("_q"))).alias("auc"),
    )


# Reference SQL (DuckDB) over the raw ``pixel_samples`` table for the fixed scoring rule,
# used by the tests.
_THRESHOLD_SQL = _EXAMPLES_SQL + """,
pr AS (SELECT *, CASE WHEN b4 > 0.115e0 THEN 1 ELSE 0 END AS prediction FROM ex),
cls AS (SELECT label AS k FROM pr UNION SELECT prediction FROM pr),
conf AS (
  SELECT sp.split, a.k AS label, b.k AS prediction,
         (SELECT count(*) FROM pr WHERE pr.split = sp.split AND pr.label = a.k AND pr.prediction = b.k) AS n
  FROM (SELECT DISTINCT split FROM pr) sp, cls a, cls b),
pc AS (
  SELECT split, label AS k,
         sum(n) AS support,
         sum(n) FILTER (WHERE label = prediction) AS tp,
         (SELECT sum(n) FROM conf c2 WHERE c2.split = conf.split AND c2.prediction = conf.label) AS predicted
  FROM conf GROUP BY split, label)
"""

THRESHOLD_CONFUSION_SQL = _THRESHOLD_SQL + "SELECT split, label, prediction, n FROM conf"

THRESHOLD_PRECISION_SQL = _THRESHOLD_SQL + """
SELECT split, CAST(k AS INTEGER) AS label, CASE WHEN predicted = 0 THEN 0e0 ELSE tp / predicted END AS precision FROM pc
"""

THRESHOLD_F1_SQL = _THRESHOLD_SQL + """
SELECT split, sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN 2 * tp + (predicted - tp) + (support - tp) = 0 THEN 0e0
                          ELSE 2.0 * tp / (2 * tp + (predicted - tp) + (support - tp)) END) / sum(support) AS weighted_f1
FROM pc GROUP BY split
"""

B4_ROC_AUC_SQL = _EXAMPLES_SQL + """
SELECT s.split,
       CASE WHEN (SELECT count(*) FROM ex WHERE split = s.split AND label = 1) = 0
              OR (SELECT count(*) FROM ex WHERE split = s.split AND label = 0) = 0 THEN NULL
            ELSE (SELECT sum(CASE WHEN p.b4 > n.b4 THEN 1.0 WHEN p.b4 = n.b4 THEN 0.5 ELSE 0 END)
                  FROM ex p JOIN ex n ON p.split = n.split AND p.label = 1 AND n.label = 0 WHERE p.split = s.split)
                 / ((SELECT count(*) FROM ex WHERE split = s.split AND label = 1)
                    * (SELECT count(*) FROM ex WHERE split = s.split AND label = 0)) END AS auc
FROM (SELECT DISTINCT split FROM ex) s
"""

"""Bayes types and cross-validation by scene against calculations in numpy and Spark's own models."""

from __future__ import annotations

import numpy as np
import pytest

from corridorkit.operators import bayes, classify, corridor, cross_validation, examples
from corridorkit.plans import jobs
from corridorkit.sources.feature_table import FEATURES, load_feature_table
from corridorkit.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return examples.examples(load_feature_table(read_table(spark, f"{data_root}/sf0.01", "pixel_samples"))).cache()


def weighted_f1(label: np.ndarray, predicted: np.ndarray) -> float:
    total = 0.0
    for k in np.unique(label):
        hits = np.sum((label == k) & (predicted == k))
        total += np.sum(label == k) * 2 * hits / (np.sum(label == k) + np.sum(predicted == k))
    return total / len(label)


def test_bayes_types(labelled):
    rows = labelled.toPandas()
    x, y, train = rows[list(FEATURES)].to_numpy(np.float32).astype(float), rows["label"].to_numpy(), (rows["split"] == "train").to_numpy()
    extra, gaussian, multinomial = 1e-9 * x[train].var(axis=0).max(), [], []
    for k in (0, 1):
        own = x[train & (y == k)]
        mean, var = own.mean(axis=0), own.var(axis=0) + extra
        gaussian.append(np.log(len(own) / train.sum()) - (np.log(2 * np.pi * var) / 2 + (x - mean) ** 2 / (2 * var)).sum(axis=1))
        multinomial.append(np.log((len(own) + 1) / (train.sum() + 2)) + x @ np.log((own.sum(axis=0) + 1) / (own.sum() + 8)))
    got = {(r.model_type, r.split): r for r in bayes.compare_bayes_types(labelled).collect()}
    assert len(got) == 4
    for name, scores in (("gaussian", gaussian), ("multinomial", multinomial)):
        predicted = (scores[1] > scores[0]).astype(int)
        for split, part in (("train", train), ("test", ~train)):
            row = got[name, split]
            assert row.n == part.sum() and row.accuracy == pytest.approx(np.mean(predicted[part] == y[part]))
            assert row.weighted_f1 == pytest.approx(weighted_f1(y[part], predicted[part]))


def test_bayes_types_with_one_class_or_none(labelled):
    alone = bayes.compare_bayes_types(labelled.where("label = 1 OR split = 'test'")).collect()
    assert {(r.model_type, r.split) for r in alone} == {(m, s) for m in ("gaussian", "multinomial") for s in ("train", "test")}
    share = labelled.where("label = 1 AND split = 'test'").count() / labelled.where("split = 'test'").count()
    assert all(r.accuracy == (1.0 if r.split == "train" else pytest.approx(share)) for r in alone)
    assert bayes.compare_bayes_types(labelled.where("split = 'test'")).count() == 0


def test_folds_hold_whole_scenes(spark, labelled):
    folded = cross_validation.scene_folds(labelled, 3)
    scenes = sorted({r.scene_id for r in labelled.select("scene_id").distinct().collect()}, key=str.encode)
    assert {(r.scene_id, r.fold) for r in folded.select("scene_id", "fold").distinct().collect()} == {(s, n % 3) for n, s in enumerate(scenes)}
    preds = cross_validation.fold_predictions(folded).cache()
    scores = cross_validation.fold_scores(preds, folded.count()).collect()
    folds = len({n % 3 for n in range(len(scenes))})
    assert len(scores) == 3 * folds and {r.n_train + r.n_test for r in scores} == {labelled.count()}
    assert sum(r.n_test * r.accuracy for r in scores if r.model == "forest") >= 0.8 * labelled.count()
    # Sums of the other folds give the model that Spark fits on their examples.
    fitted = classify.bayes().fit(classify.fit_input(folded.where("fold != 0")))
    expected = classify.score(fitted, folded.where("fold = 0"), keep=("label",)).groupBy("label", "prediction").count().collect()
    got = preds.where("model = 'bayes' AND fold = 0").groupBy("label", "prediction").count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_folds_without_a_second_scene_or_class(labelled):
    one = labelled.where(labelled.scene_id == labelled.agg({"scene_id": "min"}).first()[0])
    assert cross_validation.fold_predictions(cross_validation.scene_folds(one)).count() == 0
    only = cross_validation.fold_predictions(cross_validation.scene_folds(labelled.where("label = 0"), 2))
    assert {r.prediction for r in only.select("prediction").distinct().collect()} == {0}


def test_roads_judged_by_their_own_cells(spark, data_root):
    folder = f"{data_root}/odd"
    roads, scenes = read_table(spark, folder, "roads"), read_table(spark, folder, "scenes")
    cells = corridor.road_cells_per_road(roads, scenes)
    scored = cells.select("scene_id", "r", "c").distinct().where("(r + c) % 3 > 0").selectExpr("*", "(r % 10) / 10D AS p1").cache()
    got = {(r.scene_id, r.feature_id): r for r in corridor.classify_roads(roads, scenes, scored).collect()}
    values: dict[tuple, list[float]] = {}
    for r in cells.collect():
        if (r.r + r.c) % 3:
            values.setdefault((r.scene_id, r.feature_id), []).append(r.r % 10 / 10)
    assert set(got) == set(values)
    for key, p in values.items():
        assert got[key].n_cells == len(p) and got[key].mean_p1 == pytest.approx(np.mean(p)) and got[key].prediction == int(got[key].mean_p1 > 0.5)
    touched = {(r.scene_id, r.feature_id): r.n_cells for r in jobs.roads_per_scene(spark, folder).collect()}
    assert all(r.n_cells <= touched[k] for k, r in got.items())


def test_cells_of_roads_are_found_once(spark, data_root, monkeypatch):
    pair, calls = corridor.road_scene_pairs, []
    monkeypatch.setattr(corridor, "road_scene_pairs", lambda *a, **k: calls.append(1) or pair(*a, **k))
    judged = jobs.classify_roads(spark, f"{data_root}/sf0.001")
    assert len(calls) == 1 and judged.count() > 0

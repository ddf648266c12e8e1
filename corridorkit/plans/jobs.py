"""Jobs over a folder of workload tables: read, run one plan, write outputs, return a frame.

Every job takes ``(spark, base)`` where ``base`` holds ``<table>.parquet`` files, plus
optional parameters.  Jobs that must persist a result (feature table, aligned roads,
quarantines, models' metrics) write it below a fresh run folder in the shared work folder
(see :mod:`corridorkit.session`) and return the written table read back, which also cuts
the lineage of the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorkit.operators import (
    bayes,
    classify,
    composite,
    corridor,
    cross_validation,
    examples,
    metrics,
    pixels,
    roads,
    scenes,
    stages,
    zones,
)
from corridorkit.plans import delivery
from corridorkit.session import new_run_dir, path_exists, tune
from corridorkit.sources import band_catalog as catalog
from corridorkit.sources import band_images, feature_table, shapefiles
from corridorkit.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(tune(spark), base, name)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and read it back with its own schema, which also holds for an empty table.

    Rows of a partition value are brought together first, large ones over several tasks, so the
    number of files follows the data and not the number of tasks.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    w = out.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- scenes, stage log, file listing ------------------------------------------------------


def validate_scenes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Usable or rejected per scene; rejected scene rows go to a quarantine table."""
    s = _t(spark, base, "scenes")
    out = out or new_run_dir(spark, "validate_scenes")
    _write(scenes.rejected_scenes(s), f"{out}/quarantine")
    return scenes.validate_scenes(s)


def scene_extents(spark: SparkSession, base: str) -> DataFrame:
    return scenes.scene_extents(_t(spark, base, "scenes"))


def scene_latency(spark: SparkSession, base: str) -> DataFrame:
    return scenes.scene_latency(_t(spark, base, "scenes"))


def scene_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return scenes.scene_overlaps(_t(spark, base, "scenes"))


def scene_footprints_lonlat(spark: SparkSession, base: str) -> DataFrame:
    return scenes.scene_footprints_lonlat(_t(spark, base, "scenes"))


def band_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.band_catalog(_t(spark, base, "band_files"))


def scene_completeness(spark: SparkSession, base: str) -> DataFrame:
    return catalog.scene_completeness(_t(spark, base, "scenes"), _t(spark, base, "band_files"))


def pending_scenes(spark: SparkSession, base: str, stage: str = "corridor_features") -> DataFrame:
    return stages.pending_scenes(_t(spark, base, "scenes"), _t(spark, base, "stage_log"), stage)


def restart_plan(spark: SparkSession, base: str) -> DataFrame:
    return stages.restart_plan(_t(spark, base, "scenes"), _t(spark, base, "stage_log"))


def stage_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return stages.stage_run_summary(_t(spark, base, "stage_log"))


# --- delivered files ----------------------------------------------------------------------


def read_grids(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Grid of every delivered scene by its image headers; rejected scenes also go to a quarantine."""
    out = out or new_run_dir(spark, "read_grids")
    grids = _write(band_images.read_grids(_t(spark, base, "image_files")), f"{out}/grids")
    _write(grids.where(~F.col("ok")), f"{out}/quarantine")
    return grids


def read_band_images(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pixel rows of every delivered band image that can be read in full; the damaged ones are listed aside."""
    out = out or new_run_dir(spark, "read_band_images")
    runs, damaged = band_images.whole_images(_write(band_images.read_band_images(_t(spark, base, "image_files")), f"{out}/rows"))
    _write(damaged, f"{out}/damaged")
    return runs


def read_shapefiles(spark: SparkSession, base: str) -> DataFrame:
    """Features of every delivered vector layer."""
    return shapefiles.read_shapefiles(_t(spark, base, "vector_files"))


def export_feature_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Feature table of the delivered scenes, written as CSV; scenes that ``out`` already holds are skipped."""
    images, vectors = _t(spark, base, "image_files"), _t(spark, base, "vector_files")
    return delivery.export_feature_csv(images, vectors, out or new_run_dir(spark, "export_feature_csv"))


def export_aligned_roads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delivered roads in the CRS of each delivered scene, written as one Shapefile for each scene that has none yet."""
    images, vectors = _t(spark, base, "image_files"), _t(spark, base, "vector_files")
    return delivery.export_aligned_roads(images, vectors, out or new_run_dir(spark, "export_aligned_roads"))


# --- pixels -------------------------------------------------------------------------------


def clean_pixels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the current pixel table and the quarantine of invalid rows; return the former."""
    p, s = _t(spark, base, "pixels"), _t(spark, base, "scenes")
    out = out or new_run_dir(spark, "clean_pixels")
    _write(pixels.pixel_quarantine(p, s), f"{out}/quarantine")
    return _write(pixels.clean_pixels(p, s), f"{out}/current")


def calibrate_pixels(spark: SparkSession, base: str) -> DataFrame:
    return pixels.calibrate_pixels(_t(spark, base, "pixels"), _t(spark, base, "scenes"))


def non_blank_pixels(spark: SparkSession, base: str) -> DataFrame:
    return pixels.non_blank_pixels(_t(spark, base, "pixels"), _t(spark, base, "scenes"))


def band_statistics(spark: SparkSession, base: str) -> DataFrame:
    return pixels.band_statistics(_t(spark, base, "pixels"), _t(spark, base, "scenes"))


def band_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return pixels.band_quantiles_approx(_t(spark, base, "pixels"), _t(spark, base, "scenes"))


def reflectance_histogram(spark: SparkSession, base: str) -> DataFrame:
    return pixels.reflectance_histogram(_t(spark, base, "pixels"), _t(spark, base, "scenes"))


def mask_cells(spark: SparkSession, base: str, band: str = "QA_PIXEL", value: int = 1) -> DataFrame:
    return pixels.mask_cells(_t(spark, base, "pixels"), _t(spark, base, "scenes"), band, value)


def pixel_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return pixels.pixel_delivery_report(_t(spark, base, "pixels"))


def composite_clear_pixels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One cloud-free image for each UTM zone from all valid scenes, written by zone."""
    out = out or new_run_dir(spark, "composite_clear_pixels")
    image = composite.composite_clear_pixels(_t(spark, base, "pixels"), _t(spark, base, "scenes"))
    return _write(image, f"{out}/image", ["epsg"]).select(*image.columns)


# --- roads --------------------------------------------------------------------------------


def upsert_roads(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge the road extract into the current-roads table at ``table`` (created if absent).

    Each merge writes a new version folder ``v=<n>`` next to the earlier ones and nothing
    is deleted, so a failed run leaves the previous version current; merging the same
    extract again yields an identical version.
    """
    table = table or new_run_dir(spark, "current_roads")
    latest = latest_version(spark, table)
    current = spark.read.parquet(f"{table}/v={latest:06d}") if latest is not None else None
    merged = roads.upsert_roads(current, _t(spark, base, "roads"))
    nxt = 0 if latest is None else latest + 1
    return _write(merged, f"{table}/v={nxt:06d}")


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest ``v=<n>`` folder number under ``table``, or None when there is none."""
    if not path_exists(spark, table):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table)
    versions = [
        int(st.getPath().getName()[2:])
        for st in root.getFileSystem(conf).listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("v=")
    ]
    return max(versions) if versions else None


def validate_roads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    r = _t(spark, base, "roads")
    out = out or new_run_dir(spark, "validate_roads")
    _write(roads.rejected_roads(r), f"{out}/quarantine")
    return roads.validate_roads(r)


def renumber_roads(spark: SparkSession, base: str) -> DataFrame:
    return roads.renumber_roads(_t(spark, base, "roads"))


def reproject_roads(spark: SparkSession, base: str, target_epsg: int = 4326) -> DataFrame:
    return roads.reproject_roads(_t(spark, base, "roads"), target_epsg)


def align_roads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the aligned road layer per scene; skip scenes whose output already exists.

    Unusable roads go to a quarantine with the reason.
    """
    r, s = _t(spark, base, "roads"), _t(spark, base, "scenes")
    out = out or new_run_dir(spark, "align_roads")
    _write(roads.rejected_roads(r), f"{out}/quarantine")
    layer = f"{out}/layer"
    todo = s
    if path_exists(spark, layer):
        done = spark.read.parquet(layer).select("scene_id").distinct()
        todo = s.join(done, "scene_id", "left_anti")
    aligned = roads.align_roads(r, todo)
    return _write(aligned, layer, ["scene_id"], mode="append").select(
        "scene_id", "id", "feature_id", "epsg", "parts"
    )


def orphan_roads(spark: SparkSession, base: str) -> DataFrame:
    return roads.orphan_roads(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def locate_vertices(spark: SparkSession, base: str) -> DataFrame:
    return roads.locate_vertices(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def road_cells(spark: SparkSession, base: str) -> DataFrame:
    return corridor.road_cells(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def buffer_road_cells(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return corridor.buffer_road_cells(_t(spark, base, "roads"), _t(spark, base, "scenes"), k)


def roads_per_scene(spark: SparkSession, base: str) -> DataFrame:
    return corridor.roads_per_scene(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def road_length_per_scene(spark: SparkSession, base: str) -> DataFrame:
    return corridor.road_length_per_scene(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def corridor_cells_by_highway(spark: SparkSession, base: str) -> DataFrame:
    return corridor.corridor_cells_by_highway(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def corridor_share_per_scene(spark: SparkSession, base: str) -> DataFrame:
    return corridor.corridor_share_per_scene(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def approx_corridor_cells(spark: SparkSession, base: str) -> DataFrame:
    return corridor.approx_corridor_cells(_t(spark, base, "roads"), _t(spark, base, "scenes"))


def road_edit_cell_delta(spark: SparkSession, base: str) -> DataFrame:
    return corridor.road_edit_cell_delta(_t(spark, base, "roads"), _t(spark, base, "scenes"))


# --- zones --------------------------------------------------------------------------------


def validate_zones(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    z, s = _t(spark, base, "zones"), _t(spark, base, "scenes")
    out = out or new_run_dir(spark, "validate_zones")
    checked = zones.validate_zones(z, s)
    rejected = z.join(checked.where(~F.col("ok")).select("feature_id", "reason"), "feature_id")
    _write(rejected, f"{out}/quarantine")
    return checked


def zone_area_by_label(spark: SparkSession, base: str) -> DataFrame:
    return zones.zone_area_by_label(_t(spark, base, "zones"))


def zone_label_cells(spark: SparkSession, base: str) -> DataFrame:
    return zones.zone_label_cells(_t(spark, base, "zones"), _t(spark, base, "scenes"))


def zone_cell_counts(spark: SparkSession, base: str) -> DataFrame:
    return zones.zone_cell_counts(_t(spark, base, "zones"), _t(spark, base, "scenes"))


def zone_conflict_cells(spark: SparkSession, base: str) -> DataFrame:
    return zones.zone_conflict_cells(_t(spark, base, "zones"), _t(spark, base, "scenes"))


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    r, s, z = _t(spark, base, "roads"), _t(spark, base, "scenes"), _t(spark, base, "zones")
    return zones.attach_labels(corridor.buffer_road_cells(r, s, 1), zones.zone_label_cells(z, s))


# --- corridor feature table ---------------------------------------------------------------


def _corridor_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        _t(spark, base, "scenes"), _t(spark, base, "pixels"), _t(spark, base, "roads"), _t(spark, base, "zones"),
    )


def corridor_features_frame(spark: SparkSession, base: str) -> DataFrame:
    """The feature table as a lazy plan (nothing written)."""
    return corridor.corridor_features(*_corridor_inputs(spark, base))


def corridor_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the feature table partitioned by scene_id and return it.

    Rejected scenes (rotation, non-UTM CRS) go to a quarantine; empty input gives a typed
    empty table.
    """
    s, p, r, z = _corridor_inputs(spark, base)
    out = out or new_run_dir(spark, "corridor_features")
    _write(scenes.rejected_scenes(s), f"{out}/rejected_scenes")
    written = _write(corridor.corridor_features(s, p, r, z), f"{out}/features", ["scene_id"])
    return written.select("scene_id", "r", "c", *corridor.FEATURE_COLUMNS, "label")


def sample_bands(spark: SparkSession, base: str) -> DataFrame:
    s, p, r, _ = _corridor_inputs(spark, base)
    return corridor.sample_bands(p, r, s)


def class_balance_per_scene(spark: SparkSession, base: str) -> DataFrame:
    return examples.class_balance(corridor_features_frame(spark, base))


def monthly_corridor_reflectance(spark: SparkSession, base: str) -> DataFrame:
    """Mean calibrated value per band and UTC acquisition month over kept corridor cells."""
    s = _t(spark, base, "scenes")
    feats = corridor_features_frame(spark, base)
    day = F.date_from_unix_date(F.floor(F.unix_micros("acquired_at") / F.lit(86_400_000_000)).cast("int"))
    months = s.select("scene_id", F.trunc(day, "month").alias("month"))
    rows = feats.join(months, "scene_id")
    stacked = rows.select(
        "month",
        F.explode(
            F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("v")) for b in corridor.FEATURE_COLUMNS])
        ).alias("x"),
    )
    return stacked.groupBy("month", F.col("x.band").alias("band")).agg(
        F.count("x.v").alias("n"), F.avg("x.v").alias("mean")
    )


def incremental_corridor_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the feature table only for scenes without a completed run; see plans.incremental."""
    from corridorkit.plans.incremental import run_incremental

    return run_incremental(spark, base, out or new_run_dir(spark, "incremental_corridor_features"))


# --- feature table delivered as text ------------------------------------------------------


def load_feature_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Type and validate the delivered feature table; write it and its quarantine."""
    raw = _t(spark, base, "pixel_samples")
    out = out or new_run_dir(spark, "load_feature_table")
    _write(feature_table.feature_quarantine(raw), f"{out}/quarantine")
    return _write(feature_table.load_feature_table(raw), f"{out}/table")


def _features(spark: SparkSession, base: str) -> DataFrame:
    return feature_table.load_feature_table(_t(spark, base, "pixel_samples"))


def labelled_counts(spark: SparkSession, base: str) -> DataFrame:
    return examples.labelled_counts(_features(spark, base))


def thermal_by_label(spark: SparkSession, base: str) -> DataFrame:
    return examples.thermal_by_label(_features(spark, base))


def feature_label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return examples.feature_label_conflicts(_features(spark, base))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return examples.train_test_split(_features(spark, base))


def split_counts(spark: SparkSession, base: str) -> DataFrame:
    return examples.split_counts(_features(spark, base))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    return examples.assemble_features(_features(spark, base))


def _threshold_preds(spark: SparkSession, base: str) -> DataFrame:
    return metrics.threshold_predictions(examples.examples(_features(spark, base)))


def threshold_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_counts(_threshold_preds(spark, base), ["split"], classes_per_group=False)


def precision_by_label(spark: SparkSession, base: str) -> DataFrame:
    conf = metrics.confusion_counts(_threshold_preds(spark, base), ["split"], classes_per_group=False)
    return metrics.precision_by_label(conf, ["split"])


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    conf = metrics.confusion_counts(_threshold_preds(spark, base), ["split"], classes_per_group=False)
    return metrics.accuracy_and_f1(conf, ["split"])


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(_threshold_preds(spark, base), ["split"])


def sorted_predictions(spark: SparkSession, base: str) -> DataFrame:
    preds = _threshold_preds(spark, base).where(F.col("split") == "test")
    return preds.select("scene_id", "r", "c", "label", "prediction").orderBy("prediction", "scene_id", "r", "c")


def naive_bayes_parameters(spark: SparkSession, base: str) -> DataFrame:
    train = examples.examples(_features(spark, base)).where(F.col("split") == "train")
    return classify.naive_bayes_parameters(train)


def naive_bayes_posteriors(spark: SparkSession, base: str) -> DataFrame:
    ex = examples.examples(_features(spark, base))
    params = classify.naive_bayes_parameters(ex.where(F.col("split") == "train"))
    return classify.naive_bayes_posteriors(params, ex.where(F.col("split") == "test"))


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    train = examples.examples(_features(spark, base)).where(F.col("split") == "train")
    model = classify.logistic().fit(classify.fit_input(train))
    return classify.logistic_coefficients(spark, model)


def _forest_and_examples(spark: SparkSession, base: str):
    feats = _features(spark, base)
    ex = examples.examples(feats)
    model = classify.forest().fit(classify.fit_input(ex.where(F.col("split") == "train")))
    return model, ex, feats


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    model, ex, _ = _forest_and_examples(spark, base)
    test = ex.where(F.col("split") == "test")
    return classify.score_by_threshold(model, test, keep=("label",)).select(
        "scene_id", "r", "c", "label", "p1", "prediction"
    )


def predict_unlabelled(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score the unlabelled feature rows with the forest and write the predictions table."""
    model, _, feats = _forest_and_examples(spark, base)
    out = out or new_run_dir(spark, "predict_unlabelled")
    preds = classify.score_by_threshold(model, examples.unlabelled(feats))
    return _write(preds, f"{out}/predictions")


def classify_corridor_cells(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Road probability of every corridor feature row, written partitioned by scene_id."""
    out = out or new_run_dir(spark, "classify_corridor_cells")
    return _score_cells(spark, base, corridor_features_frame(spark, base), out)


def _score_cells(spark: SparkSession, base: str, feats: DataFrame, out: str) -> DataFrame:
    """Feature rows scored by the forest, written below ``out``."""
    model, _, _ = _forest_and_examples(spark, base)
    preds = classify.score_by_threshold(model, feats)
    return _write(preds, f"{out}/predictions", ["scene_id"]).select("scene_id", "r", "c", "p1", "prediction")


def _compared(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    ex = examples.examples(_features(spark, base)).persist()
    models = classify.fit_models(ex.where(F.col("split") == "train"))
    if model_dir is not None:
        for name, model in models.items():
            model.write().overwrite().save(f"{model_dir}/{name}")
    return classify.model_predictions(models, ex)


def compare_classifiers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the three classifiers on one split; save them; write and return their metrics."""
    out = out or new_run_dir(spark, "compare_classifiers")
    preds = _write(_compared(spark, base, f"{out}/models"), f"{out}/predictions")
    return _write(classify.compare_metrics(preds), f"{out}/metrics")


def confusion_matrix_by_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "confusion_matrix_by_model")
    preds = _write(_compared(spark, base), f"{out}/predictions")
    return metrics.confusion_counts(preds, ["model", "split"])


def compare_bayes_types(spark: SparkSession, base: str) -> DataFrame:
    """Scores of multinomial and Gaussian naive Bayes on the same split."""
    return bayes.compare_bayes_types(examples.examples(_features(spark, base)))


def cross_validate_by_scene(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scores of the three classifiers on scenes that they were not fitted on, written as a table."""
    out = out or new_run_dir(spark, "cross_validate_by_scene")
    folded = _write(cross_validation.scene_folds(examples.labelled(_features(spark, base))), f"{out}/examples")
    preds = _write(cross_validation.fold_predictions(folded), f"{out}/predictions")
    return _write(cross_validation.fold_scores(preds, folded.count()), f"{out}/scores")


def classify_roads(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every mapped road with the forest's view of its own cells, written as a table.

    The cells of the roads are found once, for the corridor as well as for the roads.
    """
    s, p, r, z = _corridor_inputs(spark, base)
    out = out or new_run_dir(spark, "classify_roads")
    per_road = _write(corridor.road_cells_per_road(r, s, extra=("highway",)), f"{out}/road_cells")
    scored = _score_cells(spark, base, corridor.features_around(per_road, s, p, z), f"{out}/cells")
    return _write(corridor.judged_roads(per_road, scored), f"{out}/roads")


def export_label_rasters(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    from corridorkit.sources.rasters import export_label_rasters as export

    r, s, z = _t(spark, base, "roads"), _t(spark, base, "scenes"), _t(spark, base, "zones")
    return export(r, s, z, out or new_run_dir(spark, "export_label_rasters"))


# --- streaming ----------------------------------------------------------------------------


def stream_pixel_ingest(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Ingest pixel deliveries as a stream and return the current pixel table."""
    from corridorkit.streaming import pixel_ingest

    state = state or new_run_dir(spark, "stream_pixel_ingest")
    pixel_ingest.ingest(spark, base, state, "pixels.parquet")
    return pixel_ingest.compact(spark, state, 0)


def stream_stage_status(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Status board of the stage log read as a stream."""
    from corridorkit.streaming import stage_status

    state = state or new_run_dir(spark, "stream_stage_status")
    return stage_status.run_board(spark, base, state, "stage_log.parquet")


def stream_corridor_features(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Feature rows produced per scene as the scene stream delivers them."""
    from corridorkit.streaming import scene_features

    state = state or new_run_dir(spark, "stream_corridor_features")
    return scene_features.run_scene_stream(spark, base, state)

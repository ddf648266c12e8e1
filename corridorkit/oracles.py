"""Index of the reference SQL (DuckDB) statements kept beside each query's code.

Keys are query names; each statement reads the raw tables registered as views under
their table names.
"""

from __future__ import annotations

from corridorkit.operators import classify, composite, examples, metrics, pixels, roads, scenes, stages
from corridorkit.sources import band_catalog, feature_table

ORACLES: dict[str, str] = {
    "scene_latency": scenes.SCENE_LATENCY_SQL,
    "scene_extents": scenes.SCENE_EXTENTS_SQL,
    "validate_scenes": scenes.VALIDATE_SCENES_SQL,
    "scene_overlaps": scenes.SCENE_OVERLAPS_SQL,
    "stage_run_summary": stages.STAGE_RUN_SUMMARY_SQL,
    "pending_scenes": stages.PENDING_CORRIDOR_SCENES_SQL,
    "restart_plan": stages.RESTART_PLAN_SQL,
    "stream_stage_status": stages.STAGE_STATUS_BOARD_SQL,
    "band_catalog": band_catalog.BAND_CATALOG_SQL,
    "scene_completeness": band_catalog.SCENE_COMPLETENESS_SQL,
    "clean_pixels": pixels.CLEAN_PIXELS_SQL,
    "calibrate_pixels": pixels.CALIBRATE_PIXELS_SQL,
    "non_blank_pixels": pixels.NON_BLANK_PIXELS_SQL,
    "band_statistics": pixels.BAND_STATISTICS_SQL,
    "reflectance_histogram": pixels.REFLECTANCE_HISTOGRAM_SQL,
    "mask_cells": pixels.QA_FILL_CELLS_SQL,
    "pixel_delivery_report": pixels.PIXEL_DELIVERY_REPORT_SQL,
    "composite_clear_pixels": composite.COMPOSITE_CLEAR_PIXELS_SQL,
    "stream_pixel_ingest": pixels.STREAM_CURRENT_PIXELS_SQL,
    "upsert_roads": roads.UPSERT_ROADS_SQL,
    "validate_roads": roads.VALIDATE_ROADS_SQL,
    "renumber_roads": roads.RENUMBER_ROADS_SQL,
    "load_feature_table": feature_table.LOAD_FEATURE_TABLE_SQL,
    "train_test_split": examples.TRAIN_TEST_SPLIT_SQL,
    "split_counts": examples.SPLIT_COUNTS_SQL,
    "labelled_counts": examples.LABELLED_COUNTS_SQL,
    "thermal_by_label": examples.THERMAL_BY_LABEL_SQL,
    "feature_label_conflicts": examples.FEATURE_LABEL_CONFLICTS_SQL,
    "threshold_confusion_matrix": metrics.THRESHOLD_CONFUSION_SQL,
    "precision_by_label": metrics.THRESHOLD_PRECISION_SQL,
    "weighted_f1": metrics.THRESHOLD_F1_SQL,
    "roc_auc": metrics.B4_ROC_AUC_SQL,
    "naive_bayes_parameters": classify.NAIVE_BAYES_PARAMETERS_SQL,
}

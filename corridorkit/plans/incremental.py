"""Incremental feature-table builds: only scenes without a completed run are (re)built.

State lives in one folder: ``features/`` (partitioned by scene_id) and ``runs/`` (this
job's own run log, same columns as the stage log).  A scene is pending when neither the
delivered stage log nor the job's own log has a ``done`` run of ``corridor_features`` for
it.  Pending scenes are rebuilt whole in a folder of the run's own, and a ``done`` row per
rebuilt scene is then appended to the run log, so running the job again right away finds
nothing to do.  The latest run of a scene names its current rows: a rebuild that yields none
leaves none, and a run that broke off counts for nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorkit.operators import corridor, scenes as scene_ops
from corridorkit.session import bounded_broadcast, path_exists, work_dir
from corridorkit.sources.tables import read_table

STAGE = "corridor_features"
COLUMNS = ("scene_id", "r", "c", *corridor.FEATURE_COLUMNS, "label")
RUN_SCHEMA = (
    "run_id long, scene_id string, stage string, status string, started_at timestamp, "
    "finished_at timestamp, output_path string"
)


def _runs(spark: SparkSession, base: str, state: str) -> DataFrame:
    log = read_table(spark, base, "stage_log").select(*[c.split()[0] for c in RUN_SCHEMA.split(", ")])
    if path_exists(spark, f"{state}/runs"):
        log = log.unionByName(spark.read.parquet(f"{state}/runs"))
    return log


def pending_valid_scenes(spark: SparkSession, base: str, state: str) -> DataFrame:
    """Usable scenes with no done run of the feature stage, in either log."""
    done = _runs(spark, base, state).where((F.col("stage") == STAGE) & (F.col("status") == "done"))
    grids = scene_ops.valid_grids(read_table(spark, base, "scenes")).select("scene_id")
    return grids.join(done.select("scene_id").distinct(), "scene_id", "left_anti")


def run_incremental(spark: SparkSession, base: str, state: str) -> DataFrame:
    """Build the pending scenes' feature rows, record their runs, return those rows."""
    started = dt.datetime.now(dt.timezone.utc)
    work_dir(spark)
    # materialized before the run log grows, so the same list drives every step below
    pending = bounded_broadcast(pending_valid_scenes(spark, base, state).checkpoint())
    s = read_table(spark, base, "scenes").join(pending, "scene_id", "left_semi")
    p = read_table(spark, base, "pixels").join(pending, "scene_id", "left_semi")
    r = read_table(spark, base, "roads")
    z = read_table(spark, base, "zones")
    rows = corridor.corridor_features(s, p, r, z)
    base_id = int(started.timestamp() * 1_000_000) * 1000
    out = f"{state}/features/run={base_id}"
    rows.hint("rebalance", "scene_id").write.partitionBy("scene_id").parquet(out)
    finished = dt.datetime.now(dt.timezone.utc)
    done = pending.select(
        (F.lit(base_id) + F.monotonically_increasing_id()).cast("long").alias("run_id"),
        "scene_id",
        F.lit(STAGE).alias("stage"),
        F.lit("done").alias("status"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(finished).cast("timestamp").alias("finished_at"),
        F.concat(F.lit(f"{out}/scene_id="), F.col("scene_id"), F.lit("/")).alias("output_path"),
    )
    done.write.mode("append").parquet(f"{state}/runs")
    return spark.read.schema(corridor.FEATURE_SCHEMA).parquet(out).select(*COLUMNS)


def current_features(spark: SparkSession, state: str) -> DataFrame:
    """Feature rows of every scene built so far, each from its latest run."""
    latest = spark.read.schema(RUN_SCHEMA).parquet(f"{state}/runs").groupBy("scene_id").agg(F.max_by("output_path", "run_id").alias("path"))
    run = F.regexp_extract("path", r"/run=(\d+)/", 1).cast("long")
    rows = spark.read.schema(f"{corridor.FEATURE_SCHEMA}, run long").parquet(f"{state}/features")
    return rows.join(latest.select("scene_id", run.alias("run")), ["scene_id", "run"], "left_semi").select(*COLUMNS)

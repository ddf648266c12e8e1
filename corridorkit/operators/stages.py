"""Stage run log: what is done, what must run next, and how long runs take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The three processing stages of a scene, in the order they must run.
STAGE_ORDER = ("align_roads", "corridor_features", "compare_classifiers")


def pending_scenes(scenes: DataFrame, stage_log: DataFrame, stage: str = "corridor_features") -> DataFrame:
    """Scenes with no done run of ``stage``, with the status of their latest run of it."""
    runs = stage_log.where(F.col("stage") == stage)
    summary = runs.groupBy("scene_id").agg(
        F.max(F.struct("started_at", "run_id", "status"))["status"].alias("last_status"),
        F.max((F.col("status") == "done").cast("int")).alias("any_done"),
    )
    return (
        scenes.select("scene_id")
        .join(summary, "scene_id", "left")
        .where(F.coalesce(F.col("any_done"), F.lit(0)) == 0)
        .select("scene_id", "last_status")
    )


def restart_plan(scenes: DataFrame, stage_log: DataFrame) -> DataFrame:
    """First stage each scene must run next, and how many unfinished runs it already had."""
    per_stage = stage_log.groupBy("scene_id").agg(
        *[
            F.max(((F.col("stage") == s) & (F.col("status") == "done")).cast("int")).alias(f"done_{i}")
            for i, s in enumerate(STAGE_ORDER)
        ],
        *[
            F.sum(((F.col("stage") == s) & (F.col("status") != "done")).cast("long")).alias(f"open_{i}")
            for i, s in enumerate(STAGE_ORDER)
        ],
    )
    plan = scenes.select("scene_id").join(per_stage, "scene_id", "left")
    nxt = F.lit(None).cast("string")
    reruns = F.lit(None).cast("long")
    for i in reversed(range(len(STAGE_ORDER))):
        not_done = F.coalesce(F.col(f"done_{i}"), F.lit(0)) == 0
        nxt = F.when(not_done, F.lit(STAGE_ORDER[i])).otherwise(nxt)
        reruns = F.when(not_done, F.coalesce(F.col(f"open_{i}"), F.lit(0).cast("long"))).otherwise(reruns)
    return plan.select("scene_id", nxt.alias("next_stage"), reruns.alias("reruns")).where(
        F.col("next_stage").isNotNull()
    )


def stage_run_summary(stage_log: DataFrame) -> DataFrame:
    """Counts by outcome and the duration of completed runs, per stage."""
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    done = F.col("status") == "done"
    return stage_log.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(done, 1)).alias("done"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "started", 1)).alias("stopped"),
        F.countDistinct("scene_id").alias("scenes"),
        F.avg(F.when(done, secs)).alias("mean_seconds"),
        F.max(F.when(done, secs)).alias("max_seconds"),
    )


def stage_status_board(stage_log: DataFrame) -> DataFrame:
    """Per (scene, stage): run count, latest status and last completion time."""
    return stage_log.groupBy("scene_id", "stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("started_at", "run_id", "status"))["status"].alias("status"),
        F.max(F.when(F.col("status") == "done", F.col("finished_at"))).alias("last_done_at"),
    )


# Reference SQL (DuckDB) over the raw ``scenes`` and ``stage_log`` tables, used by the tests.
STAGE_RUN_SUMMARY_SQL = """
SELECT stage, count(*) AS runs,
       count(*) FILTER (WHERE status = 'done') AS done,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'started') AS stopped,
       count(DISTINCT scene_id) AS scenes,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (WHERE status = 'done') AS mean_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (WHERE status = 'done') AS max_seconds
FROM stage_log GROUP BY stage
"""

PENDING_CORRIDOR_SCENES_SQL = """
WITH runs AS (
  SELECT scene_id, status,
         row_number() OVER (PARTITION BY scene_id ORDER BY started_at DESC, run_id DESC) AS rn
  FROM stage_log WHERE stage = 'corridor_features')
SELECT s.scene_id, l.status AS last_status
FROM scenes s LEFT JOIN runs l ON l.scene_id = s.scene_id AND l.rn = 1
WHERE NOT EXISTS (SELECT 1 FROM stage_log d WHERE d.scene_id = s.scene_id
                  AND d.stage = 'corridor_features' AND d.status = 'done')
"""

RESTART_PLAN_SQL = """
WITH st(stage, ord) AS (VALUES ('align_roads', 1), ('corridor_features', 2), ('compare_classifiers', 3)),
todo AS (
  SELECT s.scene_id, st.stage, st.ord FROM scenes s, st
  WHERE NOT EXISTS (SELECT 1 FROM stage_log d WHERE d.scene_id = s.scene_id AND d.stage = st.stage AND d.status = 'done')),
first AS (SELECT scene_id, arg_min(stage, ord) AS next_stage FROM todo GROUP BY scene_id)
SELECT f.scene_id, f.next_stage,
       (SELECT count(*) FROM stage_log l WHERE l.scene_id = f.scene_id AND l.stage = f.next_stage AND l.status <> 'done') AS reruns
FROM first f
"""

STAGE_STATUS_BOARD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scene_id, stage ORDER BY started_at DESC, run_id DESC) AS rn
  FROM stage_log)
SELECT scene_id, stage, count(*) AS runs,
       max(CASE WHEN rn = 1 THEN status END) AS status,
       max(finished_at) FILTER (WHERE status = 'done') AS last_done_at
FROM ranked GROUP BY scene_id, stage
"""

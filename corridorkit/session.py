"""Session helpers: shared work folders, size-checked broadcasts and the standard session.

Every job that cuts lineage or keeps state (written tables, streaming checkpoints) writes
below the folder named by ``spark.checkpoint.dir``.  On a cluster that setting names shared
storage that every executor can reach; the library only fills it in when it is unset, and
then below the session's warehouse folder, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Largest estimated size of a metadata side (scene grids, pending scene lists) that is
# joined by broadcast; above it the join falls back to a shuffle (sort-merge) join.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a folder below the
    warehouse directory is chosen once and recorded in the session so that later jobs of
    the same session agree on it.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        path = f"{warehouse.rstrip('/')}/_corridorkit_work"
        spark.conf.set(CHECKPOINT_KEY, path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:  # a Connect session has no SparkContext; the setting still holds
        pass
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`work_dir` for one run of job ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own below :func:`work_dir` and read back.

    What follows is planned on a table of known size instead of repeating the work.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder, through Hadoop's file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


# Session settings the jobs rely on.  Constraint propagation infers filters from every
# derived column; on the geometry plans here (many computed grid columns, higher-order
# functions) that inference costs far more optimizer time than it saves at run time.
JOB_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to the session (runtime SQL settings only)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def estimated_bytes(df: DataFrame) -> int:
    """Optimizer's size estimate of ``df`` (from file sizes; no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its estimated size is at most ``limit`` bytes.

    The estimate comes from the sizes of the files behind the plan, so filters only make
    the true size smaller.  Above the limit the frame is returned unchanged and Spark
    plans a shuffle join (adaptive execution may still broadcast it at run time when the
    measured size turns out small).
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition ``df`` over ``spark.sql.shuffle.partitions`` partitions.

    Meant for rows that are small in bytes but costly per row, such as road and zone
    geometry that is projected and rasterized.  Adaptive execution merges a shuffle's
    partitions by byte size and would squeeze such rows into one or two tasks; an explicit
    partition count keeps the work on every core.  With ``cols`` rows are hash-partitioned
    on them (a later join on the same columns then needs no shuffle); without, they are
    dealt out evenly, which no hot key can skew.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols) if cols else df.repartition(n)


def build_session(master: str = "local[*]", partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time, and splits
    skewed join partitions (one scene may hold a tenth of all pixels).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("corridorkit")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**JOB_SETTINGS, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

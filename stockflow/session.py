"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster: adaptive execution re-plans joins
# and partition counts at run time, splits skewed join partitions, and keeps
# timestamps in UTC so day boundaries match the feed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stockflow", **extra: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="stockflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run's output."""
    return f"{work_dir(spark)}/stockflow/{name}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later sessions with the same ``spark.checkpoint.dir`` find again."""
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or work_dir(spark)
    return f"{shared.rstrip('/')}/stockflow/{name}"


def store_rows(df: DataFrame) -> DataFrame:
    """Compute a large table once and continue from compressed Parquet files in the working folder.

    A checkpoint of the same rows takes several times the space, and its readers can't skip columns.
    """
    path = fresh_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate once and continue from the stored result.

    For small aggregates that several later branches read: without this,
    every branch re-plans (and re-runs) the whole upstream.  The result is a
    reliable checkpoint in the shared checkpoint folder, so it also survives
    the loss of an executor.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)

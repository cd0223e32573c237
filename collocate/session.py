"""Session set-up and shared storage locations.

Jobs cut lineage by writing to shared storage: either Spark's checkpoint
directory (``spark.checkpoint.dir``) or, for named stages, a work directory.
Both are read from the session; on a cluster they must point at a file
system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on at scale: adaptive execution coalesces small
# shuffle partitions, turns joins against small sides into broadcasts once
# their real size is known, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORK_DIR_CONF = "spark.collocate.workDir"


def build_session(master: str | None = None, app_name: str = "collocate",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults, so a deployment can size
    ``spark.sql.shuffle.partitions`` and ``spark.sql.files.maxPartitionBytes``
    for its data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``, a folder
    every executor can reach).  A local-mode session without one gets a
    fresh folder on the local disk, which is then shared by construction.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="collocate-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs")
        found = sc.getCheckpointDir()
    return found


def work_dir(spark: SparkSession) -> str:
    """Root folder for stage tables and reports of jobs run without an
    explicit output location: ``spark.collocate.workDir`` if set, else a folder
    under the checkpoint directory."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/collocate-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work directory for one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Later actions read the checkpoint files instead of recomputing the plan,
    and a lost executor does not force recomputation from the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_out(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a fresh folder of the work directory and read it back.

    For long loops: a checkpoint carries on the size that Spark estimated for ``df``.  With several joins a
    round such estimates grow without bound, while files have a known size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, AQE for runtime re-planning
# (partition coalescing, skew splitting, broadcast decisions from real sizes).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ferrovia", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so a
    session without it is refused there. A local session has one disk: it gets a
    folder of its own when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ferrovia-ckpt-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path of its own for one run of a job, under the shared folder; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the stored copy.

    Used for tables read several times downstream (the station dimension,
    proximity pairs, assembled scores, open points of the nearest search): it
    cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation from the raw inputs. One job computes and writes the table
    (an unpersisted ``checkpoint()`` would compute it twice).
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df):
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions.

    A small table stored as one file arrives as a single partition, so
    row-heavy work before the first shuffle would run in one task. Inputs
    that already span many files are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df

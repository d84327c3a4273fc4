"""Session helpers: a local session for tests and tools, and the shared folder
where jobs write their tables and cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wordloom") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so that every executor
    and a restarted driver can read them. On a cluster it must be set by the
    caller. A local-mode session (one machine) without one gets a fresh
    temporary folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their tables"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def even_tasks(spark: SparkSession, rows: int, least: int, most: int) -> int:
    """Into how many tasks to deal out rows that take long to work on: with at least
    ``least`` rows for each, the same number on every core, as many as ``most`` rows
    in a task need.

    Left to itself, Spark fits tasks to the bytes they read. That is often one or two
    more than there are cores, and all the others then wait for these.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(-(-rows // least), cores * -(-rows // (cores * most))))

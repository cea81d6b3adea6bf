"""Session helpers: building a session and locating the shared work folder.

Jobs that store tables (current-report tables, quarantines, chart files,
stream checkpoints) write below the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared file system every executor can reach. When a
local session has no such setting, a fresh folder is created for it once, so
tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "blotter",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time
    and splits skewed join partitions; the session time zone is pinned so
    that zone-free timestamps never shift.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session
    without that setting gets a folder of its own, created once per context.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc._jsc)
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storing jobs")
    root = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(root + "/rdd-checkpoints")
    _LOCAL_ROOTS[key] = root
    return root


def job_dir(spark: SparkSession, job: str, input_dir: str) -> str:
    """A stable folder for one job over one input folder.

    Rerunning the same job on the same input reaches the same folder, which
    lets resumable jobs pick up where they stopped.
    """
    digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/blotter/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder path that does not exist yet, for jobs that must write anew."""
    return f"{shared_root(spark)}/blotter/{job}/run-{uuid.uuid4().hex[:16]}"


def checkpointed(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Cuts the lineage of small intermediate results that several branches
    of a plan read: they are computed once, and the files survive the loss
    of any executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

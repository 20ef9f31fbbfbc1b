"""Session helpers: a local session for development, and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders written by ``materialize`` in this process, by the table that reads them.
_stages: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wardflow") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, Arrow, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder (``spark.checkpoint.dir``), registering it if needed.

    On a cluster the folder must be set by the deployment; only a local session without one gets a
    fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="wardflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write their tables under.

    ``spark.wardflow.output.dir`` when set, else a ``wardflow-output`` folder beside the
    checkpoint folder's contents (the shared folder the cluster names).
    """
    configured = spark.conf.get("spark.wardflow.output.dir", None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/wardflow-output"


def new_output_path(spark: SparkSession, table: str, out_dir: str | None = None) -> str:
    """A fresh, unique folder for one write of ``table``; earlier runs are never overwritten."""
    root = (out_dir or output_root(spark)).rstrip("/")
    return f"{root}/{table}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be inspected with the standard library."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system (works for shared and local folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and continue from it.

    Used where a derived table is read several times by one job: the plan runs once, later stages
    start from the stored rows (with exact sizes for adaptive planning), the lineage is cut, and
    a lost executor only costs a re-read.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/wardflow-stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    stage = spark.read.parquet(path)
    _stages[stage] = path
    return stage


def discard(stage: DataFrame) -> None:
    """Remove the folder of a table from ``materialize`` that nothing reads any more; other tables are left alone."""
    if path := _stages.pop(stage, None):
        sc = stage.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

"""Session helpers: a tuned SparkSession builder and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and skew-join
# splitting), UTC session time (time features never depend on the session zone anyway),
# Arrow for pandas exchange, no web UI, and a driver heap for local runs (it only takes
# effect when the session starts the JVM).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "threadlens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  Only a local
    session without one gets a fresh private folder; a cluster session must name a
    shared folder, because executors on other hosts read what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="threadlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/threadlens/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Iterative jobs call this every round so that plans stay short and a lost executor
    recomputes at most one round.  The shuffle files behind the rows go once they are written.
    """
    session = spark or df.sparkSession
    checkpoint_root(session)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = session.conf.get(setting)
    session.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint(eager=True)     # a new plan, which heeds the setting
    finally:
        session.conf.set(setting, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``threadlens`` package importable in executor Python workers.

    Jobs that run pandas code on executors call this; it zips the installed package once
    per application and registers it with ``addPyFile``, which Spark distributes to every
    executor.  Deployments that install the package on all hosts lose nothing by it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="threadlens-pkg-"), "threadlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join("threadlens", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern`` on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


def results_root(spark: SparkSession) -> str:
    """Shared folder for saved models and tables that later applications may reuse.

    Spark keeps each application's checkpoints in a fresh sub-folder of
    ``spark.checkpoint.dir``; saved results live beside those sub-folders instead, under
    ``threadlens-results``.
    """
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark)).getParent()
    return f"{parent.toString().rstrip('/')}/threadlens-results"

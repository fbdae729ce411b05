"""Session settings and the shared work folder.

Jobs that write (the warehouse, the mart, quarantine, streaming checkpoints) put their output
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting names shared
storage that survives the loss of an executor; it is read from the session and never changed.
Only a local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# The private folder of each local application without a configured one.
_PRIVATE_FOLDERS: dict[str, str] = {}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "meterline") -> SparkSession:
    """A session configured for the library: UTC wall clock, adaptive execution, no UI.

    ``None`` for the master or the number of shuffle partitions keeps what the launcher set
    (spark-submit on a cluster), or Spark's own default.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``).

    A local session without the setting gets a new private folder, which serves the whole
    session, also for checkpoints. A non-local session without it is an error: a machine-local
    folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        application = spark.sparkContext.applicationId
        if application not in _PRIVATE_FOLDERS:
            _PRIVATE_FOLDERS[application] = tempfile.mkdtemp(prefix="meterline-")
        root = _PRIVATE_FOLDERS[application]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    shared_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/meterline/{job}-{uuid.uuid4().hex[:12]}"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list long lists of files with a few tasks for each core.

    By default each file gets a task of its own, which takes far longer than listing it. The setting
    stays in the session, since streams list the files of every batch; one made before is kept.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))

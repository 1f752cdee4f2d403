"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import atexit
import hashlib
import os
import posixpath
import tempfile
import uuid
import weakref
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "keepwise.output.dir"
_stored = weakref.WeakSet()


def build_session(master: str | None = None, app_name: str = "keepwise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so skewed joins are split and small shuffle
    partitions coalesced at run time; the session time zone is pinned to UTC
    so nothing depends on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``keepwise.output.dir`` wins when set; otherwise the tables go next to the
    checkpoints in ``spark.checkpoint.dir``, which on a cluster is a shared
    file system every executor can reach.  The folder that Spark adds there for
    each session is left out, so a later session finds tables and stream
    progress again.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = posixpath.dirname(ensure_checkpoint_dir(spark).rstrip("/")) + "/keepwise-tables"
    if not root:
        raise RuntimeError(
            "No shared folder for job output: set spark.checkpoint.dir "
            f"(or {OUTPUT_DIR_CONF}) to a folder every executor can reach.")
    return root


def work_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Path of a named job table under :func:`work_root`; each data folder has its own."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return posixpath.join(work_root(spark), f"{name}_{hashlib.sha1(where.encode()).hexdigest()[:10]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder named by the session.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; without
    one this fails.  Only a local-mode session (one machine, where a local
    folder is shared by every task) gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = checkpoint_dir(spark)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="keepwise-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def materialize(df):
    """Compute ``df`` once and cut its lineage with a table in the shared folder.

    Used where a step reads its input several times (quantile edges, ranks,
    medians, iterative fits): later plans scan the written Parquet files in
    the shared checkpoint folder instead of repeating the whole upstream job,
    and a lost executor costs a re-read, not a recomputation.  Unlike an RDD
    checkpoint, the rows are computed in a single pass and stored columnar.  A
    table that this function returned is not stored again.
    """
    if df in _stored:
        return df
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/keepwise-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _delete_at_exit(spark, path)
    out = spark.read.schema(df.schema).parquet(path)
    _stored.add(out)
    return out


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of steps that don't need each other, run at the same time.

    A fit is many short jobs, which leave most of a cluster idle.
    """
    # Each thread has its own copy of the session's job properties.
    own = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPool(len(own)) as pool:
        return pool.map(lambda step: step(), own, chunksize=1)


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a table that :func:`materialize` made when this program ends."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def delete() -> None:
        try:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
        except Exception:  # the session's process may be gone already
            return

    atexit.register(delete)

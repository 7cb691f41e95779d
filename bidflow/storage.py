"""Where jobs put what they write, and safe existence checks on any Hadoop file system."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that this process named, the only ones it may delete, with the thread that asked for each.
_fresh: dict[str, int] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also made the folder of ``checkpoint()``.

    On a cluster the setting must be present (a folder every executor can
    reach).  Only a local-mode session without it gets a fresh local folder,
    which is then also registered as the session's checkpoint folder.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="bidflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder (not created yet)."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _fresh[path] = threading.get_ident()
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`fresh_dir`, or one in it, once nothing reads it any more."""
    if not any(path == made or path.startswith(f"{made}/") for made in _fresh):
        raise ValueError(f"not a folder made by this session: {path}")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def scratch_discarded(spark: SparkSession) -> Iterator[None]:
    """Deletes at the end all folders that this thread got from :func:`fresh_dir` inside, for steps whose result is written elsewhere."""
    before = set(_fresh)
    try:
        yield
    finally:
        for path in [path for path, thread in _fresh.items() if thread == threading.get_ident() and path not in before]:
            discard(spark, path)


@contextmanager
def shuffles_discarded(spark: SparkSession) -> Iterator[None]:
    """Inside, each query deletes its shuffle files when it ends, for jobs of many steps that write what the next one reads.

    Spark otherwise keeps them until the driver collects garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that a session's file system gives it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system its scheme names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` that hold a ``_SUCCESS`` marker (committed Spark writes), sorted."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(status.getPath().toString())
    return sorted(found)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file as a whole or not at all; fails if ``path`` exists, also if another session was faster."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    target, draft = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}.draft")
    out = draft.getFileSystem(conf).create(draft)
    out.write(bytearray(text, "utf-8"))
    out.close()
    # Unlike a file system's own rename, this one never replaces a file.
    context = hadoop.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf)
    context.rename(draft, target, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything in a folder, sorted; a folder that does not exist has none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, so that several steps can use it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

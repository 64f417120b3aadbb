"""Where jobs keep what they store, and small file-system helpers.

Stored splits, quarantine tables, fitted models, search results and stream
progress live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
Every executor and every rerun sees the same folder, so a job that stops can
resume from what it stored.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

STORE_FOLDER = "tabulon"
# Bumped whenever the layout or meaning of stored results changes.
STORE_VERSION = "v3"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored results: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            # setCheckpointDir adds a per-application folder; keep results across applications.
            root = posixpath.dirname(sc_dir.rstrip("/"))
    if not root:
        raise RuntimeError(
            "No shared folder for stored results: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is configured."""
    try:
        return storage_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return storage_root(spark)


def digest(*parts: object) -> str:
    """Short stable digest of job inputs, used to key stored results."""
    text = "\x1f".join(str(p) for p in (STORE_VERSION,) + parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def job_path(spark: SparkSession, job: str, *key: object) -> str:
    """Folder for one job's stored results, keyed by its inputs (paths, seed, settings)."""
    return f"{storage_root(spark)}/{STORE_FOLDER}/{job}/{digest(*key)}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly inside ``path``; none if it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker is present)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a ``_SUCCESS`` marker for folders that are not written by a Spark job."""
    fs, hpath = _hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(hpath, True).close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())

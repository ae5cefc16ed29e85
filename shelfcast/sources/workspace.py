"""Where jobs store their tables, models and run records.

Stored tables live under a shared folder: the ``spark.shelfcast.output.dir`` setting
when given, else ``<spark.checkpoint.dir>/shelfcast``. On a cluster that folder
must be shared storage (HDFS, object store); the checkpoint directory is the
one the cluster already names for that purpose. Only in local mode, when no
folder is configured at all, a fresh temporary folder is taken.

Each input folder gets its own run folder, keyed by the input files' paths,
sizes and modification times plus the library's own source, so a stored
stage is reused only for the same inputs and the same code. Tables that grow
from run to run, with their ledgers and checkpoints, live in a folder that
depends on the input folder's name alone.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shelfcast.output.dir"

_PKG_ROOT = Path(__file__).resolve().parent.parent


def _code_version() -> str:
    h = hashlib.sha1()
    for p in sorted(_PKG_ROOT.rglob("*.py")):
        h.update(p.relative_to(_PKG_ROOT).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a fresh local folder only in local mode when unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.shelfcast.output.dir) to a shared folder")
    d = tempfile.mkdtemp(prefix="shelfcast-ckpt-")
    sc.setCheckpointDir(d)
    return d


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shelfcast"


def _absolute(source_dir: str) -> str:
    return source_dir if "://" in source_dir else os.path.abspath(source_dir)


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Every file below a folder with its size and time, on any file system Spark reads."""
    if not exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, it = [], fs.listFiles(path, True)
    while it.hasNext():
        f = it.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(found)


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    src = _absolute(source_dir)
    return hashlib.sha1("\n".join([CODE_VERSION, src, *_files(spark, src)]).encode()).hexdigest()[:16]


def run_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder holding every stored stage derived from ``source_dir``."""
    return f"{output_root(spark)}/runs/{_fingerprint(spark, source_dir)}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{run_dir(spark, source_dir)}/{name}"


def lasting_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a table lives on that grows with each run, whatever is added to ``source_dir``."""
    dataset = hashlib.sha1(_absolute(source_dir).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/lasting/{dataset}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_stored(spark: SparkSession, path: str) -> bool:
    """A table counts as stored once its writer committed the ``_SUCCESS`` marker."""
    return exists(spark, path + "/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    """Overwrite a table (Parquet, or CSV with a header for hand-off to other tools).

    The output commit protocol makes a rerun after a lost task or job safe.
    """
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Keep text exactly as it is: the CSV writer trims by default.
        w = (w.option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def store(spark: SparkSession, df: DataFrame, path: str, refresh: bool = True,
          partition_by=None) -> DataFrame:
    """Write ``df`` (unless already stored and no refresh is asked) and read it back.

    Reading the written table back cuts the lineage, so later stages start
    from files instead of recomputing the whole plan.
    """
    if refresh or not is_stored(spark, path):
        write_table(df, path, partition_by)
    return spark.read.parquet(path)


_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(path: str) -> threading.RLock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.RLock())


def read_or_build(spark: SparkSession, path: str, build, refresh: bool = False) -> DataFrame:
    """Reuse a stored table, else build it with ``build()`` and store it.

    Jobs running on several threads of one driver build a given stage once.
    """
    with _lock_for(path):
        if not refresh and is_stored(spark, path):
            return spark.read.parquet(path)
        return store(spark, build(), path, refresh=True)

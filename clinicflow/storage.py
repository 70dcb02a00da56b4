"""Where jobs keep the tables they write.

On a cluster this is the shared folder the session names in ``spark.checkpoint.dir`` (or
an explicit ``clinicflow.storage.root`` setting). Only when neither is set, as in a local
test session, a folder of our own is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_SETTING = "clinicflow.storage.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = _conf(spark, ROOT_SETTING) or _conf(spark, "spark.checkpoint.dir")
    if root is None:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"name a folder that all executors share in spark.checkpoint.dir or {ROOT_SETTING}")
        root = tempfile.mkdtemp(prefix="clinicflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder, taking the shared root when unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/checkpoints")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the storage root for one run of a writing job."""
    return f"{storage_root(spark)}/clinicflow/{purpose}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, location: str):
    """The path and its file system; a path without a scheme is in Spark's default one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _fs(spark, location)
    return bool(fs.exists(path))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file in one step."""
    path, fs = _fs(spark, location)
    out = fs.create(path, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, location: str) -> str:
    path, fs = _fs(spark, location)
    source = fs.open(path)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return text


def list_dirs(spark: SparkSession, location: str) -> list[str]:
    path, fs = _fs(spark, location)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def list_files(spark: SparkSession, location: str) -> list[str]:
    path, fs = _fs(spark, location)
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()] if fs.exists(path) else []


def set_modified(spark: SparkSession, location: str, millis: int) -> None:
    path, fs = _fs(spark, location)
    fs.setTimes(path, millis, -1)


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a file or folder to a new place in the same file system, where nothing may be yet."""
    path, fs = _fs(spark, location)
    new, _ = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(path, new):
        raise OSError(f"{location} can't be moved to {target}")

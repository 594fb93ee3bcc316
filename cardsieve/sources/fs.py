"""Small file-system operations through Hadoop's FileSystem, so any Spark URI works (hdfs, s3a, file)."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a file atomically if it does not exist; False when another writer got there first."""
    fs, p = _fs_and_path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception as exc:  # FileAlreadyExistsException surfaces as a Py4J error
        if fs.exists(p):
            return False
        raise exc
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never a caller's path)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (``file:/...``, ``hdfs://...``), as Spark reports file paths."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave a streaming query when it created its checkpoint."""
    return json.loads(read_text(spark, f"{checkpoint_dir}/metadata"))["id"]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if nothing was written there."""
    fs, p = _fs_and_path(spark, pattern)
    return [str(s.getPath().toString()) for s in fs.globStatus(p) or []]

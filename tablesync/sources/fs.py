"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path the cluster's Hadoop configuration understands (local
folders, HDFS, object stores), so manifests and progress records live next to
the data they describe instead of on the driver's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to ``path`` atomically, only if ``path`` does not exist.

    The text goes to a hidden temporary file first and is then renamed into
    place; the rename fails when another writer got there first. Returns True
    when this call created the file.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    jvm = spark.sparkContext._jvm
    parent = target.getParent()
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f"._tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    created = bool(fs.rename(tmp, target))
    if not created and fs.exists(tmp):
        fs.delete(tmp, False)
    return created


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def describe(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of the file, or of the entries of the folder, at ``path``."""
    fs, p = _fs(spark, path)
    entries = fs.listStatus(p) if fs.exists(p) else []
    return sorted((str(s.getPath().getName()), int(s.getLen()), int(s.getModificationTime())) for s in entries)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)

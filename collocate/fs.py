"""Small file-system helpers over Hadoop's FileSystem API.

Paths may live on any Hadoop-supported file system (HDFS, object stores,
local disk), so the helpers go through the JVM rather than ``os``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop_path, fs


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (a ``_SUCCESS``
    marker is written only after every task of the job has committed)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def delete(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively.  Callers use it only on folders that the
    same run created."""
    hadoop_path, fs = _path_and_fs(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file so that readers see the old or the new text, never
    a part: the text goes to a file beside it, which then takes its name."""
    fresh = f"{path}.{uuid.uuid4().hex}"
    hadoop_path, fs = _path_and_fs(spark, fresh)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hadoop_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()) if hadoop_path.toUri().getScheme() \
        else jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(hadoop_path, jvm.org.apache.hadoop.fs.Path(path), options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    hadoop_path, fs = _path_and_fs(spark, path)
    if not fs.exists(hadoop_path):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def byte_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    hadoop_path, fs = _path_and_fs(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hadoop_path, fs = _path_and_fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path)
                  if status.isDirectory())

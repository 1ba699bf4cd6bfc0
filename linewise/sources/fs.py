"""Small file-system queries through Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fsys, jpath = _fs_and_path(spark, path)
    return bool(fsys.exists(jpath))


def modified_at(spark: SparkSession, path: str) -> float:
    """When a file was last written, in seconds since 1970."""
    fsys, jpath = _fs_and_path(spark, path)
    return fsys.getFileStatus(jpath).getModificationTime() / 1000


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fsys, jpath = _fs_and_path(spark, path)
    if not fsys.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fsys.listStatus(jpath) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new marker file; an existing file is never replaced (this fails)."""
    fsys, jpath = _fs_and_path(spark, path)
    out = fsys.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly under ``path``."""
    fsys, jpath = _fs_and_path(spark, path)
    if not fsys.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fsys.listStatus(jpath) if st.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    fsys, jpath = _fs_and_path(spark, path)
    stream = fsys.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

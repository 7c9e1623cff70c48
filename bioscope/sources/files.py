"""Small file-system helpers over Hadoop's FileSystem API.

Paths may be on any file system Spark can reach (HDFS, object stores, local
disk in tests).  Only metadata operations live here; data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a Spark write that finished (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``, in order (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def rename(spark: SparkSession, old: str, new: str) -> bool:
    """Give a file another name; False if that fails."""
    fs, p = _fs(spark, old)
    return bool(fs.rename(p, _fs(spark, new)[1]))


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file at or below ``path``, in name order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    files, out = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        out.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(out)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (schemas, settings) in one piece."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


"""File-system helpers over Hadoop's FileSystem API, so that paths on HDFS,
object stores and local disks behave the same."""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """A Spark write to ``path`` finished: its job commit left ``_SUCCESS``."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of the data files below ``path``."""
    fs, p = _fs(spark, path)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the listed files' names, sizes and modification times."""
    h = hashlib.sha256()
    for path in paths:
        for name, size, mtime in data_files(spark, path):
            h.update(f"{name}\0{size}\0{mtime}\n".encode())
    return h.hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or replace) a small text file such as a progress log."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller wrote itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly in ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


_PATH_LOCKS: dict[str, threading.Lock] = {}
_PATH_LOCKS_GUARD = threading.Lock()


def path_lock(path: str) -> threading.Lock:
    """A process-wide lock for work that writes ``path`` (one writer per table or stream)."""
    with _PATH_LOCKS_GUARD:
        return _PATH_LOCKS.setdefault(path.rstrip("/"), threading.Lock())

"""File-system operations on the driver through Hadoop's FileSystem API.

Only metadata operations (exists, rename, delete, list) run here; data is
always read and written by Spark tasks.  Paths may be local or any Hadoop
URI (HDFS, object stores), so the same code works on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; ``dst`` must not exist (a rename onto an existing
    directory would nest ``src`` inside it)."""
    if exists(spark, dst):
        raise FileExistsError(dst)
    fs = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively.  Callers pass only paths they created."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is missing)."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def find(spark: SparkSession, folder: str, wanted) -> dict[str, list[str]]:
    """Paths of the entries below ``folder`` whose name ``wanted`` accepts, by name.

    Only names are listed.  Folders that match are not searched further, and
    hidden ones (``_`` or ``.``) not at all.
    """
    found, waiting = {}, [folder]
    while waiting:
        path = waiting.pop()
        fs = _fs(spark, path)
        if not fs.exists(_path(spark, path)):
            continue
        for status in fs.listStatus(_path(spark, path)):
            name, at = str(status.getPath().getName()), str(status.getPath().toString())
            if wanted(name):
                found.setdefault(name, []).append(at)
            elif status.isDirectory() and name[0] not in "_.":
                waiting.append(at)
    return {name: sorted(found[name]) for name in sorted(found)}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a mark or a note), replacing it."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file written by :func:`write_text`."""
    jvm = _jvm(spark)
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()

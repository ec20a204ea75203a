"""Small file-system queries through Hadoop's FileSystem API, so any URI scheme works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return path.getFileSystem(conf), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def child_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the sub-folders of ``uri``; empty when it does not exist."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def file_names(spark: SparkSession, uri: str) -> set[str]:
    """Names of the files in a folder; empty when it does not exist."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return set()
    return {s.getPath().getName() for s in fs.listStatus(path) if s.isFile()}


def files_below(spark: SparkSession, uri: str) -> list[str]:
    """Paths of the data files in a folder and its sub-folders, relative to it; empty when it does not exist."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    root, found, listing = fs.makeQualified(path).toUri().getPath(), [], fs.listFiles(path, True)
    while listing.hasNext():
        file = listing.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toUri().getPath()[len(root) + 1:])
    return sorted(found)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a new place, unless an earlier attempt has already put it there."""
    fs, path = _fs_and_path(spark, target)
    if fs.exists(path):
        return
    fs.mkdirs(path.getParent())
    if not fs.rename(_fs_and_path(spark, source)[1], path):
        raise OSError(f"{source} can't be moved to {target}")


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file (a marker), replacing it if present."""
    fs, path = _fs_and_path(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file."""
    fs, path = _fs_and_path(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, uri: str) -> None:
    """Delete a folder that the caller has made in this run."""
    fs, path = _fs_and_path(spark, uri)
    fs.delete(path, True)

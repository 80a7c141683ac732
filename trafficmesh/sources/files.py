"""Small file-system checks through Spark's own Hadoop client (works for any storage)."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def written_completely(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file under ``path``, sorted."""
    fs, hpath = _fs_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Move the finished folder ``staged`` to ``final`` unless ``final`` already exists.

    Returns False (and removes ``staged``, which the caller wrote itself)
    when another writer published ``final`` first.
    """
    fs, src = _fs_path(spark, staged)
    _, dst = _fs_path(spark, final)
    if not fs.exists(dst) and fs.rename(src, dst):
        return True
    fs.delete(src, True)
    return False


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, overwriting a partitioned table replaces only the partitions written."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)

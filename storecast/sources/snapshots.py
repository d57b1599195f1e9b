"""Tables kept as numbered snapshots: ``<root>/v=<n>``.

A job that upserts a table writes the merged result as the next snapshot instead
of overwriting the folder it reads, so a failure mid-write leaves the previous
snapshot intact, and readers take the highest snapshot that finished writing
(it holds Spark's ``_SUCCESS`` marker). Listing goes through the Hadoop file
system of the session, so it works on any shared store the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished snapshots under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                numbers.append(int(name[2:]))
    return sorted(numbers)


def remove_snapshot(spark: SparkSession, path: str) -> None:
    """Remove a snapshot that the caller has written itself and no longer needs."""
    fs, folder, _ = _fs(spark, path)
    fs.delete(folder, True)


def latest_snapshot_path(spark: SparkSession, root: str) -> str | None:
    numbers = snapshot_numbers(spark, root)
    return f"{root.rstrip('/')}/v={numbers[-1]}" if numbers else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished snapshot under ``root``, or None if there is none."""
    path = latest_snapshot_path(spark, root)
    return spark.read.parquet(path) if path else None


def next_path(spark: SparkSession, root: str) -> str:
    """Path of the next snapshot under ``root``; unfinished ones keep their numbers."""
    fs, path, _ = _fs(spark, root)
    taken = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                taken.append(int(name[2:]))
    return f"{root.rstrip('/')}/v={max(taken, default=0) + 1}"


def mark_finished(spark: SparkSession, path: str) -> None:
    """Write the marker that makes a snapshot of several parts count as finished."""
    fs, folder, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")).close()


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot under ``root`` and return its path."""
    target = next_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(target)
    return target

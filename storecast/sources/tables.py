"""Readers of the raw retail tables.

``root`` is a folder holding one Parquet file or folder per table, named
``<table>.parquet``. Scans use the declared schema, so Catalyst can prune columns
and push filters into the Parquet reader; a missing path fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.sources.schemas import TABLE_DDL, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    A missing path raises ``AnalysisException`` (PATH_NOT_FOUND) when the
    DataFrame is created, so a job never runs on a partial set of inputs.
    """
    if name not in TABLE_DDL:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of the files of a table; none where the path is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found)


class Tables:
    """Lazy accessor for the tables of one root: ``Tables(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Sales files: strict reading, positions across file parts, and a forecast in file order."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from storecast.sources.csv_files import read_sales_csv, write_sales_csv

HEADER = "Date,Revenue,COGS\n"


def file_of(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def sales_lines(start: dt.date, days: int, seed: int = 0, margin: float = 0.7) -> list[str]:
    """Made-up sales with a weekly pattern."""
    noise = np.random.default_rng(seed).normal(0, 10, days)
    values = [1000 + i + 300 * ((start + dt.timedelta(i)).weekday() > 4) + noise[i]
              for i in range(days)]
    return [f"{start + dt.timedelta(i)},{v:.2f},{v * margin:.2f}\n" for i, v in enumerate(values)]


def test_positions_across_file_parts(spark, scratch):
    lines = sales_lines(dt.date(2020, 1, 1), 2000)
    path = file_of(scratch, "sales.csv", HEADER + "".join(reversed(lines)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_sales_csv(spark, path)
        assert got.select(F.count_distinct(F.col("date"))).first()[0] == 2000
        rows = got.orderBy("row_id").collect()
        write_sales_csv(got, f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.row_id for r in rows] == list(range(2000))
    assert [str(r.date) for r in rows] == [line[:10] for line in reversed(lines)]
    parts = sorted(p for p in os.listdir(f"{scratch}/out") if p.endswith(".csv"))
    written = [line for p in parts for line in open(f"{scratch}/out/{p}") if line != HEADER]
    assert written == list(reversed(lines))


@pytest.mark.parametrize("text", [
    HEADER + "2020-01-01,1.0,0.5\n01/02/2020,1.0,0.5\n", HEADER + "2020-02-30,1.0,0.5\n",
    HEADER + "2020-01-01,many,0.5\n", HEADER + "2020-01-01,1.0,1;5\n", HEADER + ",1.0,0.5\n",
    "Day,Revenue,COGS\n2020-01-01,1.0,0.5\n", None])
def test_bad_files_fail(spark, scratch, text):
    path = file_of(scratch, "bad.csv", text) if text else f"{scratch}/missing.csv"
    with pytest.raises(Exception):
        read_sales_csv(spark, path).collect()


def test_empty_amounts_are_null(spark, scratch):
    path = file_of(scratch, "sales.csv", HEADER + "2020-01-01,,0.5\n2020-01-02,NaN,\n")
    assert [tuple(r)[2:] for r in read_sales_csv(spark, path).orderBy("row_id").collect()] == [
        (None, 0.5), (None, None)]

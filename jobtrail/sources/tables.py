"""Readers for the input tables.

Inputs live in one folder as ``<name>.parquet``. Text inputs are stored one
line per row in a ``value`` column, so splitting happens in Spark SQL and the
Parquet reader only loads the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.text import fields_of


def parquet_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet and keep the named columns; a missing column is an error."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def tsv_scan(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read text files as lines and split each on ``sep`` into ``fields``.

    Empty and trailing fields are kept, quotes are ordinary characters and the
    width may vary from line to line. The CSV reader is not used because it
    interprets quotes, skips blank lines and fixes the width.
    """
    return spark.read.text(path).withColumn("fields", fields_of(F.col("value"), sep))


LINE_TABLES = {"action_lines", "job_lines", "train_lines", "test_lines"}


def read_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Lines from Parquet (a ``value`` column) or from plain text files.

    Text files give ``value`` and, where asked for, ``file_name`` (the file
    the line came from); other columns exist only in Parquet inputs.
    """
    if path.rstrip("/").endswith(".parquet"):
        return parquet_scan(spark, path, columns)
    lines = spark.read.text(path)
    cols = [F.col("value")]
    if "file_name" in columns:
        cols.append(F.col("_metadata.file_path").alias("file_name"))
    return lines.select(*cols)


class Tables:
    """Named input tables: ``<name>.parquet`` under one folder, or given paths.

    ``paths`` maps a table name to its own location, so a job can read, for
    example, the action log from text files and the schools from Parquet.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise ValueError(f"no location given for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        if name in LINE_TABLES:
            return read_lines(self.spark, self.path(name), columns or ["value"])
        return parquet_scan(self.spark, self.path(name), columns)

    def action_lines(self) -> DataFrame:
        return self.read("action_lines", ["value", "file_name", "line_no", "arrival_time"])

    def job_lines(self) -> DataFrame:
        return self.read("job_lines", ["value"])

    def schools(self) -> DataFrame:
        return self.read("schools")

    def region_codes(self) -> DataFrame:
        return self.read("region_codes", ["region_code", "region_id", "region_name", "province"])

    def train_lines(self) -> DataFrame:
        return self.read("train_lines", ["value", "file_name"])

    def test_lines(self) -> DataFrame:
        return self.read("test_lines", ["value", "file_name"])

"""Shared storage for tables and files that these operators write.

Everything lands under the folder the session names in
``spark.checkpoint.dir``, so a lost executor takes no result with it. Tasks
write their own binary files through Arrow's file systems; a file counts only
once the table that lists it has been committed by Spark, so files of failed
or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobtrail.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back, which cuts its lineage."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_location(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path within it."""
    return pafs.FileSystem.from_uri(path)


def attempt_file(folder: str, stem: str, suffix: str) -> str:
    """A file name that no other partition or attempt uses."""
    return f"{folder}/{stem}-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"

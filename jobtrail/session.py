"""Where jobs keep their outputs, state and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that a lost executor never takes an intermediate result with it. When the
setting is missing, a local run gets a fresh folder; on a cluster that is an
error, as executors could not see each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.getCheckpointDir() and not re.match(r"local(\[|$)", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        root = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="jobtrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; it never exists before the call."""
    return f"{shared_root(spark)}/jobtrail/{job}/{uuid.uuid4().hex}"


def committed_entries(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of sub-folders of ``folder`` holding a ``_SUCCESS`` marker.

    Spark writes the marker only after every part file of a write is in
    place, so a listed entry is complete.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(name[len(prefix):])
    return sorted(found)

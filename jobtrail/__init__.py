"""jobtrail: Spark jobs for a job board's action log and user-scoring models.

The package reads raw tab-separated logs and dimension tables, validates them,
enriches and aggregates the log, and trains, saves and evaluates binary scoring
models. Everything runs as DataFrame, SQL and ``pyspark.ml`` plans so that
Catalyst can push filters into the scans and the work scales with the cluster.

Sub-packages:

* ``functions``  column expressions: text guards and parsers.
* ``sources``    table readers and file sinks.
* ``operators``  reusable DataFrame operators (joins, ranking, sessions, evaluation).
* ``plans``      end-to-end batch jobs and reports.
* ``streaming``  Structured Streaming versions of the log jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

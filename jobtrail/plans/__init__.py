"""End-to-end batch jobs and reports over the job board's tables.

Each job has a DataFrame-level function that does the work and a ``run_*``
function taking ``(spark, tables_dir)`` that reads the input tables from a
folder of ``<name>.parquet`` files and returns the result DataFrame.
"""

"""Structured Streaming versions of the log jobs.

The action log is read as a stream of Parquet files landing in a folder, in
arrival order. Each job keeps its progress in a checkpoint folder and writes
its sinks so that a restart neither loses nor repeats a micro-batch.
"""

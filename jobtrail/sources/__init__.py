"""Table readers and file sinks."""
from jobtrail.sources.tables import Tables, parquet_scan, tsv_scan

__all__ = ["Tables", "parquet_scan", "tsv_scan"]

"""Field projection and checks of split lines, and what a label counts as.

All are built-in column expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.text import field, is_numeric_text


def project_fields(df: DataFrame, positions: dict[str, int], fields: str = "fields") -> DataFrame:
    """Pick fields by 0-based position as named nullable strings, text unchanged."""
    return df.select(*[field(F.col(fields), pos).alias(name) for name, pos in positions.items()])


def filter_min_fields(df: DataFrame, n: int = 51, fields: str = "fields") -> DataFrame:
    """Keep rows whose split line has at least ``n`` fields."""
    return df.where(F.size(fields) >= n)


def not_numeric_count(columns: list[Column]) -> Column:
    """How many of the given text columns are not numeric text."""
    total = F.lit(0)
    for c in columns:
        total = total + F.when(is_numeric_text(c), 0).otherwise(1)
    return total


def label_flags(label: Column, label_mode: str = "exact") -> tuple[Column, Column]:
    """Boolean columns (is positive, is negative) for a double label."""
    if label_mode == "exact":
        return F.coalesce(label == 1.0, F.lit(False)), F.coalesce(label == 0.0, F.lit(False))
    if label_mode == "truncate":
        finite = ~F.isnan(label) & (F.abs(label) < F.lit(float("inf")))
        whole = F.when(finite, F.when(label < 0, F.ceil(label)).otherwise(F.floor(label)))
        return F.coalesce(whole == 1, F.lit(False)), F.coalesce(whole == 0, F.lit(False))
    raise ValueError(f"unknown label_mode {label_mode!r}")

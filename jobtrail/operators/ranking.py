"""Ranking within groups without sorting a whole hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered 1..k.

    A filter on ``row_number`` lets Spark plan a partial group limit before
    the shuffle, so each map task sends at most ``k`` rows per group and a hot
    group never reaches the final task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_rank_by_value(df: DataFrame, groups: list[str], value: str, rank_col: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value`` within each group, highest first, ties sharing a rank.

    The dense rank of a row is the rank of its value among the group's distinct
    values, so only the distinct (group, value) pairs are sorted: a group of a
    billion rows with a thousand distinct values sorts a thousand rows. The
    ranks are joined back on (group, value).
    """
    distinct = df.select(*groups, value).distinct()
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    ranks = distinct.withColumn(rank_col, F.row_number().over(w))
    return df.join(ranks, [*groups, value], "inner")

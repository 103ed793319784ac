"""The best rows of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k per group by ``order_cols`` (which must be a total order), in column ``rank``.

    Spark keeps only each task's best ``k`` rows of a group before it shuffles
    them, so a huge group sends ``k`` rows per task.
    """
    ranking = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)

"""Delay between authoring a commit and its record reaching the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import month_start, seconds_between, utc_date
from commitlake.operators.quantiles import exact_percentiles


def late_commits(records: DataFrame, days: int = 7) -> DataFrame:
    """Per (repo, month of record time): records, late ones (lag > days), future ones."""
    r = records.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull()).select(
        "repo", "timestamp", seconds_between(F.col("timestamp"), F.col("commit_author.date")).alias("lag_s"))
    return r.groupBy("repo", month_start(utc_date("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_s") > days * 86400).alias("late_records"),
        F.count_if(F.col("lag_s") < 0).alias("future_records"),
        (F.max("lag_s") / F.lit(3600.0)).alias("max_lag_hours"),
    )


def ingestion_lag_by_day(records: DataFrame) -> DataFrame:
    """Exact nearest-rank lag percentiles per (topic, day of record time).

    The selection never gathers a day's lags in one place (see
    ``quantiles.exact_percentiles``), so a busy day costs the same as a quiet one.
    """
    r = records.where(F.col("commit_author.date").isNotNull()).select(
        "topic", utc_date("timestamp").alias("day"),
        seconds_between(F.col("timestamp"), F.col("commit_author.date")).alias("lag_s"))
    q = exact_percentiles(r, ["topic", "day"], "lag_s", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("topic", "day", F.col("n").alias("records"), "p50", "p90", "p99")

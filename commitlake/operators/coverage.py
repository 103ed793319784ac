"""Reconciling the raw topic with the archive, and sampling raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import decode_text
from commitlake.operators.archive import RANK_BLOCK
from commitlake.schemas import COORDINATES


def _fingerprints(df: DataFrame, key, value) -> DataFrame:
    """One row per coordinate with SHA-256 digests of key and value text.

    Digests instead of documents cross the shuffle.
    """
    return df.select(*COORDINATES, F.sha2(key, 256).alias("k"), F.sha2(value, 256).alias("v"),
                     key.isNull().alias("kn"), value.isNull().alias("vn")).distinct()


def offset_coverage(commit_records: DataFrame, archive_records: DataFrame) -> DataFrame:
    t = _fingerprints(commit_records, decode_text("key"), decode_text("value"))
    a = _fingerprints(archive_records, F.col("key"), F.col("value"))
    j = t.alias("t").join(a.alias("a"), COORDINATES, "full_outer")
    in_t, in_a = F.col("t.kn").isNotNull(), F.col("a.kn").isNotNull()
    conflict = in_t & in_a & ~(F.col("t.k").eqNullSafe(F.col("a.k")) & F.col("t.v").eqNullSafe(F.col("a.v")))
    per = j.groupBy("topic", "partition").agg(
        F.min(F.when(in_t, F.col("offset"))).alias("topic_min"),
        F.max(F.when(in_t, F.col("offset"))).alias("topic_max"),
        F.min(F.when(in_a, F.col("offset"))).alias("archive_min"),
        F.max(F.when(in_a, F.col("offset"))).alias("archive_max"),
        F.count_if(in_t).alias("in_topic"),
        F.count_if(in_a).alias("in_archive"),
        F.count_if(in_t & in_a).alias("in_both"),
        F.count(F.lit(1)).alias("held"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
        F.count_if(conflict).alias("conflicts"),
    )
    return per.select(
        "topic", "partition", "topic_min", "topic_max", "archive_min", "archive_max",
        "in_topic", "in_archive", "in_both",
        (F.col("hi") - F.col("lo") + 1 - F.col("held")).alias("missing"), "conflicts")


def sample_raw_records(commit_records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of distinct records, repeatable for a seed.

    The inclusion test is a hash of the coordinates and the seed, so copies
    of a record agree, the choice does not depend on row order, and only the
    sampled rows are de-duplicated.
    """
    u = (F.xxhash64(*COORDINATES, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    picked = commit_records.where(u < F.lit(fraction))
    return picked.select(*COORDINATES, decode_text("value").alias("raw_value"), "timestamp").distinct()


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, newest time, and records older than one at a lower offset.

    ``records`` has each coordinate once, with its timestamp, in any order.
    The newest time before a record comes from its block of offsets and a small
    table of earlier blocks, so that no task sorts a whole partition.
    """
    rows = records.select(*COORDINATES, "timestamp", F.floor(F.col("offset") / F.lit(RANK_BLOCK)).alias("block"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("newest")).select(
        "topic", "partition", "block", F.max("newest").over(earlier).alias("before_block"))
    lower = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("in_block", F.max("timestamp").over(lower)).join(blocks, ["topic", "partition", "block"])
    return seen.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("timestamp") < F.greatest("in_block", "before_block")).alias("out_of_order"))

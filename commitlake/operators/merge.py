"""Keyed upsert of clean commits into a table, without a table format.

The table is a sequence of immutable snapshots ``snapshot=<n>``.  A merge
reads the newest committed snapshot, keeps per id the row with the greatest
(source_timestamp, source_topic, source_partition, source_offset), and
writes the next snapshot; a ``_SUCCESS`` marker commits it.  Merging the
same rows again yields an equal snapshot, so reruns and any split or order
of batches give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_COLUMNS = ["id", "repo", "commit_author", "stats", "files", "source_topic", "source_partition",
                 "source_offset", "source_timestamp"]
ORDER = ["source_timestamp", "source_topic", "source_partition", "source_offset"]


def as_source_rows(clean: DataFrame) -> DataFrame:
    """clean_commits rows (with ``timestamp``) in table layout; null ids are left out."""
    return clean.where(F.col("id").isNotNull()).select(
        "id", "repo", "commit_author", "stats", "files",
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.col("timestamp").alias("source_timestamp"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_snapshots(spark: SparkSession, table: str) -> list[int]:
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("snapshot="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    snaps = committed_snapshots(spark, table)
    if not snaps:
        return None
    return spark.read.parquet(f"{table}/snapshot={snaps[-1]}").select(*TABLE_COLUMNS)


def merge(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (table layout) into ``table``; returns the new snapshot."""
    snaps = committed_snapshots(spark, table)
    current = read_table(spark, table)
    rows = updates.select(*TABLE_COLUMNS)
    if current is not None:
        rows = current.unionByName(rows)
    values = [c for c in TABLE_COLUMNS if c != "id"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*values), F.struct(*ORDER)).alias("v"))
    merged = best.select("id", *[F.col("v")[c].alias(c) for c in values])
    nxt = (snaps[-1] + 1) if snaps else 0
    merged.write.mode("overwrite").parquet(f"{table}/snapshot={nxt}")
    return spark.read.parquet(f"{table}/snapshot={nxt}").select(*TABLE_COLUMNS)

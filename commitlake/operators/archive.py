"""The raw archive: a verbatim, append-only copy of the raw topic.

Layout: Parquet files under ``topic=<t>/partition=<p>/`` with columns
offset, key and value (text, invalid UTF-8 as U+FFFD).  Appends add only
coordinates the archive lacks, so a rerun after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import decode_text
from commitlake.operators.small_files import mounted_folder, write_groups
from commitlake.schemas import ARCHIVE_RECORD, COORDINATES

RAW_TOPIC = "forge.commits.raw"

# Offsets are ranked inside blocks of this many offsets, then shifted by the
# counts of earlier blocks: no task ever orders a whole topic partition.
RANK_BLOCK = 1 << 20


def archive_rows(records: DataFrame) -> DataFrame:
    """Topic records in archive form: coordinates, key and value as text."""
    return records.select(*COORDINATES, decode_text("key").alias("key"), decode_text("value").alias("value"))


def new_records(commit_records: DataFrame, archived: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Distinct raw-topic coordinates not in the archive yet, in archive form."""
    raw = commit_records.where(F.col("topic") == topic)
    fresh = raw.join(archived.select(*COORDINATES), COORDINATES, "left_anti")
    return archive_rows(fresh).distinct()


def archive_after(archived: DataFrame, added: DataFrame) -> DataFrame:
    """The archive after an append: one row per coordinate, archived rows standing."""
    old = archived.select(*COORDINATES, "key", "value").distinct()
    return old.unionByName(added.select(*COORDINATES, "key", "value"))


def write_archive(rows: DataFrame, path: str, max_records_per_file: int | None = None, replace: bool = False) -> None:
    """Append archive rows under ``path``, or ``replace`` the topic partitions that they have, and no others."""
    w = rows.select(*COORDINATES, "key", "value").write.partitionBy("topic", "partition")
    w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic") if replace else w.mode("append")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_RECORD).parquet(path).select(*COORDINATES, "key", "value")


def rank_offsets(df: DataFrame, block: int = RANK_BLOCK) -> DataFrame:
    """Adds ``idx``: 0-based position of each offset within its (topic, partition).

    Offsets are grouped in fixed blocks; a small table of block counts gives
    each block's starting position, and rows are numbered inside their block.
    """
    b = df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    counts = b.groupBy("topic", "partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("topic", "partition", "_block",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    inner = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    ranked = b.withColumn("_i", F.row_number().over(inner) - 1).join(starts, ["topic", "partition", "_block"])
    return ranked.withColumn("idx", (F.col("_start") + F.col("_i")).cast("long")).drop("_block", "_i", "_start")


def rolling_groups(added: DataFrame, n: int = 3) -> DataFrame:
    """Archive rows with ``file_no``: consecutive groups of n offsets per partition."""
    ranked = rank_offsets(added)
    return ranked.withColumn("file_no", F.floor(F.col("idx") / F.lit(n)).cast("long")).drop("idx")


def file_ranges(grouped: DataFrame) -> DataFrame:
    """First offset (``offset``), last offset and size of each group, which ``write_rolling`` makes one file."""
    return grouped.groupBy("topic", "partition", "file_no").agg(
        F.min("offset").alias("offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).cast("int").alias("n")).drop("file_no")


def stored_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The same of each file that an archive has, read from the files."""
    rows = spark.read.schema(ARCHIVE_RECORD).parquet(path).select(*COORDINATES, F.col("_metadata.file_path").alias("file"))
    return rows.groupBy("topic", "partition", "file").agg(
        F.min("offset").alias("offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).cast("int").alias("n"))


def numbered_files(ranges: DataFrame) -> DataFrame:
    """Files numbered by offset within each topic partition."""
    return rank_offsets(ranges).select("topic", "partition", F.col("idx").alias("file_no"), F.col("offset").alias("first_offset"),
                                       "last_offset", "n")


def in_offset_order(grouped: DataFrame, groups_per_task: int) -> DataFrame:
    """Groups dealt out whole to tasks, by runs of ``groups_per_task`` of a topic partition, and sorted by offset."""
    run = F.floor(F.col("file_no") / F.lit(groups_per_task))
    return grouped.repartition("topic", "partition", run).sortWithinPartitions("topic", "partition", "offset")


def write_rolling(grouped: DataFrame, path: str, n: int = 3, groups_per_task: int = 4096) -> DataFrame:
    """Write each group of n consecutive records as one file, in offset order; return the files with their ranges.

    In stores that only Spark reaches, its own writer cuts the files: every
    group but a partition's last holds exactly n records, so cutting every n
    records per directory cuts exactly at group boundaries.
    """
    spark, rows = grouped.sparkSession, in_offset_order(grouped, groups_per_task)
    folder = mounted_folder(spark, path)
    if folder:
        return write_groups(rows, folder)
    write_archive(rows, path, n)
    return stored_ranges(spark, path).join(file_ranges(grouped).select(*COORDINATES), COORDINATES, "left_semi")


def compact(spark: SparkSession, path: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrites, in place, the topic partitions of an archive that have more files than they need, or copies.

    Files then hold ``rows_per_file`` records with neighbouring offsets each.
    Other partitions are not touched, so a second run changes nothing.  Spark
    swaps a partition's files when all new ones are written.
    """
    rows = spark.read.schema(ARCHIVE_RECORD).parquet(path)
    state = rows.select(*COORDINATES, F.col("_metadata.file_path").alias("file")).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("offsets"), F.count_distinct("file").alias("files"))
    untidy = state.where((F.col("rows") > F.col("offsets")) | (F.col("files") > F.ceil(F.col("offsets") / rows_per_file)))
    # one row per topic partition: a bounded broadcast
    kept = rows.join(F.broadcast(untidy), ["topic", "partition"], "left_semi")
    write_compacted(kept, path, rows_per_file, replace=True)


def write_compacted(rows: DataFrame, path: str, rows_per_file: int, replace: bool = False) -> None:
    """Each record once, in files of ``rows_per_file`` records."""
    once = rows.select(*COORDINATES, "key", "value").distinct()
    write_archive(in_offset_order(rolling_groups(once, rows_per_file), 1), path, rows_per_file, replace)


# DuckDB SQL stating the expected result of the rolling archive report with N = 3, over views
# named commit_records and archive_records.
ARCHIVE_ROLLING_FILES_SQL = """
WITH fresh AS (
  SELECT DISTINCT c.topic, c."partition", c."offset"
  FROM commit_records c
  WHERE c.topic = 'forge.commits.raw'
    AND NOT EXISTS (SELECT 1 FROM archive_records a
                    WHERE a.topic = c.topic AND a."partition" = c."partition" AND a."offset" = c."offset")
), numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 3 AS file_no FROM fresh
)
SELECT topic, "partition", file_no, min("offset") AS first_offset, max("offset") AS last_offset, count(*)::INT AS n
FROM numbered
GROUP BY ALL
"""

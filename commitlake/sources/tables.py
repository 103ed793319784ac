"""Reading the landed input tables.

Each table is a Parquet dataset (one file or a folder of files) named after
the table inside a data directory.  Readers return lazy DataFrames, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

COMMIT_RECORDS = "commit_records"
ARCHIVE_RECORDS = "archive_records"
API_RESPONSES = "api_responses"
HARVEST_ORGS = "harvest_orgs"
MIRROR_RECORDS = "mirror_records"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate) or not os.path.exists(f"{base}/{name}"):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Tables at most this large may be spread before parsing; the spread then moves
# at most this many bytes, whatever the cluster size.
SPREAD_MAX_BYTES = 256 * 1024 * 1024


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def spread_small_scan(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Spread a small table's scan over the cores before the JSON parse.

    Raw documents feed a CPU-heavy parse.  A small table stored as one
    Parquet row group scans as a single task and would parse on one core.
    When the scan yields far fewer tasks than there are cores and the table
    holds at most ``SPREAD_MAX_BYTES``, its rows are spread round-robin
    first; larger tables are left untouched, so the spread never moves more
    than that bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores and table_bytes(spark, path) <= SPREAD_MAX_BYTES:
        return df.repartition(cores)
    return df


def commit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records: key, value (bytes), topic, partition, offset, timestamp, timestampType."""
    path = table_path(data_dir, COMMIT_RECORDS)
    return spread_small_scan(spark, spark.read.parquet(path), path)


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive rows: topic, partition, offset, key and value as text."""
    path = table_path(data_dir, ARCHIVE_RECORDS)
    return spread_small_scan(spark, spark.read.parquet(path), path)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed REST API responses, one row per landing."""
    return read_table(spark, data_dir, API_RESPONSES)


def harvest_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest targets: org, base_url, enabled, added_at."""
    return read_table(spark, data_dir, HARVEST_ORGS)


def stream_glob(path: str) -> str:
    """A path a file stream source can list.

    File stream sources list directories; a table stored as one file is
    addressed by a glob that matches exactly that file.
    """
    if "://" not in path and os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def append_new(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append to the Parquet table at ``path`` those rows whose key it lacks; return the whole table."""
    spark = rows.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    held = spark.read.schema(rows.schema).parquet(path).select(*key)
    rows.join(held, key, "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

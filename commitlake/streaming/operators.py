"""Streaming transformations: the batch operators applied to a topic stream.

Each function maps a streaming DataFrame of topic records to a streaming
DataFrame; sinks and checkpoints are chosen by the jobs in ``jobs.py``.
Coordinates are de-duplicated with a stateful ``dropDuplicates`` whose state
holds only the (topic, partition, offset) keys, so a redelivered record is
dropped even when it arrives after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import decode_text, email_key, parse_commit, utc_date, utc_hour_start
from commitlake.operators.archive import archive_rows
from commitlake.operators.clean import clean_records, clean_values
from commitlake.operators.harvest import targets
from commitlake.schemas import COORDINATES
from commitlake.sources.topics import with_source_header


def distinct_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(COORDINATES)


def clean_stream(records: DataFrame, keep=()) -> DataFrame:
    """Cleaned commits, one per distinct record coordinate, with ``keep`` columns."""
    return clean_records(records, keep=COORDINATES + list(keep)).dropDuplicates(COORDINATES)


def clean_topic_records(records: DataFrame) -> DataFrame:
    """Records for the clean topic: JSON value bytes and a header naming the source."""
    clean = clean_stream(records)
    values = clean_values(clean, keep=COORDINATES)
    return with_source_header(values).select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), "headers")


def archive_stream(records: DataFrame, topic: str) -> DataFrame:
    """Raw-topic records in archive form, each coordinate once."""
    return archive_rows(records.where(F.col("topic") == topic)).dropDuplicates(COORDINATES)


def routed_records(records: DataFrame, harvest_orgs: DataFrame, prefix: str, unrouted: str) -> DataFrame:
    """Each record once per target organisation whose URLs begin like the record's, as ``target_topic``.

    An organisation's URLs begin with {base_url}repos/{org}/.  Of a record's
    URL, only the beginnings that end with a slash can equal that, so these
    are looked up in the targets by an equi-join of narrow rows.  Records of no
    organisation get the topic ``unrouted``.
    """
    beginnings = targets(harvest_orgs).select("org", F.concat("base_url", F.lit("repos/"), "org", F.lit("/")).alias("beginning"))
    longest = beginnings.agg(F.coalesce(F.max(F.length("beginning")), F.lit(0))).first()[0]
    parts = F.split(F.substring(parse_commit(decode_text("value"), "url string")["url"], 1, longest), "/")
    some = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    routes = (records.select(*COORDINATES, F.explode(some).alias("beginning")).join(beginnings, "beginning")
              .select(*COORDINATES, "org").distinct())
    return records.join(routes, COORDINATES, "left").select(
        F.coalesce(F.concat(F.lit(prefix), "org"), F.lit(unrouted)).alias("target_topic"), *COORDINATES, "key", "value")


def repo_hourly_counts(records: DataFrame) -> DataFrame:
    """Running per-(repo, hour of record time) counts; no record is late."""
    clean = clean_stream(records, keep=["timestamp"]).where(F.col("repo").isNotNull())
    return clean.groupBy("repo", utc_hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("stats.additions"), F.lit(0)).cast("long").alias("additions"),
        F.coalesce(F.sum("stats.deletions"), F.lit(0)).cast("long").alias("deletions"),
    )


def repo_daily_counts(records: DataFrame) -> DataFrame:
    """Running number of records per repository and UTC day of record time; no record is late."""
    clean = clean_stream(records, keep=["timestamp"]).where(F.col("repo").isNotNull())
    return clean.groupBy("repo", utc_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("records"))


def repo_counts_watermarked(records: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly per-repository counts, each window emitted once after it closes.

    Records later than ``lateness`` behind the newest record time seen are
    dropped, which bounds the state to the open windows.  Coordinates are
    remembered for as long, so a copy must follow its record within it.
    """
    clean = clean_records(records.withWatermark("timestamp", lateness), keep=COORDINATES + ["timestamp"])
    clean = clean.dropDuplicatesWithinWatermark(COORDINATES).where(F.col("repo").isNotNull())
    agg = clean.groupBy("repo", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("stats.additions"), F.lit(0)).cast("long").alias("additions"),
        F.coalesce(F.sum("stats.deletions"), F.lit(0)).cast("long").alias("deletions"),
    )
    return agg.select("repo", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "additions", "deletions")


def first_per_id(records: DataFrame) -> DataFrame:
    """Clean commits, each id once, on its first arrival."""
    clean = clean_stream(records).where(F.col("id").isNotNull())
    return clean.dropDuplicates(["id"]).select("id", "repo", "commit_author", "stats", "files")


def new_repo_alerts(records: DataFrame) -> DataFrame:
    """One alert per repository name, on its first arrival."""
    clean = clean_stream(records, keep=["timestamp"]).where(F.col("repo").isNotNull())
    first = clean.dropDuplicates(["repo"])
    return first.select("repo", F.col("timestamp").alias("first_record_time"), *COORDINATES)


def author_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per author: commits at most ``gap_seconds`` apart.

    A session window closes when no commit follows within its gap; commits
    exactly ``gap_seconds`` apart share a session.
    """
    commits = first_per_id(records).where(
        F.col("commit_author.email").isNotNull() & F.col("commit_author.date").isNotNull())
    c = commits.select(email_key("commit_author.email").alias("author"), "id", "repo",
                       F.col("commit_author.date").alias("date"))
    gap = f"{gap_seconds} seconds"
    s = c.groupBy("author", F.session_window("date", gap).alias("s")).agg(
        F.min("date").alias("session_start"), F.max("date").alias("session_end"),
        F.count(F.lit(1)).alias("commits"), F.collect_set("repo").alias("_repos"))
    return s.select("author", "session_start", "session_end", "commits",
                    F.size("_repos").cast("long").alias("repos"))

"""The files of every repository, and the commits behind them, rebuilt from the history of changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import utc_date
from commitlake.operators.activity import TERM_SPLIT

FIX_TERMS = ("fix", "fixes", "fixed")


def file_changes(commits: DataFrame) -> DataFrame:
    """One row per changed file of each dated commit of a repository: repo, id, date, subject, pos, f.

    ``commits`` must carry ``renames`` and ``message``.
    """
    return commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull()).select(
        "repo", "id", F.col("commit_author.date").alias("date"), F.substring_index("message", "\n", 1).alias("subject"),
        F.posexplode("renames").alias("pos", "f")).where(F.col("f").isNotNull())


def old_name() -> Column:
    """The name that a renamed file had before."""
    return F.when(F.col("f.status") == "renamed", F.col("f.previous_filename"))


def repo_file_tree(commits: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The files that each repository holds, now or at the instant ``as_of``.

    A path's latest change decides whether it exists: the one with the greatest
    date, then the greatest commit id.  A rename removes the old name, unless
    the same commit also writes a file there.  Each change is two narrow
    candidates at most, reduced before the shuffle, so the length of a path's
    history does not matter.  Columns: repo, path, blob, last_id, last_changed.
    """
    changes = file_changes(commits)
    if as_of is not None:
        changes = changes.where(F.col("date") <= F.lit(as_of))
    written = F.struct(F.col("f.filename").alias("path"), F.lit(True).alias("is_name"),
                       (~F.coalesce(F.col("f.status") == "removed", F.lit(False))).alias("present"))
    left = F.struct(old_name().alias("path"), F.lit(False).alias("is_name"), F.lit(False).alias("present"))
    events = changes.select("repo", "id", "date", "pos", F.col("f.sha").alias("blob"), F.explode(F.array(written, left)).alias("e"))
    latest = events.where(F.col("e.path").isNotNull()).groupBy("repo", F.col("e.path").alias("path")).agg(
        F.max_by(F.struct("e.present", "blob", "id", "date"), F.struct("date", "id", "e.is_name", "pos")).alias("last"))
    return latest.where("last.present").select(
        "repo", "path", "last.blob", F.col("last.id").alias("last_id"), F.col("last.date").alias("last_changed"))


def is_fix(subject: Column) -> Column:
    """Whether a commit's subject says that it mends something."""
    return F.coalesce(F.arrays_overlap(F.split(F.lower(subject), TERM_SPLIT), F.array(*map(F.lit, FIX_TERMS))), F.lit(False))


def fix_inducing_commits(commits: DataFrame) -> DataFrame:
    """For every file that a bug fix repairs, the commit that changed it last before.

    The last change is looked for on the day of the fix first, then among the
    last changes of earlier days.  So no task ever orders more than the
    changes of one file on one day, or one row for each of its days.
    Columns: fix_id, path, repo, cause_id, fixed_at, caused_at.
    """
    changes = file_changes(commits)
    touched = changes.select("repo", F.col("f.filename").alias("path"), "date", "id", F.lit(False).alias("asks"))
    repaired = changes.where(is_fix(F.col("subject"))).select(
        "repo", F.coalesce(old_name(), F.col("f.filename")).alias("path"), "date", "id", F.lit(True).alias("asks"))
    events = touched.union(repaired).where(F.col("path").isNotNull()).distinct().withColumn("day", utc_date("date"))
    change = F.when(~F.col("asks"), F.struct("date", "id"))
    earlier = Window.partitionBy("repo", "path", "day").orderBy(F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    asked = events.withColumn("same_day", F.max(change).over(earlier)).where("asks")
    days_before = Window.partitionBy("repo", "path").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("repo", "path", "day").agg(F.max(change).alias("last")).select(
        "repo", "path", "day", F.max("last").over(days_before).alias("day_before"))
    found = asked.join(days, ["repo", "path", "day"]).withColumn("cause", F.coalesce("same_day", "day_before"))
    return found.where(F.col("cause").isNotNull()).select(
        F.col("id").alias("fix_id"), "path", "repo", F.col("cause.id").alias("cause_id"), F.col("date").alias("fixed_at"),
        F.col("cause.date").alias("caused_at"))

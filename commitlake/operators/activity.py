"""Activity reports over the de-duplicated commit table.

Every report starts from one row per commit id (see ``history.dedup_commits``)
and aggregates with partial (map-side) aggregation, so a hot repository or a
prolific bot only adds rows to combine, never a single oversized task.
Where a report needs an order within a repository, it first aggregates to
days or weeks, which bounds the rows any one task has to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import (
    commit_size,
    email_key,
    iso_weekday,
    month_start,
    n_files,
    seconds_between,
    size_bucket,
    utc_date,
    utc_hour,
    week_start,
)
from commitlake.operators.quantiles import exact_percentiles
from commitlake.operators.topk import top_k_per_group


def _sum0(col):
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def _is_bot_name(name_col):
    return F.trim(name_col).endswith("[bot]")


def commits_per_repo_day(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull())
    return c.groupBy("repo", utc_date("commit_author.date").alias("day")).agg(
        F.count("id").alias("commits"),
        _sum0("stats.additions").alias("additions"),
        _sum0("stats.deletions").alias("deletions"),
        F.count_distinct(email_key("commit_author.email")).alias("authors"),
    )


def repo_activity_summary(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull())
    return c.groupBy("repo").agg(
        F.count("id").alias("commits"),
        F.count_distinct(email_key("commit_author.email")).alias("authors"),
        _sum0("stats.additions").alias("additions"),
        _sum0("stats.deletions").alias("deletions"),
        F.sum(n_files("files")).cast("long").alias("files_changed"),
        F.min("commit_author.date").alias("first_commit"),
        F.max("commit_author.date").alias("last_commit"),
        F.count_if(F.coalesce(_is_bot_name(F.col("commit_author.name")), F.lit(False))).alias("bot_commits"),
    )


def top_authors_per_repo(commits: DataFrame, k: int = 5) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.email").isNotNull())
    c = c.select(
        "repo", "id",
        email_key("commit_author.email").alias("author"),
        F.trim("commit_author.name").alias("name"),
        F.col("commit_author.date").alias("date"),
        F.col("stats.additions").alias("additions"),
    )
    # latest date first, nulls last, then least id: the name shown for the author
    name_order = F.struct(F.col("date").isNull(), -F.coalesce(F.unix_micros("date"), F.lit(0)), F.col("id"))
    per_author = c.groupBy("repo", "author").agg(
        F.count("id").alias("commits"),
        _sum0("additions").alias("additions"),
        F.min_by("name", name_order).alias("name"),
    )
    ranked = top_k_per_group(
        per_author, ["repo"],
        [F.col("commits").desc(), F.col("additions").desc(), F.col("author").asc()],
        k,
    )
    return ranked.select("repo", F.col("rank").cast("int"), "author", "name", "commits", "additions")


def author_activity(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("commit_author.email").isNotNull())
    c = c.select(
        "id", "repo",
        email_key("commit_author.email").alias("author"),
        F.trim("commit_author.name").alias("name"),
        F.col("commit_author.date").alias("date"),
    )
    return c.groupBy("author").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count("id").alias("commits"),
        F.count_distinct("repo").alias("repos"),
        F.count_distinct(utc_date("date")).alias("active_days"),
        F.min("date").alias("first_commit"),
        F.max("date").alias("last_commit"),
    )


def commit_size_histogram(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull())
    return c.groupBy("repo", size_bucket(commit_size("stats")).alias("bucket")).agg(
        F.count("id").alias("commits"),
        F.sum(n_files("files")).cast("long").alias("files"),
    )


def weekly_active_authors(commits: DataFrame) -> DataFrame:
    c = commits.where(
        F.col("repo").isNotNull() & F.col("commit_author.email").isNotNull() & F.col("commit_author.date").isNotNull()
    ).select("repo", "id", email_key("commit_author.email").alias("author"),
             week_start(utc_date("commit_author.date")).alias("week"))
    per_week = c.groupBy("repo", "week").agg(
        F.count("id").alias("commits"), F.count_distinct("author").alias("active_authors"))
    first_week = c.groupBy("repo", "author").agg(F.min("week").alias("week"))
    new = first_week.groupBy("repo", "week").agg(F.count(F.lit(1)).alias("new_authors"))
    return per_week.join(new, ["repo", "week"], "left").select(
        "repo", "week", "commits", "active_authors", F.coalesce("new_authors", F.lit(0)).cast("long").alias("new_authors"))


def new_authors_per_month(commits: DataFrame) -> DataFrame:
    c = commits.where(
        F.col("repo").isNotNull() & F.col("commit_author.email").isNotNull() & F.col("commit_author.date").isNotNull()
    ).select("repo", email_key("commit_author.email").alias("author"),
             month_start(utc_date("commit_author.date")).alias("month"))
    active = c.groupBy("repo", "month").agg(F.count_distinct("author").alias("active_authors"))
    joined = c.groupBy("repo", "author").agg(F.min("month").alias("month"))
    new = joined.groupBy("repo", "month").agg(F.count(F.lit(1)).alias("new_authors"))
    out = active.join(new, ["repo", "month"], "left").withColumn(
        "new_authors", F.coalesce("new_authors", F.lit(0)).cast("long"))
    return out.select("repo", "month", "active_authors", "new_authors",
                      (F.col("active_authors") - F.col("new_authors")).alias("returning_authors"))


def author_hour_of_week(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("commit_author.date").isNotNull())
    return c.groupBy(
        iso_weekday(utc_date("commit_author.date")).alias("weekday"),
        utc_hour("commit_author.date").alias("hour"),
    ).agg(
        F.count("id").alias("commits"),
        F.count_distinct(email_key("commit_author.email")).alias("authors"),
        F.count_if(F.coalesce(_is_bot_name(F.col("commit_author.name")), F.lit(False))).alias("bot_commits"),
    )


def large_commits(commits: DataFrame, k: int = 10) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull()).select(
        "repo", "id",
        commit_size("stats").alias("size"),
        n_files("files").alias("n_files"),
        email_key("commit_author.email").alias("author"),
        F.col("commit_author.date").alias("author_date"),
    )
    ranked = top_k_per_group(
        c, ["repo"], [F.col("size").desc(), F.col("n_files").desc(), F.col("id").asc()], k)
    return ranked.select("repo", F.col("rank").cast("int"), "id", "size", "n_files", "author", "author_date")


def repo_churn_rolling_30d(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull())
    daily = c.groupBy("repo", utc_date("commit_author.date").alias("day")).agg(
        F.sum(commit_size("stats")).cast("long").alias("daily_churn"),
        F.count("id").alias("daily_commits"),
    )
    # days are at most a few thousand per repository, so this window is small
    w = Window.partitionBy("repo").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    return daily.select(
        "repo", "day", "daily_churn",
        F.sum("daily_churn").over(w).cast("long").alias("churn_30d"),
        F.sum("daily_commits").over(w).cast("long").alias("commits_30d"),
    )


def author_streaks(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("commit_author.email").isNotNull() & F.col("commit_author.date").isNotNull())
    days = c.select(email_key("commit_author.email").alias("author"),
                    utc_date("commit_author.date").alias("day")).distinct()
    # consecutive days share day - row_number (gaps-and-islands)
    w = Window.partitionBy("author").orderBy("day")
    islands = days.withColumn("grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("author", "grp").agg(
        F.min("day").alias("start"), F.max("day").alias("end"), F.count(F.lit(1)).alias("len"))
    best = F.max_by(F.struct("start", "end"), F.struct(F.col("len"), -F.unix_date("start")))
    return streaks.groupBy("author").agg(
        F.max("len").cast("int").alias("longest_streak"),
        best.alias("b"),
        F.sum("len").cast("long").alias("active_days"),
        F.count(F.lit(1)).alias("streaks"),
    ).select("author", "longest_streak", F.col("b.start").alias("streak_start"),
             F.col("b.end").alias("streak_end"), "active_days", "streaks")


def commit_gap_per_repo(commits: DataFrame) -> DataFrame:
    """Gaps between consecutive commits of a repository, ordered by date then id.

    The repository's commits are split by UTC day: gaps inside a day come
    from a window per (repo, day), and the gap across a day boundary is the
    first commit of a day minus the last commit of the previous active day.
    No task ever orders a whole repository, only its days.
    """
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull()).select(
        "repo", "id", F.col("commit_author.date").alias("date"),
        utc_date("commit_author.date").alias("bucket"))
    w = Window.partitionBy("repo", "bucket").orderBy("date", "id")
    inner = c.select("repo", seconds_between(F.col("date"), F.lag("date").over(w)).alias("gap")).where(
        F.col("gap").isNotNull())
    ends = c.groupBy("repo", "bucket").agg(
        F.min_by("date", F.struct("date", "id")).alias("first"),
        F.max_by("date", F.struct("date", "id")).alias("last"))
    wb = Window.partitionBy("repo").orderBy("bucket")
    across = ends.select("repo", seconds_between(F.col("first"), F.lag("last").over(wb)).alias("gap")).where(
        F.col("gap").isNotNull())
    gaps = inner.unionByName(across)
    stats = gaps.groupBy("repo").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap_s"), F.max("gap").alias("max_gap_s"))
    median = exact_percentiles(gaps, ["repo"], "gap", {"median_gap_s": 0.5}).drop("n")
    return stats.join(median, "repo").select("repo", "gaps", "median_gap_s", "mean_gap_s", "max_gap_s")


# Extra field read from each commit's winning raw document: the author account type.
AUTHOR_TYPE = {"author_type": ("author struct<type: string>", lambda d: d["author"]["type"])}
# Extra field: the commit message.
MESSAGE = {"message": ("commit struct<message: string>", lambda d: d["commit"]["message"])}


def bot_commit_share(commits: DataFrame) -> DataFrame:
    """Per (repo, month): commits and the share whose author account type is ``Bot``.

    ``commits`` must carry ``author_type`` (see ``AUTHOR_TYPE``).
    """
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull())
    out = c.groupBy("repo", month_start(utc_date("commit_author.date")).alias("month")).agg(
        F.count("id").alias("commits"),
        F.count_if(F.coalesce(F.col("author_type") == "Bot", F.lit(False))).alias("bot_commits"))
    return out.withColumn("bot_share", F.col("bot_commits") / F.col("commits"))


# A term is a run of Unicode letters and decimal digits.
TERM_SPLIT = r"[^\p{L}\p{Nd}]+"


def commit_message_terms(commits: DataFrame, k: int = 10, min_length: int = 3) -> DataFrame:
    """The k most frequent subject terms per repository.

    ``commits`` must carry ``message`` (see ``MESSAGE``).  Terms are counted
    per (repo, term) with partial aggregation; only that aggregate is ranked.
    """
    c = commits.where(F.col("repo").isNotNull() & F.col("message").isNotNull()).select(
        "repo", "id", F.lower(F.substring_index("message", "\n", 1)).alias("subject"))
    terms = c.select("repo", "id", F.explode(F.split("subject", TERM_SPLIT)).alias("term")).where(
        F.char_length("term") >= min_length)
    per_term = terms.groupBy("repo", "term").agg(
        F.count_distinct("id").alias("commits"), F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(per_term, ["repo"], [F.col("commits").desc(), F.col("term").asc()], k)
    return ranked.select("repo", F.col("rank").cast("int"), "term", "commits", "occurrences")


def activity_spikes(daily: DataFrame, days: int = 28, least: int = 3, factor: float = 3) -> DataFrame:
    """Days on which a repository has far more records than usual: repo, day, records, baseline.

    ``daily`` has one row per repository and day with ``records``.  A day counts
    if it has ``least`` records and more than ``factor`` times the mean of the
    ``days`` before it, in which silent days are zero.
    """
    before = Window.partitionBy("repo").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    usual = daily.withColumn("baseline", F.coalesce(F.sum("records").over(before), F.lit(0)) / F.lit(float(days)))
    return usual.where((F.col("records") >= least) & (F.col("records") > factor * F.col("baseline"))).select(
        "repo", "day", "records", "baseline")

"""Batch jobs over the raw commit feed: cleaning, history and analysis.

Every job takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import activity, approx, files, graph, history, lag, ml, reapplied, trees, validate
from commitlake.operators.clean import clean_commits as _clean_commits
from commitlake.operators.clean import clean_records
from commitlake.operators.lineage import stored
from commitlake.plans.commit_table import commit_table
from commitlake.schemas import COORDINATES
from commitlake.session import checkpoint_root, run_folder
from commitlake.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    return tables.commit_records(spark, data_dir), tables.archive_records(spark, data_dir)


def clean_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean commits, one per distinct raw-topic record coordinate."""
    return _clean_commits(tables.commit_records(spark, data_dir))


def replay_archive_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows for every coordinate of the archive and the topics together."""
    return history.replay_clean(*_inputs(spark, data_dir))


def dedup_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per commit id across topics and archive, with sightings."""
    return _commits(spark, data_dir).select(
        "id", "repo", "commit_author", "stats", "files", "copies", "first_seen", "last_seen")


def _commits(spark, data_dir):
    """The shared de-duplicated commit table (built once per input state)."""
    return commit_table(spark, data_dir)


def _flat(spark, data_dir):
    return files.commit_files_flat(_commits(spark, data_dir))


def commit_files_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed file of each de-duplicated commit."""
    return _flat(spark, data_dir).select(*files.FLAT_COLUMNS)


def commits_per_repo_day(spark, data_dir):
    """Daily commits, line changes and distinct authors per repository."""
    return activity.commits_per_repo_day(_commits(spark, data_dir))


def repo_activity_summary(spark, data_dir):
    """One row per repository: commits, authors, change volume, files touched, active period, bot commits."""
    return activity.repo_activity_summary(_commits(spark, data_dir))


def top_authors_per_repo(spark, data_dir, k: int = 5):
    """The k most active authors of each repository by commits, then additions."""
    return activity.top_authors_per_repo(_commits(spark, data_dir), k)


def author_activity(spark, data_dir):
    """Per author: names used, commits, repositories, active days and active period."""
    return activity.author_activity(_commits(spark, data_dir))


def commit_size_histogram(spark, data_dir):
    """Commits and files per repository in fixed buckets of changed lines."""
    return activity.commit_size_histogram(_commits(spark, data_dir))


def weekly_active_authors(spark, data_dir):
    """Active and first-time authors per repository per ISO week."""
    return activity.weekly_active_authors(_commits(spark, data_dir))


def new_authors_per_month(spark, data_dir):
    """New against returning authors per repository per month."""
    return activity.new_authors_per_month(_commits(spark, data_dir))


def author_hour_of_week(spark, data_dir):
    """Commits, authors and bot commits per UTC weekday and hour."""
    return activity.author_hour_of_week(_commits(spark, data_dir))


def large_commits(spark, data_dir, k: int = 10):
    """The k largest commits of each repository by changed lines."""
    return activity.large_commits(_commits(spark, data_dir), k)


def repo_churn_rolling_30d(spark, data_dir):
    """Daily churn with 30-day rolling churn and commit counts per repository."""
    return activity.repo_churn_rolling_30d(_commits(spark, data_dir))


def author_streaks(spark, data_dir):
    """Each author's longest run of consecutive active days."""
    return activity.author_streaks(_commits(spark, data_dir))


def commit_gap_per_repo(spark, data_dir):
    """Median, mean and longest time between consecutive commits per repository."""
    return activity.commit_gap_per_repo(_commits(spark, data_dir))


def file_hotspots(spark, data_dir, k: int = 20):
    """The k most frequently changed files of each repository, with churn and authors."""
    return files.file_hotspots(_flat(spark, data_dir), k)


def extension_churn(spark, data_dir):
    """Change volume per file extension and month."""
    return files.extension_churn(_flat(spark, data_dir))


def file_status_mix(spark, data_dir):
    """File changes per repository and status, with shares."""
    return files.file_status_mix(_flat(spark, data_dir))


def co_changed_file_pairs(spark, data_dir, min_together: int = 3):
    """File pairs of a repository changed together in at least min_together commits."""
    return files.co_changed_file_pairs(_flat(spark, data_dir), min_together)


def validate_raw_records(spark, data_dir):
    """Problem codes of every distinct raw record."""
    return validate.validate_raw_records(tables.commit_records(spark, data_dir))


def data_quality_daily(spark, data_dir):
    """Raw-record problems per topic, day and code, with shares."""
    return validate.data_quality_daily(tables.commit_records(spark, data_dir))


def quarantine_bad_records(spark, data_dir, clean_out: str | None = None, quarantine_out: str | None = None):
    """Write accepted records, cleaned, and rejected raw records with a reason; return the rejected ones.

    Both outputs are Parquet and take only records whose coordinates they
    lack, so a repeated or restarted run adds nothing twice.
    """
    root = run_folder(spark, "quarantine_bad_records")
    # both outputs come from one checked pass
    checked = validate.check_records(tables.commit_records(spark, data_dir), keep=()).persist()
    accepted, rejected = validate.split_records(checked)
    tables.append_new(accepted, clean_out or f"{root}/clean", COORDINATES)
    written = tables.append_new(rejected, quarantine_out or f"{root}/quarantine", COORDINATES)
    checked.unpersist()
    return written


def late_commits(spark, data_dir, days: int = 7):
    """Records authored long before (or after) they reached the topic, per repository and month."""
    return lag.late_commits(_clean_commits_with_time(spark, data_dir), days)


def ingestion_lag_by_day(spark, data_dir):
    """Exact nearest-rank percentiles of authoring-to-publishing delay per topic and day."""
    return lag.ingestion_lag_by_day(_clean_commits_with_time(spark, data_dir))


def _clean_commits_with_time(spark, data_dir):
    checkpoint_root(spark)
    records = tables.commit_records(spark, data_dir)
    return clean_records(records, keep=COORDINATES + ["timestamp"]).distinct()


def approx_distinct_authors_per_repo(spark, data_dir):
    """Estimated distinct authors per repository and month (HyperLogLog)."""
    return approx.approx_distinct_authors_per_repo(_commits(spark, data_dir))


def approx_change_quantiles_per_repo(spark, data_dir):
    """Approximate median and 95th percentile of commit size per repository."""
    return approx.approx_change_quantiles_per_repo(_commits(spark, data_dir))


def approx_top_files(spark, data_dir, k: int = 100):
    """The k most changed repository/file paths across all repositories."""
    return approx.approx_top_files(_flat(spark, data_dir), k)


def approx_daily_distinct_files(spark, data_dir):
    """Estimated distinct file paths changed per day (HyperLogLog)."""
    return approx.approx_daily_distinct_files(_flat(spark, data_dir))


def bot_commit_share(spark, data_dir):
    """Per (repo, month): share of commits whose author account is a bot."""
    return activity.bot_commit_share(_commits(spark, data_dir))


def commit_message_terms(spark, data_dir, k: int = 10):
    """Most frequent subject terms per repository."""
    return activity.commit_message_terms(_commits(spark, data_dir), k)


def author_identity_merge(spark, data_dir):
    """Author emails merged into persons through shared names."""
    checkpoint_root(spark)
    return graph.author_identity_merge(_commits(spark, data_dir))


def file_rename_chains(spark, data_dir):
    """Current name of every renamed-away path, per repository."""
    checkpoint_root(spark)
    return graph.file_rename_chains(_commits(spark, data_dir))


def _profiles(spark, data_dir):
    return ml.author_profiles(_commits(spark, data_dir))


def author_clusters(spark, data_dir, k: int = 4):
    """Authors grouped by activity profile (KMeans)."""
    return ml.author_clusters(_profiles(spark, data_dir), k)


def bot_author_classifier(spark, data_dir):
    """Scores every author as a bot by the way they commit."""
    return ml.bot_author_classifier(ml.author_behaviour(_commits(spark, data_dir)))


def author_bot_classifier_eval(spark, data_dir):
    """Held-out bot scores of all authors of a known type, over topics, archive and mirrors."""
    records = tables.commit_records(spark, data_dir).unionByName(tables.read_table(spark, data_dir, tables.MIRROR_RECORDS))
    commits = history.dedup_commits(records, tables.archive_records(spark, data_dir), extras=activity.AUTHOR_TYPE)
    return ml.cross_validated_bot_scores(ml.author_behaviour(stored(commits, "bot-eval")))


def repo_activity_forecast(spark, data_dir, horizon: int = 4):
    """Weekly commit forecast per repository for the next weeks."""
    commits = _commits(spark, data_dir)
    # a commit may be dated after the day on which its record arrived
    return ml.repo_activity_forecast(commits.where(F.col("commit_author.date") <= F.lit(_newest_record(spark, data_dir))), horizon)


def _newest_record(spark, data_dir) -> dt.datetime | None:
    """Time of the newest topic record, in UTC."""
    micros = tables.read_table(spark, data_dir, tables.COMMIT_RECORDS).agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def repo_weekly_forecast_accuracy(spark, data_dir):
    """The weekly forecast of every repository for the last four full weeks, against their commits."""
    now = _newest_record(spark, data_dir) or dt.datetime.now(dt.timezone.utc)
    return ml.forecast_accuracy(_commits(spark, data_dir), now)


def mean_forecast_errors(spark, data_dir):
    """Mean error of the weekly forecast, and of repeating the last known week, per held-out week."""
    return ml.mean_forecast_errors(repo_weekly_forecast_accuracy(spark, data_dir))


def reapplied_commits(spark, data_dir):
    """Commits whose change was applied more than once, over topics, archive and mirrors."""
    records = tables.commit_records(spark, data_dir).unionByName(tables.read_table(spark, data_dir, tables.MIRROR_RECORDS))
    return reapplied.reapplied_commits(records, tables.archive_records(spark, data_dir))


def repo_truck_factor(spark, data_dir):
    """How few authors own more than half of each repository's files."""
    return files.truck_factor(_flat(spark, data_dir), _commits(spark, data_dir))


def repo_file_tree(spark, data_dir, as_of: dt.datetime | None = None):
    """The files of every repository, now or at a past instant."""
    return trees.repo_file_tree(_commits(spark, data_dir), as_of)


def fix_inducing_commits(spark, data_dir):
    """The commits that last changed the files of each bug fix."""
    return trees.fix_inducing_commits(_commits(spark, data_dir))

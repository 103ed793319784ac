"""Results do not depend on the session time zone."""

from commitlake.operators.clean import clean_commits, clean_values
from commitlake.plans import commits


def _run(spark, sf01):
    days = sorted(tuple(r) for r in commits.commits_per_repo_day(spark, sf01).collect())
    values = sorted(r[0] for r in clean_values(clean_commits(
        spark.read.parquet(f"{sf01}/commit_records.parquet"))).collect())
    hours = sorted(tuple(r) for r in commits.author_hour_of_week(spark, sf01).collect())
    return days, values, hours


def test_session_zone_does_not_change_results(spark, sf01):
    utc = _run(spark, sf01)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _run(spark, sf01)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc

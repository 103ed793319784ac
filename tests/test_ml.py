"""Learning jobs: held-out accuracy, cluster assignment, and an exact trend forecast."""

import datetime as dt

import pytest

from commitlake.operators import ml
from commitlake.plans import commits


COMMITS = """id string, repo string, author_type string, commit_author struct<name: string, email: string, date: timestamp>,
    stats struct<additions: int, deletions: int>, files array<struct<filename: string>>"""


def made_up_authors(rename=str):
    """Commits of 8 bots, which touch one file each night in many repositories, and of 12 people."""
    start = dt.datetime(2022, 1, 3, tzinfo=dt.timezone.utc)
    for a in range(20):
        bot, name = a < 8, rename(f"author{a}")
        for c in range(12 + a % 5):
            when = start + dt.timedelta(days=c, hours=3 if bot else 9 + (a * c) % 9)
            files = [(f"f{k}.py",) for k in range(1 if bot else 2 + (a + c) % 6)]
            yield (f"{a * 7919 % 20:02}-{c}", f"r{c if bot else a % 3}", "Bot" if bot else "User", (name, f"{name}@x", when),
                   (2 if bot else 40 + a * c, 0), files)


def test_bots_are_told_by_behaviour(spark):
    runs = ml.cross_validated_bot_scores(ml.author_behaviour(spark.createDataFrame(list(made_up_authors()), COMMITS))).collect()
    assert len(runs) == 20 and {r.run for r in runs} == {1, 2, 3, 4, 5}
    assert all(r.run_auc is not None and r.run_auc >= 0.9 for r in runs)
    for run in range(1, 6):
        bots, people = ([r.score for r in runs if r.run == run and r.is_bot == kind] for kind in (True, False))
        wins = [(b > p) + (b == p) / 2 for b in bots for p in people]
        assert runs and sum(wins) / len(wins) == pytest.approx(next(r.run_auc for r in runs if r.run == run))


def test_names_and_addresses_change_no_bot_score(spark):
    def scores(rename):
        behaviour = ml.author_behaviour(spark.createDataFrame(list(made_up_authors(rename)), COMMITS))
        return {r.author: (r.run, r.score) for r in ml.cross_validated_bot_scores(behaviour).collect()}

    plain, renamed = scores(str), scores(lambda name: f"ci-bot-{name[::-1]}")
    for author, (run, score) in plain.items():
        again = renamed[f"ci-bot-{author.split('@')[0][::-1]}@x"]
        assert again[0] == run and again[1] == pytest.approx(score, abs=1e-6)


def test_every_author_of_a_known_type_is_scored(spark, odd):
    rows = commits.author_bot_classifier_eval(spark, odd).collect()
    assert rows and all(r.score is not None for r in rows) and len({r.author for r in rows}) == len(rows)
    everyone = {r.author for r in commits.bot_author_classifier(spark, odd).collect()}
    assert {r.author for r in commits.author_clusters(spark, odd).collect()} <= everyone


def test_clusters_cover_authors(spark, sf01):
    out = commits.author_clusters(spark, sf01, k=4).collect()
    assert len({r.author for r in out}) == len(out) > 0
    assert all(0 <= r.cluster < 4 and r.distance >= 0 for r in out)


def test_forecast_extends_a_linear_history(spark):
    monday = dt.datetime(2022, 1, 3, 12, tzinfo=dt.timezone.utc)
    # made-up history: week w has 2 + w commits for ten weeks
    rows = []
    for w in range(10):
        for j in range(2 + w):
            rows.append((f"c{w}-{j}", "r", ("n", "e@x", monday + dt.timedelta(weeks=w, minutes=j))))
    df = spark.createDataFrame(rows, "id string, repo string, commit_author struct<name: string, email: string, date: timestamp>")
    out = {r.weeks_ahead: r.forecast_commits for r in ml.repo_activity_forecast(df, horizon=4).collect()}
    assert out == pytest.approx({h: 11.0 + h for h in range(1, 5)})


def test_forecast_weeks_are_common_and_silence_counts(spark):
    monday = dt.datetime(2022, 1, 3, 12, tzinfo=dt.timezone.utc)
    # made-up history: one repository commits once and falls silent, another goes on for 40 weeks
    rows = [("q", "quiet", ("n", "e@x", monday))]
    rows += [(f"b{w}", "busy", ("n", "e@x", monday + dt.timedelta(weeks=w))) for w in range(40)]
    df = spark.createDataFrame(rows, "id string, repo string, commit_author struct<name: string, email: string, date: timestamp>")
    out = ml.repo_activity_forecast(df).collect()
    weeks = {monday.date() + dt.timedelta(weeks=39 + h) for h in range(1, 5)}
    assert {r.repo: {x.week for x in out if x.repo == r.repo} for r in out} == {"quiet": weeks, "busy": weeks}
    assert {r.weeks_fitted for r in out} == {40}
    assert all(r.forecast_commits == pytest.approx(1.0 if r.repo == "busy" else 0.0, abs=1e-6) for r in out)

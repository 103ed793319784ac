"""Learning jobs over author and repository activity.

Features are aggregated per author with built-in functions; models are
Spark ML estimators, so training is distributed.  The repository forecast
fits a least-squares trend per repository in closed form from grouped sums,
with no per-repository model object.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import commit_size, email_key, n_files, utc_date, utc_hour, week_start
from commitlake.operators.lineage import cut_lineage

# Per-author activity features (names of the columns of ``author_profiles``).
PROFILE_FEATURES = [
    "log_commits", "log_mean_size", "mean_files", "night_share", "weekend_share",
    "hour_spread", "active_days_share", "repos", "ext_variety", "docs_share",
]


def author_profiles(commits: DataFrame) -> DataFrame:
    """One row per author (email key) with activity features.

    Input: de-duplicated commits; ``author_type`` is used when present.
    """
    c = commits.where(F.col("commit_author.email").isNotNull() & F.col("commit_author.date").isNotNull())
    c = c.select(
        email_key("commit_author.email").alias("author"), "id", "repo", "files",
        commit_size("stats").alias("size"), n_files("files").alias("nf"),
        utc_hour("commit_author.date").alias("hour"),
        utc_date("commit_author.date").alias("day"),
        (F.col("author_type") == "Bot").alias("is_bot") if "author_type" in commits.columns else F.lit(None).alias("is_bot"),
    )
    ext = F.transform(F.filter("files", lambda f: f.isNotNull()),
                      lambda f: F.lower(F.regexp_extract(f["filename"], r"\.([^./]+)$", 1)))
    c = c.withColumn("exts", ext)
    weekday = F.dayofweek("day")
    agg = c.groupBy("author").agg(
        F.count("id").alias("commits"),
        F.avg("size").alias("mean_size"),
        F.avg("nf").alias("mean_files"),
        F.avg(((F.col("hour") < 6) | (F.col("hour") >= 22)).cast("double")).alias("night_share"),
        F.avg(weekday.isin(1, 7).cast("double")).alias("weekend_share"),
        F.stddev_pop("hour").alias("hour_spread"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("repo").alias("repos"),
        F.avg(F.exists("exts", lambda e: e.isin("md", "rst", "txt")).cast("double")).alias("docs_share"),
        F.max(F.col("is_bot").cast("int")).alias("bot_label"),
    )
    # distinct extensions per author from exploded rows (combined map-side), never a list per author
    variety = c.select("author", F.explode("exts").alias("ext")).groupBy("author").agg(
        F.count_distinct("ext").alias("ext_variety"))
    agg = agg.join(variety, "author", "left")
    return agg.select(
        "author", "commits", "bot_label",
        F.log1p("commits").alias("log_commits"),
        F.log1p(F.coalesce("mean_size", F.lit(0.0))).alias("log_mean_size"),
        F.coalesce("mean_files", F.lit(0.0)).alias("mean_files"),
        "night_share", "weekend_share",
        F.coalesce("hour_spread", F.lit(0.0)).alias("hour_spread"),
        (F.col("active_days") / F.col("commits")).alias("active_days_share"),
        F.col("repos").cast("double").alias("repos"),
        F.coalesce(F.col("ext_variety"), F.lit(0)).cast("double").alias("ext_variety"),
        F.coalesce("docs_share", F.lit(0.0)).alias("docs_share"),
    )


def author_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """KMeans clusters of standardised author profiles, with distance to the centre."""
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    out = model.transform(profiles)
    centers = model.stages[-1].clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(vector_to_array("features").alias("v"), F.element_at(centre_col, F.col("cluster") + 1).alias("c")),
        F.lit(0.0), lambda acc, p: acc + (p["v"] - p["c"]) * (p["v"] - p["c"])))
    return out.select("author", F.col("cluster").cast("int"), "commits", *PROFILE_FEATURES,
                      dist.alias("distance"))


def author_behaviour(commits: DataFrame) -> DataFrame:
    """One row per author: activity features, ``first_id`` (their least commit id) and ``is_bot`` where it is known.

    ``commits`` must carry ``author_type``.  An author is a bot if any commit's
    account is one, and a human if some are users' and none a bot's.  Authors
    without a dated commit have features of zero.
    """
    bot, user = (F.count_if(F.col("author_type") == kind) > 0 for kind in ("Bot", "User"))
    authors = commits.where(F.col("commit_author.email").isNotNull()).groupBy(email_key("commit_author.email").alias("author")).agg(
        F.min("id").alias("first_id"), F.when(bot, True).when(user, False).alias("is_bot"))
    return authors.join(author_profiles(commits).drop("bot_label"), "author", "left").fillna(0, ["commits", *PROFILE_FEATURES])


def with_bot_score(authors: DataFrame, learn: DataFrame) -> DataFrame:
    """``authors`` with ``bot_score``, by a logistic regression on the behaviour of those to ``learn`` from.

    Both classes weigh the same.  If one is missing, all scores are 0.5.
    """
    bots, humans = learn.agg(F.count_if("is_bot"), F.count_if(~F.col("is_bot"))).first()
    if not bots or not humans:
        return authors.withColumn("bot_score", F.lit(0.5))
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01)
    examples = learn.where(F.col("is_bot").isNotNull()).withColumn("label", F.col("is_bot").cast("double")).withColumn(
        "weight", F.when(F.col("is_bot"), 0.5 / bots).otherwise(0.5 / humans) * (bots + humans))
    scored = Pipeline(stages=[assembler, scaler, lr]).fit(examples).transform(authors)
    return scored.select(*authors.columns, vector_to_array("probability")[1].alias("bot_score"))


def bot_author_classifier(behaviour: DataFrame) -> DataFrame:
    """Every author's score as a bot, from commit behaviour alone: author, commits, is_bot, bot_score, predicted_bot."""
    known = cut_lineage(behaviour)
    return with_bot_score(known, known).select("author", "commits", "is_bot", "bot_score", (F.col("bot_score") > 0.5).alias("predicted_bot"))


def cross_validated_bot_scores(behaviour: DataFrame, runs: int = 5) -> DataFrame:
    """Each author of a known type scored by the training run that held them out: author, is_bot, run, score, run_auc.

    Runs are dealt by a hash of the author's least commit id, so names and
    addresses decide nothing.  The first ``runs`` authors of each class by that
    hash go to different runs, so that no run lacks a class that has enough
    authors.  ``run_auc`` is null in runs that hold out one class only.
    """
    order = F.xxhash64("first_id")
    known = cut_lineage(behaviour.where(F.col("is_bot").isNotNull()))
    spread = F.when(F.lit(False), F.lit(0))
    for is_bot in (True, False):
        first = known.where(F.col("is_bot") == is_bot).orderBy(order, "first_id").limit(runs).select("first_id").collect()
        for run, row in enumerate(first, 1):
            spread = spread.when(F.col("first_id") == row["first_id"], F.lit(run))
    dealt = known.withColumn("run", F.coalesce(spread, F.pmod(order, F.lit(runs)) + 1).cast("int"))
    scored = None
    for run in range(1, runs + 1):
        held_out = with_bot_score(dealt.where(F.col("run") == run), dealt.where(F.col("run") != run))
        held_out = cut_lineage(held_out.select("author", "is_bot", "run", F.col("bot_score").alias("score")))
        auc = None
        if held_out.select("is_bot").distinct().count() == 2:
            # without bins the curve has a point for every distinct score, and ties count half
            auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
                held_out.withColumn("label", F.col("is_bot").cast("double")))
        held_out = held_out.withColumn("run_auc", F.lit(auc).cast("double"))
        scored = scored.union(held_out) if scored else held_out
    return scored


def weekly_commits(commits: DataFrame) -> DataFrame:
    """Commits per repository and week (its Monday, UTC): repo, week, n."""
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull()).select(
        "repo", "id", week_start(utc_date("commit_author.date")).alias("week"))
    return c.groupBy("repo", "week").agg(F.count("id").alias("n"))


def repo_activity_forecast(commits: DataFrame, horizon: int = 4, last_week: dt.date | None = None) -> DataFrame:
    """Weekly commit counts per repository forecast ``horizon`` weeks ahead.

    All repositories are forecast for the same weeks, those after
    ``last_week``, or else after the newest week that has a commit; later
    commits play no part.  Each one's whole history up to then, silent weeks
    as zero, is fitted with an ordinary least-squares line, computed from
    grouped sums; the forecast is the line extended, floored at zero.
    """
    weekly = weekly_commits(commits)
    newest = F.lit(last_week or weekly.agg(F.max("week")).first()[0]).cast("date")
    weekly = weekly.where(F.col("week") <= newest)
    span = weekly.groupBy("repo").agg(F.min("week").alias("first_week")).withColumn("last_week", newest)
    grid = span.select("repo", "last_week", F.explode(F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS")))
                       .alias("week"))
    series = grid.join(weekly, ["repo", "week"], "left").select(
        "repo", "last_week", "week", F.coalesce("n", F.lit(0)).cast("double").alias("y"),
        (F.datediff("week", "last_week") / 7).cast("double").alias("x"))
    fit = series.groupBy("repo", "last_week").agg(
        F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    denom = F.col("m") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("m") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.select("repo", "last_week", "m", slope.alias("slope"),
                     ((F.col("sy") - slope * F.col("sx")) / F.col("m")).alias("intercept"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "repo", F.date_add("last_week", 7 * F.col("h")).alias("week"), F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h")).alias("forecast_commits"),
        F.col("m").cast("int").alias("weeks_fitted"))


def forecast_accuracy(commits: DataFrame, now: dt.datetime, weeks: int = 4) -> DataFrame:
    """Each repository's forecast for the last ``weeks`` full weeks before ``now`` (UTC), against what came.

    The forecast sees commits of earlier weeks only.  ``naive``, the count of
    the last week that it sees, is a yardstick.  Columns: repo, week, actual,
    forecast, naive, abs_error.
    """
    last_seen = now.date() - dt.timedelta(days=now.weekday() + 7 * (weeks + 1))
    weekly = weekly_commits(commits)
    naive = weekly.where(F.col("week") == F.lit(last_seen)).select("repo", F.col("n").alias("naive"))
    forecast = repo_activity_forecast(commits, weeks, last_seen).select("repo", "week", F.col("forecast_commits").alias("forecast"))
    out = forecast.join(weekly, ["repo", "week"], "left").join(naive, "repo", "left")
    actual, naive = (F.coalesce(c, F.lit(0)) for c in ("n", "naive"))
    return out.select("repo", "week", actual.alias("actual"), "forecast", naive.alias("naive"),
                      F.abs(F.col("forecast") - actual).alias("abs_error"))


def mean_forecast_errors(accuracy: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the naive one, per week."""
    return accuracy.groupBy("week").agg(
        F.count(F.lit(1)).alias("repos"), F.avg("abs_error").alias("forecast_error"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_error"))

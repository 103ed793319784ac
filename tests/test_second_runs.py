"""Jobs that append continue where an earlier run on the same folders ended."""

from pyspark.sql import functions as F

from commitlake.operators import clean, harvest
from commitlake.operators.archive import stored_ranges
from commitlake.plans import commits, ingest


def test_publishing_again_continues_the_offsets(spark, sf01, scratch):
    ingest.publish_raw_commits(spark, sf01, f"{scratch}/topic").count()
    twice = ingest.publish_raw_commits(spark, sf01, f"{scratch}/topic")
    assert twice.count() == twice.select("topic", "partition", "offset").distinct().count()


def files_of(spark, path):
    return {(r[0], r[1]) for r in spark.read.parquet(path).groupBy("_metadata.file_path").count().collect()}


def test_quarantine_writes_both_outputs_once(spark, sf01, scratch):
    outputs = f"{scratch}/clean", f"{scratch}/bad"
    for _ in range(2):
        commits.quarantine_bad_records(spark, sf01, *outputs)
        good, bad = (spark.read.parquet(path) for path in outputs)
        records = spark.read.parquet(f"{sf01}/commit_records.parquet").select("topic", "partition", "offset").distinct()
        assert good.count() + bad.count() == records.count() and bad.count() > 0


def test_a_next_link_may_lead_to_another_path(spark):
    # made-up listing whose second page has a URL of another form
    first, second = "https://api.test/orgs/acme/repos?per_page=100", "https://api.test/organizations/7/repos?page=2"
    latest = spark.createDataFrame(
        [(first, 200, f'<{second}>; rel="next"', '[{"name":"a"}]', "acme", 1), (second, 200, None, '[{"name":"b"}]', "acme", 2)],
        "request_url string, status int, link string, body string, org string, page int")
    orgs = spark.createDataFrame([("acme", "https://api.test/", True)], "org string, base_url string, enabled boolean")
    pages = harvest.walk_listings(orgs, harvest.Landings(latest, latest)).orderBy("page").collect()
    assert [(p["request_url"], p["final"], p["complete"]) for p in pages] == [(first, False, True), (second, True, True)]


def test_strict_cleaning_stops_a_mere_count(spark):
    # made-up records, one without a repository
    rows = "topic string, partition int, offset long, repo string"
    good = spark.createDataFrame([("t", 0, 1, "a")], rows)
    assert clean.require_repo(good).count() == 1
    bad = clean.require_repo(good.withColumn("repo", F.lit(None).cast("string")))
    try:
        bad.count()
    except Exception as error:
        assert "has no repository" in str(error)
    else:
        raise AssertionError("the job went on")

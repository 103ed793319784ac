"""Checking raw records against the commit schema.

Each record gets the list of problem codes that apply, in a fixed order:

null_value  the value is null (no other code applies)
not_utf8    the bytes are not valid UTF-8 (checks go on with U+FFFD text)
not_object  not a complete JSON object
error_body  an object with a ``message`` field and no sha
no_sha      sha missing, null or not a string
no_url      url missing or null
bad_url     url yields no repository name
no_date     commit.author.date missing or null
bad_date    date present but not an instant
bad_stats   a stats field present but not a 32-bit integer
bad_files   files present but not an array, or an element not an object

After not_object or error_body no further codes apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import clean_columns, decode_text, instant, is_utf8, parse_commit, repo_name
from commitlake.schemas import COORDINATES

PROBLEM_CODES = [
    "null_value", "not_utf8", "not_object", "error_body", "no_sha", "no_url", "bad_url",
    "no_date", "bad_date", "bad_stats", "bad_files",
]

# Codes that leave nothing to identify a commit or its repository.
REJECT_CODES = ["null_value", "not_object", "error_body", "no_sha", "no_url", "bad_url"]

# The declared fields read as text or variant, to tell "absent" from "present but unreadable".
_RAW_TEXT_SCHEMA = "sha string, url string, stats struct<additions: string, deletions: string, total: string>, files variant"


def check_records(records: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Raw topic records with ``problems`` (array of codes) and the clean columns.

    Output columns: coordinates, ``keep`` columns, raw_value (text), problems,
    and commit_author, stats, files, repo, id as clean_commits gives them.
    """
    text = records.select(*COORDINATES, *keep, F.col("value").isNull().alias("is_null"),
                          is_utf8("value").alias("utf8"), decode_text("value").alias("raw_value"))
    # the parses sit in generators so that filters on the checks are not
    # pushed below them, which would copy every parse into the filter
    parsed = text.select("*", F.inline(F.array(F.struct(parse_commit("raw_value").alias("doc")))))
    is_object = F.col("doc").isNotNull()
    details = F.struct(
        F.when(is_object, F.json_object_keys("raw_value")).alias("keys"),
        F.when(is_object, F.from_json("raw_value", _RAW_TEXT_SCHEMA)).alias("raw"),
    )
    parsed = parsed.select("*", F.inline(F.array(details)))
    doc, raw = F.col("doc"), F.col("raw")
    error_body = is_object & F.array_contains("keys", "message") & raw["sha"].isNull()
    go_on = is_object & ~error_body
    # null if it is no array; elements that are no objects are null
    files = F.try_variant_get(raw["files"], "$", "array<struct<filename: variant>>")
    stats_fields = ["additions", "deletions", "total"]
    bad_stats = F.lit(False)
    for name in stats_fields:
        bad_stats = bad_stats | (raw["stats"][name].isNotNull() & doc["stats"][name].isNull())
    date_raw = doc["commit"]["author"]["date"]
    checks = [
        ("null_value", F.col("is_null")),
        ("not_utf8", ~F.col("is_null") & ~F.col("utf8")),
        ("not_object", ~F.col("is_null") & ~is_object),
        ("error_body", error_body),
        ("no_sha", go_on & doc["sha"].isNull()),
        ("no_url", go_on & raw["url"].isNull()),
        ("bad_url", go_on & raw["url"].isNotNull() & repo_name(doc["url"]).isNull()),
        ("no_date", go_on & date_raw.isNull()),
        ("bad_date", go_on & date_raw.isNotNull() & instant(date_raw).isNull()),
        ("bad_stats", go_on & bad_stats),
        ("bad_files", go_on & raw["files"].isNotNull() & ~F.is_variant_null(raw["files"])
         & F.coalesce(F.exists(files, lambda f: f.isNull()), F.lit(True))),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    return parsed.select(*COORDINATES, *keep, "raw_value", problems.alias("problems"), *clean_columns("doc"))


def validate_raw_records(commit_records: DataFrame) -> DataFrame:
    """Problems of each distinct record.

    Records are checked first and the narrow results de-duplicated, so raw
    documents never cross a shuffle.
    """
    checked = check_records(commit_records, keep=())
    return checked.select(*COORDINATES, (F.size("problems") == 0).alias("valid"), "problems").distinct()


def reject_reason(problems) -> F.Column:
    """First problem code that makes a record unusable, or null."""
    return F.try_element_at(F.filter(problems, lambda p: p.isin(*REJECT_CODES)), F.lit(1))


def split_records(checked: DataFrame):
    """(accepted clean rows, rejected raw rows with reason) from checked records."""
    with_reason = checked.withColumn("reason", reject_reason(F.col("problems")))
    rejected = with_reason.where(F.col("reason").isNotNull()).select(*COORDINATES, "raw_value", "reason").distinct()
    accepted = with_reason.where(F.col("reason").isNull()).select(
        *COORDINATES, "commit_author", "stats", "files", "repo", "id").distinct()
    return accepted, rejected


def data_quality_daily(commit_records: DataFrame) -> DataFrame:
    from commitlake.functions.columns import utc_date

    checked = check_records(commit_records, keep=("timestamp",)).select(
        "topic", "partition", "offset", "timestamp", "problems").distinct()
    coded = checked.select(
        "topic", utc_date("timestamp").alias("day"),
        F.explode(F.when(F.size("problems") == 0, F.array(F.lit("ok"))).otherwise(F.col("problems"))).alias("code"))
    per_code = coded.groupBy("topic", "day", "code").agg(F.count(F.lit(1)).alias("records"))
    totals = checked.groupBy("topic", utc_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    return per_code.join(totals, ["topic", "day"]).select(
        "topic", "day", "code", "records", (F.col("records") / F.col("_n")).alias("share"))

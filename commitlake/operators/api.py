"""Health reports over the landed REST API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def response_kind(page, request_url):
    """listing, commit_list, commit_detail or other."""
    return (F.when(page.isNotNull(), "listing")
            .when(request_url.endswith("/commits"), "commit_list")
            .when(request_url.rlike(r"/commits/[^/]+$"), "commit_detail")
            .otherwise("other"))


def api_status_summary(responses: DataFrame) -> DataFrame:
    r = responses.distinct()
    return r.groupBy("org", response_kind(F.col("page"), F.col("request_url")).alias("kind"), "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("request_url").alias("urls"),
        F.count_if(F.col("body").isNull() | (F.col("body") == "")).alias("empty_body"),
        F.max("fetched_at").alias("latest"),
    )


def api_refetch_history(responses: DataFrame) -> DataFrame:
    """Landing history of every URL landed more than once.

    Landings of one URL are few, so collecting their statuses per URL is
    bounded; rows are first reduced to distinct landings with partial
    aggregation.
    """
    per_landing = responses.groupBy("request_url", "fetched_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.any_value("status").alias("status"),
        F.any_value("org").alias("org"),
    )
    per_url = per_landing.groupBy("request_url").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("landings"),
        F.array_sort(F.collect_list(F.struct("fetched_at", "status"))).alias("h"),
        F.max_by("status", "fetched_at").alias("latest_status"),
        F.max_by("org", "fetched_at").alias("org"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    ).where(F.col("rows") > 1)
    return per_url.select(
        "request_url", "org", "landings", (F.col("rows") - F.col("landings")).alias("dup_rows"),
        F.transform("h", lambda x: x["status"]).alias("statuses"),
        "latest_status", "first_fetched", "last_fetched")


# DuckDB SQL stating the expected result of api_status_summary, over a view named api_responses.
API_STATUS_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses)
SELECT org,
       CASE WHEN page IS NOT NULL THEN 'listing'
            WHEN request_url LIKE '%/commits' THEN 'commit_list'
            WHEN regexp_matches(request_url, '/commits/[^/]+$') THEN 'commit_detail'
            ELSE 'other' END AS kind,
       status,
       count(*) AS responses,
       count(DISTINCT request_url) AS urls,
       count(*) FILTER (WHERE body IS NULL OR body = '') AS empty_body,
       max(fetched_at) AS latest
FROM r
GROUP BY ALL
"""

# DuckDB SQL stating the expected result of api_refetch_history, over a view named api_responses.
API_REFETCH_HISTORY_SQL = """
WITH l AS (
  SELECT request_url, fetched_at, count(*) AS n, any_value(status) AS status, any_value(org) AS org
  FROM api_responses GROUP BY request_url, fetched_at
)
SELECT request_url,
       arg_max(org, fetched_at) AS org,
       count(*) AS landings,
       (sum(n) - count(*))::BIGINT AS dup_rows,
       list(status ORDER BY fetched_at) AS statuses,
       arg_max(status, fetched_at) AS latest_status,
       min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched
FROM l
GROUP BY request_url
HAVING sum(n) > 1
"""

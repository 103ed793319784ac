"""Harvesting commit documents from landed REST API responses.

A harvest for an organisation reads its repository listing page by page
(following ``rel="next"`` links from page 1), then each repository's commit
list, then the detail document of the commit(s) picked from that list.  Here
the HTTP calls have already happened: every response is a row of the landed
responses table, and the harvest is a chain of equi-joins on ``request_url``
over the latest landing of each URL.

Only the listing walk is sequential by nature (page n+1 is named by page n);
it runs as pointer doubling, in log2(pages) rounds of joins (see
``walk_listings``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from commitlake.functions.columns import instant, next_page_url, parse_array, parse_commit
from commitlake.operators.lineage import cut_lineage


def targets(harvest_orgs: DataFrame) -> DataFrame:
    """Distinct enabled (org, base_url) pairs."""
    return harvest_orgs.where(F.col("enabled")).select("org", "base_url").distinct()


def listing_prefix(base, org):
    return F.concat(base, F.lit("orgs/"), org, F.lit("/repos"))


def first_page_url(base, org):
    return F.concat(listing_prefix(base, org), F.lit("?per_page=100"))


def commit_list_url(base, org, name):
    return F.concat(base, F.lit("repos/"), org, F.lit("/"), name, F.lit("/commits"))


@dataclass(frozen=True)
class Landings:
    """The latest landing of each request_url.

    ``latest`` tells which one it is (request_url, fetched_at, status, link).
    Bodies, by far the largest column, stay in ``responses`` until some URLs
    are looked up.
    """

    latest: DataFrame
    responses: DataFrame

    def of(self, urls: DataFrame) -> DataFrame:
        """``urls`` with the status, link and body of each request_url's latest landing; null where none landed."""
        wanted = urls.select("request_url").distinct().join(self.latest, "request_url")
        # the join lets only wanted bodies through to the shuffle; landings stored twice are equal rows
        landed = self.responses.select("request_url", "fetched_at", "body").join(
            wanted, ["request_url", "fetched_at"]).repartition("request_url").distinct()
        return urls.join(landed.drop("fetched_at"), "request_url", "left")


def latest_landings(responses: DataFrame) -> Landings:
    """Finds each URL's latest landing (greatest fetched_at), once for all steps of a harvest."""
    latest = responses.groupBy("request_url").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by(F.struct("status", "link"), "fetched_at").alias("l"))
    return Landings(cut_lineage(latest.select("request_url", "fetched_at", "l.status", "l.link")), responses)


def target_listing_urls(harvest_orgs: DataFrame, landings: Landings) -> DataFrame:
    """Every landed listing URL of every target.

    A listing URL of a target starts with ``{base}orgs/{org}/repos``.  The
    organisation is read from the URL for an equi-join with the targets.
    Columns: org, base_url, request_url.
    """
    t = targets(harvest_orgs)
    listing = landings.latest.select("request_url").withColumn(
        "url_org", F.regexp_extract("request_url", r"/orgs/([^/?#]+)/repos", 1)).where(F.col("url_org") != "")
    per_target = listing.join(t, listing["url_org"] == t["org"]).where(
        F.col("request_url").startswith(listing_prefix(F.col("base_url"), F.col("org"))))
    return per_target.select("org", "base_url", "request_url")


def walk_listings(harvest_orgs: DataFrame, landings: Landings) -> DataFrame:
    """Pages kept by following next links from page 1, per target.

    Columns: org, base_url, request_url, page (1-based), final (last kept
    page), complete (the last kept page has no next link), next (the URL that
    the page's next link names).  A target whose
    page 1 is missing or failed gets no row.

    A next link may lead to any landed URL, whatever its form.  The walk is
    pointer doubling over URLs and links, without bodies: ``jump`` maps a
    page to the page 2^k links ahead (null when the walk ends sooner), and
    the set reached from page 1 doubles each round, so a listing of P pages
    takes log2(P) rounds of small joins.  A next link pointing back to a
    reached page ends the walk, as a repeat.
    """
    key = ["org", "base_url"]
    ok = landings.latest.where(F.col("status") == 200).select(
        F.col("request_url").alias("node"), next_page_url("link").alias("next"))
    landed = ok.select(F.col("node").alias("next"), F.lit(True).alias("_ok"))
    jump = ok.where(F.col("next").isNotNull()).join(landed, "next").select("node", F.col("next").alias("jump"))
    firsts = targets(harvest_orgs).select(*key, first_page_url(F.col("base_url"), F.col("org")).alias("node"))
    reached = firsts.join(ok.select("node"), "node", "left_semi").withColumn("d", F.lit(0))
    # no walk is longer than the number of links
    rounds = max(1, math.ceil(math.log2(jump.count() + 1)))
    for k in range(rounds):
        step = reached.join(jump, "node").select(
            *key, F.col("jump").alias("node"), (F.col("d") + F.lit(1 << k)).alias("d"))
        reached = reached.unionByName(step).groupBy(*key, "node").agg(F.min("d").alias("d"))
        if k % 4 == 3:
            reached = cut_lineage(reached)
        if k + 1 < rounds:
            twice = jump.select(F.col("node").alias("jump"), F.col("jump").alias("_j2"))
            jump = jump.join(twice, "jump").select("node", F.col("_j2").alias("jump"))
            # the jump table's plan doubles each round: cut it every other round
            if k % 2 == 1:
                jump = cut_lineage(jump)
    last = Window.partitionBy(*key)
    out = reached.join(ok, "node").select(
        *key, F.col("node").alias("request_url"), (F.col("d") + 1).cast("int").alias("page"),
        (F.col("d") == F.max("d").over(last)).alias("final"), "next")
    complete = F.max(F.when(F.col("final"), F.col("next").isNull())).over(last)
    return out.select(*key, "request_url", "page", "final", F.coalesce(complete, F.lit(False)).alias("complete"), "next")


def kept_listing_pages(harvest_orgs: DataFrame, landings: Landings) -> DataFrame:
    """Kept listing pages with their landing: walk columns plus status, link, body."""
    return landings.of(walk_listings(harvest_orgs, landings))


# Fields read from each repository object of a listing page.
_REPO_ITEM = StructType([
    StructField("name", StringType()), StructField("full_name", StringType()), StructField("private", BooleanType()),
    StructField("fork", BooleanType()), StructField("default_branch", StringType()), StructField("pushed_at", StringType()),
])
_URL_ITEM = StructType([StructField("url", StringType())])


def listed_repositories(kept: DataFrame) -> DataFrame:
    """One row per element of a kept page's JSON array, repeats kept.

    Columns: org, base_url, page, pos (0-based), name, full_name, private,
    fork, default_branch, pushed_at.  A page whose body is not a JSON array
    lists nothing.
    """
    arr = kept.where(F.json_array_length("body").isNotNull()).select(
        "org", "base_url", "page", F.posexplode(parse_array("body", _REPO_ITEM)).alias("pos", "r"))
    return arr.select("org", "base_url", "page", F.col("pos").cast("int").alias("pos"),
                      *[F.col("r")[c].alias(c) for c in ("name", "full_name", "private", "fork", "default_branch")],
                      F.when(F.col("r")["pushed_at"].contains("T"), instant(F.col("r")["pushed_at"])).alias("pushed_at"))


def org_repositories(harvest_orgs: DataFrame, responses: DataFrame) -> DataFrame:
    repos = listed_repositories(kept_listing_pages(harvest_orgs, latest_landings(responses)))
    counts = repos.where(F.col("name").isNotNull()).groupBy("org", "base_url", "name").agg(
        F.count(F.lit(1)).alias("_n"))
    out = repos.join(counts, ["org", "base_url", "name"], "left")
    return out.select("org", "page", "pos", "name", "full_name", "private", "fork", "default_branch", "pushed_at",
                      F.coalesce(F.col("_n") > 1, F.lit(False)).alias("listed_twice"))


def listing_status(harvest_orgs: DataFrame, responses: DataFrame) -> DataFrame:
    landings = latest_landings(responses)
    walked = walk_listings(harvest_orgs, landings)
    repos = listed_repositories(landings.of(walked))
    per_repo = repos.groupBy("org", "base_url").agg(
        F.count("name").alias("repos"), F.count_distinct("name").alias("distinct_repos"))
    per_page = walked.groupBy("org", "base_url").agg(
        F.count(F.lit(1)).cast("int").alias("pages"), F.max("complete").alias("complete"))
    stale = target_listing_urls(harvest_orgs, landings).join(walked.select("org", "base_url", "request_url"), ["org", "base_url", "request_url"],
                          "left_anti").groupBy("org", "base_url").agg(F.count(F.lit(1)).alias("stale_pages"))
    t = targets(harvest_orgs)
    return t.join(per_page, ["org", "base_url"], "left").join(per_repo, ["org", "base_url"], "left").join(
        stale, ["org", "base_url"], "left").select(
        "org", "base_url",
        F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
        F.coalesce("repos", F.lit(0)).cast("long").alias("repos"),
        F.coalesce("distinct_repos", F.lit(0)).cast("long").alias("distinct_repos"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("stale_pages", F.lit(0)).cast("long").alias("stale_pages"),
    )


def commit_lists(repos: DataFrame, landings: Landings) -> DataFrame:
    """Each listed repository joined to the latest landing of its commit list.

    Columns: org, base_url, page, pos, name, list_url, status, link, body,
    n_commits (array length, null unless 200 with a JSON array body).
    """
    r = repos.where(F.col("name").isNotNull()).select(
        "org", "base_url", "page", "pos", "name",
        commit_list_url(F.col("base_url"), F.col("org"), F.col("name")).alias("request_url"))
    out = landings.of(r)
    n = F.when(F.col("status") == 200, F.json_array_length("body"))
    return out.select("org", "base_url", "page", "pos", "name", F.col("request_url").alias("list_url"),
                      "status", "link", "body", n.cast("int").alias("n_commits"))


def first_k_commits(lists: DataFrame, landings: Landings, k: int) -> DataFrame:
    """Elements 0..k-1 of each usable commit list, joined to their detail landing.

    Columns: org, base_url, page, pos, name, rank, commit_url, landed,
    is_object (the body is a JSON object), status, sha, body.  Order is list
    position, never date.
    """
    usable = lists.where(F.col("n_commits") > 0)
    urls = usable.select(
        "org", "base_url", "page", "pos", "name",
        F.posexplode(F.slice(parse_array("body", _URL_ITEM), 1, k)).alias("rank", "e"))
    urls = urls.select("org", "base_url", "page", "pos", "name", F.col("rank").cast("int").alias("rank"),
                       F.col("e")["url"].alias("request_url"))
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    # the generator keeps filters on the parsed document from copying the parse
    doc = F.inline(F.array(F.struct(F.when(ok, parse_commit("body", "sha string")).alias("doc"))))
    out = landings.of(urls).select("*", doc)
    return out.select(
        "org", "base_url", "page", "pos", "name", "rank", F.col("request_url").alias("commit_url"), ok.alias("landed"),
        F.col("doc").isNotNull().alias("is_object"), "status", "doc.sha", F.when(ok, F.col("body")).alias("body"))


def harvest(harvest_orgs: DataFrame, responses: DataFrame, k: int = 1) -> DataFrame:
    """Commit documents for the first ``k`` listed commits of each listed repository."""
    landings = latest_landings(responses)
    repos = listed_repositories(kept_listing_pages(harvest_orgs, landings))
    return first_k_commits(commit_lists(repos, landings), landings, k)


def harvest_first_commits(harvest_orgs: DataFrame, responses: DataFrame) -> DataFrame:
    """The first listed commit of each listed repository whose document landed: a JSON object with status 200."""
    h = harvest(harvest_orgs, responses, 1).where("is_object")
    return h.select("org", F.col("name").alias("repo"), "page", "pos", "commit_url", "sha", "body")


def harvest_first_k_commits(harvest_orgs: DataFrame, responses: DataFrame, k: int = 3) -> DataFrame:
    h = harvest(harvest_orgs, responses, k)
    return h.select("org", F.col("name").alias("repo"), "page", "pos", "rank", "commit_url", "landed", "sha", "body")


def repo_commit_list_status(harvest_orgs: DataFrame, responses: DataFrame) -> DataFrame:
    landings = latest_landings(responses)
    repos = listed_repositories(kept_listing_pages(harvest_orgs, landings))
    distinct = repos.where(F.col("name").isNotNull()).select("org", "base_url", "name").distinct()
    r = distinct.select("org", "base_url", "name",
                        commit_list_url(F.col("base_url"), F.col("org"), F.col("name")).alias("request_url"))
    out = landings.of(r)
    is_array = (F.col("status") == 200) & F.json_array_length("body").isNotNull()
    n = F.when(is_array, F.json_array_length("body"))
    first = F.when(is_array, F.get_json_object("body", "$[0].url"))
    state = (F.when(F.col("status").isNull(), "missing")
             .when(is_array & (n > 0), "ok")
             .when(is_array & (n == 0), "empty")
             .otherwise("error"))
    return out.select("org", F.col("name").alias("repo"), F.col("request_url").alias("list_url"), "status",
                      n.cast("int").alias("n_commits"), first.alias("first_url"),
                      F.coalesce(next_page_url("link").isNotNull(), F.lit(False)).alias("has_more"),
                      state.alias("state"))


def unusable_responses(harvest_orgs: DataFrame, landings: Landings, walked: DataFrame, repos: DataFrame) -> DataFrame:
    """Every URL that a target's harvest needs and cannot use: org, kind, request_url, reason, status."""
    # listing pages needed: page 1 of each target, and the page named by each kept page's next link
    firsts = targets(harvest_orgs).select("org", first_page_url(F.col("base_url"), F.col("org")).alias("request_url"))
    named = walked.where(F.col("next").isNotNull()).select("org", F.col("next").alias("request_url"))
    lists = commit_lists(repos, landings)
    lists_needed = lists.select("org", F.col("list_url").alias("request_url")).distinct()
    first_urls = lists.where(F.col("n_commits") > 0).select(
        "org", F.get_json_object("body", "$[0].url").alias("request_url")).where(
        F.col("request_url").isNotNull()).distinct()
    needed = (firsts.unionByName(named).distinct().withColumn("kind", F.lit("listing_page"))
              .unionByName(lists_needed.withColumn("kind", F.lit("commit_list")))
              .unionByName(first_urls.withColumn("kind", F.lit("commit_detail"))))
    body_ok = F.when(F.col("kind") == "commit_detail", parse_commit("body", "sha string").isNotNull()).otherwise(
        F.json_array_length("body").isNotNull())
    reason = (F.when(F.col("status").isNull(), "missing")
              .when(F.col("status") != 200, "http_status")
              .when(~F.coalesce(body_ok, F.lit(False)),
                    F.when(F.col("kind") == "commit_detail", "not_object").otherwise("not_array")))
    checked = landings.of(needed).select("org", "kind", "request_url", "status", F.inline(F.array(F.struct(reason.alias("reason")))))
    return checked.where(F.col("reason").isNotNull())


def harvest_rejects(harvest_orgs: DataFrame, responses: DataFrame) -> DataFrame:
    """Every response the harvest needed but could not use, with a reason."""
    landings = latest_landings(responses)
    walked = walk_listings(harvest_orgs, landings)
    rejects = unusable_responses(harvest_orgs, landings, walked, listed_repositories(landings.of(walked)))
    # a URL needed twice (e.g. by two organisations) is reported once
    return rejects.groupBy("request_url").agg(
        F.min_by(F.struct("org", "kind", "reason", "status"), F.struct("kind", "org")).alias("r")).select(
        "r.org", "r.kind", "request_url", "r.reason", "r.status")


def next_requests(harvest_orgs: DataFrame, responses: DataFrame) -> DataFrame:
    """The requests that bring the landed responses up to date, each URL once.

    These are, by precedence: responses that the harvest needs and cannot use,
    with the reason; every page of the listings, as only those show new
    repositories (``refresh``); and the commit lists of repositories that were
    pushed to after their list landed (``outdated``).  Commit documents never
    change, so those that landed are not asked for again.  ``landed_at`` is the
    time of the URL's latest landing.
    """
    landings = latest_landings(responses)
    walked = cut_lineage(walk_listings(harvest_orgs, landings))
    repos = cut_lineage(listed_repositories(landings.of(walked)))
    pushed = repos.where(F.col("name").isNotNull()).groupBy("org", "base_url", "name").agg(F.max("pushed_at").alias("pushed_at"))
    lists = pushed.select("org", "pushed_at", commit_list_url(F.col("base_url"), F.col("org"), F.col("name")).alias("request_url"))
    outdated = lists.join(landings.latest, "request_url").where(F.col("pushed_at") > F.col("fetched_at"))

    def asked(df: DataFrame, place: int, kind, reason) -> DataFrame:
        return df.select("request_url", "org", F.struct(F.lit(place).alias("place"), kind.alias("kind"), reason.alias("reason")).alias("why"))

    unusable = unusable_responses(harvest_orgs, landings, walked, repos)
    requests = (asked(unusable, 1, F.col("kind"), F.col("reason"))
                .unionByName(asked(walked, 2, F.lit("listing_page"), F.lit("refresh")))
                .unionByName(asked(outdated, 3, F.lit("commit_list"), F.lit("outdated"))))
    once = requests.groupBy("request_url").agg(F.min("org").alias("org"), F.min("why").alias("why"))
    return once.join(landings.latest, "request_url", "left").select(
        "request_url", "org", "why.kind", "why.reason", F.col("fetched_at").alias("landed_at"))


# DuckDB SQL stating the expected result of harvest_listing_status, over views named
# harvest_orgs and api_responses: a recursive walk along next links.
HARVEST_LISTING_STATUS_SQL = r"""
WITH RECURSIVE
latest AS (
  SELECT * FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC) = 1
),
targets AS (SELECT DISTINCT org, base_url FROM harvest_orgs WHERE enabled),
links AS (
  SELECT request_url, status, body,
         nullif(regexp_extract(link, '<([^>]*)>\s*;\s*rel\s*=\s*"?next"?(?:\s*[;,]|\s*$)', 1), '') AS next_url
  FROM latest
),
walk(org, base_url, url, page, seen) AS (
  SELECT t.org, t.base_url, l.request_url, 1, [l.request_url]
  FROM targets t JOIN links l ON l.request_url = t.base_url || 'orgs/' || t.org || '/repos?per_page=100'
  WHERE l.status = 200
  UNION ALL
  SELECT w.org, w.base_url, n.request_url, w.page + 1, list_append(w.seen, n.request_url)
  FROM walk w
  JOIN links cur ON cur.request_url = w.url
  JOIN links n ON n.request_url = cur.next_url
  WHERE n.status = 200 AND NOT list_contains(w.seen, n.request_url)
),
kept AS (
  SELECT w.org, w.base_url, w.page, l.body, l.next_url,
         w.page = max(w.page) OVER (PARTITION BY w.org, w.base_url) AS is_last
  FROM walk w JOIN links l ON l.request_url = w.url
),
names AS (
  SELECT org, base_url, unnest(from_json(body, '[{"name":"VARCHAR"}]')).name AS name
  FROM kept WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
per_target AS (
  SELECT t.org, t.base_url,
         (SELECT count(*) FROM kept k WHERE k.org = t.org AND k.base_url = t.base_url)::INT AS pages,
         (SELECT count(*) FROM names n WHERE n.org = t.org AND n.base_url = t.base_url) AS repos,
         (SELECT count(DISTINCT name) FROM names n WHERE n.org = t.org AND n.base_url = t.base_url) AS distinct_repos,
         coalesce((SELECT bool_and(k.next_url IS NULL) FROM kept k
                   WHERE k.org = t.org AND k.base_url = t.base_url AND k.is_last), false) AS complete,
         (SELECT count(DISTINCT l.request_url) FROM latest l
          WHERE starts_with(l.request_url, t.base_url || 'orgs/' || t.org || '/repos')
            AND l.request_url NOT IN (SELECT w.url FROM walk w WHERE w.org = t.org AND w.base_url = t.base_url)
         ) AS stale_pages
  FROM targets t
)
SELECT * FROM per_target
"""

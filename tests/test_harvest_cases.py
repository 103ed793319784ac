"""Harvest rules on small made-up landings."""

import datetime as dt

from commitlake.operators import harvest

B = "https://api.example/"
T0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def _resp(url, status=200, body="[]", link=None, page=None, org="acme", minutes=0):
    return (url, org, page, status, link, body, T0 + dt.timedelta(minutes=minutes))


def _frames(spark, responses, targets=(("acme", B, True),)):
    r = spark.createDataFrame(list(responses), "request_url string, org string, page int, status int, link string, "
                                               "body string, fetched_at timestamp")
    o = spark.createDataFrame([(o, b, e, T0) for o, b, e in targets],
                              "org string, base_url string, enabled boolean, added_at timestamp")
    return o, r


def _listing(n):
    return B + "orgs/acme/repos?per_page=100" + ("" if n == 1 else f"&page={n}")


# Made-up API landings: a two-page listing, a stale third page, a refetch, an empty
# list, an error list, a repository listed twice and a detail that never landed.
LANDINGS = [
    _resp(_listing(1), body='[{"name":"a"},{"name":"b"},{"name":"a"}]', page=1,
          link=f'<{_listing(1)}>; rel="first",<{_listing(2)}>; rel="next"'),
    _resp(_listing(2), body='[{"name":"c"},{"name":"d"},{"name":"e"}]', page=2, link=f'<{_listing(1)}>; rel="prev"'),
    _resp(_listing(3), body='[{"name":"stale"}]', page=3),
    _resp(B + "repos/acme/a/commits", body=f'[{{"url":"{B}repos/acme/a/commits/1"}},{{"url":"{B}repos/acme/a/commits/2"}}]'),
    _resp(B + "repos/acme/b/commits", status=500, body='{"message":"boom"}'),
    _resp(B + "repos/acme/b/commits", minutes=5, body=f'[{{"url":"{B}repos/acme/b/commits/3"}}]'),
    _resp(B + "repos/acme/c/commits", body="[]"),
    _resp(B + "repos/acme/d/commits", status=404, body='{"message":"Not Found"}'),
    _resp(B + "repos/acme/a/commits/1", body='{"sha":"1","commit":{"message":"m"}}'),
    _resp(B + "repos/acme/b/commits/3", body='{"sha":"3"}'),
    _resp(B + "repos/acme/stale/commits", body=f'[{{"url":"{B}repos/acme/stale/commits/9"}}]'),
]


def test_first_commits(spark):
    got = {(r.org, r.repo, r.page, r.pos, r.sha) for r in harvest.harvest_first_commits(*_frames(spark, LANDINGS)).collect()}
    assert got == {("acme", "a", 1, 0, "1"), ("acme", "b", 1, 1, "3"), ("acme", "a", 1, 2, "1")}


def test_first_k_commits(spark):
    got = {(r.repo, r.pos, r.rank, r.landed, r.sha)
           for r in harvest.harvest_first_k_commits(*_frames(spark, LANDINGS), k=3).collect()}
    assert got == {("a", 0, 0, True, "1"), ("a", 0, 1, False, None), ("b", 1, 0, True, "3"),
                   ("a", 2, 0, True, "1"), ("a", 2, 1, False, None)}


def test_listing_status(spark):
    rows = harvest.listing_status(*_frames(spark, LANDINGS)).collect()
    assert [(r.pages, r.repos, r.distinct_repos, r.complete, r.stale_pages) for r in rows] == [(2, 6, 5, True, 1)]


def test_listing_without_page_one(spark):
    o, r = _frames(spark, LANDINGS[3:], targets=(("acme", B, True), ("off", B, False)))
    rows = harvest.listing_status(o, r).collect()
    assert [(x.org, x.pages, x.complete) for x in rows] == [("acme", 0, False)]


def test_rejects(spark):
    got = {(r.kind, r.request_url.replace(B, ""), r.reason, r.status)
           for r in harvest.harvest_rejects(*_frames(spark, LANDINGS)).collect()}
    assert got == {
        ("commit_list", "repos/acme/d/commits", "http_status", 404),
        ("commit_list", "repos/acme/e/commits", "missing", None),
    }


def test_commit_list_status(spark):
    got = {r.repo: (r.status, r.n_commits, r.state) for r in harvest.repo_commit_list_status(*_frames(spark, LANDINGS)).collect()}
    assert got == {"a": (200, 2, "ok"), "b": (200, 1, "ok"), "c": (200, 0, "empty"), "d": (404, None, "error"),
                   "e": (None, None, "missing")}


def test_org_repositories_marks_repeats(spark):
    got = {(r.page, r.pos, r.name, r.listed_twice) for r in harvest.org_repositories(*_frames(spark, LANDINGS)).collect()}
    assert got == {(1, 0, "a", True), (1, 1, "b", False), (1, 2, "a", True), (2, 0, "c", False), (2, 1, "d", False),
                   (2, 2, "e", False)}


def test_odd_elements_of_a_listing(spark):
    # made-up page: a numeric name, an element that is no object, and dates of several forms
    body = ('[{"name":1,"pushed_at":"2024-01-01"},"x",{"name":"b","private":"yes","pushed_at":"2024-01-01T00:00:00Z"},'
            '{"name":"c","pushed_at":1700000000}]')
    rows = harvest.org_repositories(*_frames(spark, [_resp(_listing(1), body=body)])).orderBy("pos").collect()
    assert [(r.pos, r.name, r.private, r.pushed_at is not None) for r in rows] == [
        (0, None, None, False), (1, None, None, False), (2, "b", None, True), (3, "c", None, False)]


def test_rejects_follow_links_to_another_path(spark):
    other = B + "organizations/7/repos?page=2"
    pages = [_resp(_listing(1), body="[]", link=f'<{other}>; rel="next"'), _resp(other, body='[{"name":"z"}]')]
    got = [(r.kind, r.request_url) for r in harvest.harvest_rejects(*_frames(spark, pages)).collect()]
    assert got == [("commit_list", B + "repos/acme/z/commits")]


def test_cyclic_next_links_stop(spark):
    loop = [
        _resp(_listing(1), body='[{"name":"a"}]', link=f'<{_listing(2)}>; rel="next"'),
        _resp(_listing(2), body='[{"name":"b"}]', link=f'<{_listing(1)}>; rel="next"'),
    ]
    rows = harvest.listing_status(*_frames(spark, loop)).collect()
    assert [(r.pages, r.repos, r.complete) for r in rows] == [(2, 2, False)]


def _paged_landings(names, size):
    """Made-up landings of one listing split into pages of ``size``, with commit lists and details."""
    pages = [names[i:i + size] for i in range(0, len(names), size)] or [[]]
    out = []
    for n, chunk in enumerate(pages, start=1):
        link = f'<{_listing(n + 1)}>; rel="next"' if n < len(pages) else None
        body = "[" + ",".join('{"name":"%s"}' % x for x in chunk) + "]"
        out.append(_resp(_listing(n), body=body, page=n, link=link))
    for x in names:
        out.append(_resp(B + f"repos/acme/{x}/commits", body=f'[{{"url":"{B}repos/acme/{x}/commits/{x}1"}}]'))
        out.append(_resp(B + f"repos/acme/{x}/commits/{x}1", body=f'{{"sha":"{x}1"}}'))
    return out


def test_page_size_does_not_change_the_harvest(spark):
    names = [f"r{i:02d}" for i in range(11)]
    results = []
    for size in (1, 3, 4, 100):
        rows = harvest.harvest_first_commits(*_frames(spark, _paged_landings(names, size))).collect()
        results.append(sorted((r.repo, r.sha) for r in rows))
        assert len({(r.page, r.pos) for r in rows}) == len(names)
    assert all(r == results[0] for r in results) and len(results[0]) == len(names)


def test_a_document_must_be_an_object(spark):
    bodies = ("[]", "null", "", None, '{"sha":', '"x"', '{"sha":"1"} x', '{}')
    landings = _paged_landings([str(i) for i in range(len(bodies))], 100)
    frames = _frames(spark, [_resp(r[0], body=bodies[int(r[0][-2])]) if "/commits/" in r[0] else r
                             for r in landings])
    assert [r.repo for r in harvest.harvest_first_commits(*frames).collect()] == ["7"]
    assert sorted((r.kind, r.reason) for r in harvest.harvest_rejects(*frames).collect()) == [("commit_detail", "not_object")] * 7


def test_choosing_landings_reads_no_bodies(spark, scratch):
    _frames(spark, LANDINGS)[1].write.parquet(f"{scratch}/responses")
    responses = spark.read.parquet(f"{scratch}/responses")
    landings = harvest.latest_landings(responses)
    assert landings.latest.columns == ["request_url", "fetched_at", "status", "link"]
    plan = landings.of(responses.select("request_url").limit(1))._jdf.queryExecution().optimizedPlan().toString()
    # wanted URLs are joined to the bodies before these are dealt anew
    shuffled = plan.split("RepartitionByExpression")[1]
    assert "Join Inner" in shuffled and "body" in shuffled


def test_next_requests(spark):
    # made-up listing: one repository was pushed to after its list landed, one at that moment, one at an unknown time
    pages = [_resp(_listing(1), body='[{"name":"new","pushed_at":"2022-01-01T00:00:01Z"},{"name":"same","pushed_at":"2022-01-01T00:00:00Z"},'
                                     '{"name":"unknown"},{"name":"gone","pushed_at":"2022-01-02T00:00:00Z"}]')]
    lists = [_resp(B + f"repos/acme/{n}/commits") for n in ("new", "same", "unknown")]
    frames = _frames(spark, pages + lists, targets=(("acme", B, True), ("acme", B, True), ("off", B, False)))
    got = {(r.request_url.replace(B, ""), r.org, r.kind, r.reason, r.landed_at is None) for r in harvest.next_requests(*frames).collect()}
    assert got == {("orgs/acme/repos?per_page=100", "acme", "listing_page", "refresh", False),
                   ("repos/acme/new/commits", "acme", "commit_list", "outdated", False),
                   ("repos/acme/gone/commits", "acme", "commit_list", "missing", True)}

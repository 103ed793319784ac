"""Single pipeline steps checked against brute-force versions."""

import brute
from commitlake.plans import steps


def test_repo_of_url(spark, sf01):
    got = {(r.topic, r.partition, r.offset): (r.sha, r.repo) for r in steps.repo_of_url(spark, sf01).collect()}
    want = {k: (c[4], c[3]) for k, c in ((k, brute.clean(brute.text_of(r["value"])))
                                         for k, r in brute.topic_records(sf01).items())}
    assert got == want


def test_decoded_payloads(spark, sf01):
    got = {(r.topic, r.partition, r.offset): r.value for r in steps.decoded_payloads(spark, sf01).collect()}
    assert got == {k: brute.text_of(r["value"]) for k, r in brute.topic_records(sf01).items()}


def test_next_page_links(spark, sf01):
    rows = brute.rows(sf01, "api_responses")
    want = sorted((r["request_url"], r["fetched_at"], brute.next_link(r["link"])) for r in rows if r["page"] is not None)
    got = sorted((r.request_url, r.fetched_at.replace(tzinfo=brute.UTC), r.next_url)
                 for r in steps.next_page_links(spark, sf01).collect())
    assert got == want


def test_listing_pages_and_urls(spark, sf01):
    walked = brute.walk(sf01)
    got = {(r.org, r.base_url, r.page): r.request_url for r in steps.listing_pages(spark, sf01).collect()}
    assert got == {(o, b, p): u for (o, b), (kept, _) in walked.items() for u, p in kept}
    urls = {(r.org, r.page, r.pos): r.commit_list_url for r in steps.harvest_urls(spark, sf01).collect()}
    assert urls == {(o, p, i): f"{b}repos/{o}/{n}/commits" for o, b, p, i, n in brute.listed(sf01) if n is not None}

"""Column functions on edge cases."""

import datetime as dt

import pytest

from commitlake.functions import columns as C
from commitlake.schemas import CLEAN_COLUMNS

REPO_CASES = [
    ("https://h/repos/o/r/commits/x", "r"),
    ("https://h/api/v3/repos/o/r/commits/x", "r"),
    ("https://h/repos/repos/r/commits/x", "r"),
    ("https://h/repos/o/repos/commits/x", "repos"),
    ("https://repos/a/b", "b"),
    ("repos/o/r", "r"),
    ("https://h/repos//r", "r"),
    ("https://h/repos/o/r?x=1", "r?x=1"),
    ("https://h/repos/o/a%20b/c", "a%20b"),
    ("https://h/repos/o/", ""),
    ("https://h/repos/o", None),
    ("https://h/o/r/commit/x", None),
    ("https://h/Repos/o/r", None),
    ("", None),
    (None, None),
]


def test_repo_name(spark):
    df = spark.createDataFrame([(u,) for u, _ in REPO_CASES], "url string")
    got = [r[0] for r in df.select(C.repo_name("url")).collect()]
    assert got == [e for _, e in REPO_CASES]


LINK_CASES = [
    (None, None),
    ('<https://h/nextgen?page=1>; rel="prev"', None),
    ('<https://a/p?page=2>; rel="next", <https://a/p?page=3>; rel="last"', "https://a/p?page=2"),
    ('<https://a/p?page=1>; rel="prev",<https://a/p?page=3>; rel="next"', "https://a/p?page=3"),
    ('<https://a/p?page=1>; rel="first", <https://a/p?page=4>;rel="next"', "https://a/p?page=4"),
    ('<https://a/next>; rel="prev"', None),
]


def test_next_page_url(spark):
    df = spark.createDataFrame([(l,) for l, _ in LINK_CASES], "link string")
    got = [r[0] for r in df.select(C.next_page_url("link")).collect()]
    assert got == [e for _, e in LINK_CASES]


@pytest.mark.parametrize("name,ext,folder", [
    ("a/b/c.PY", "py", "a/b"), (".bashrc", "", ""), ("dir/.env", "", "dir"), ("Makefile", "", ""),
    ("x/y.tar.gz", "gz", "x"), ("file.", "", ""), ("a b/é.Md", "md", "a b"), (None, None, None),
])
def test_extension_and_directory(spark, name, ext, folder):
    r = spark.createDataFrame([(name,)], "f string").select(C.file_extension("f"), C.file_directory("f")).first()
    assert r[0] == ext
    if name is not None:
        assert r[1] == folder


def _clean_one(spark, text):
    from commitlake.operators.clean import clean_text

    df = spark.createDataFrame([(0, 0, 0, text)], "topic int, partition int, offset int, text string")
    return clean_text(df).first()


# Made-up commit documents exercising the parse rules.
def test_parse_rules(spark):
    assert _clean_one(spark, None)["id"] is None
    assert _clean_one(spark, "")["stats"] is None
    assert _clean_one(spark, '{"message":"Not Found"}')["id"] is None
    assert _clean_one(spark, '{"SHA":"a"}')["id"] is None
    assert _clean_one(spark, '[{"sha":"a"}]')["id"] is None
    assert _clean_one(spark, '{"sha":"a","sha":"b"}')["id"] == "b"
    # made-up document cut off inside a field the schema reads: no partial result
    cut = _clean_one(spark, '{"sha":"a","url":"https://h/repos/o/r/c/a","commit":{"author":{"name":"x","email"')
    assert (cut["id"], cut["repo"], cut["commit_author"]) == (None, None, None)
    r = _clean_one(spark, '{"sha":"x","stats":{"additions":"3","deletions":2,"total":3000000000}}')
    assert (r["id"], tuple(r["stats"])) == ("x", (None, 2, None))
    r = _clean_one(spark, '{"sha":"x","files":{"a":1}}')
    assert r["files"] is None and r["id"] == "x"
    # text fields take strings only
    r = _clean_one(spark, '{"sha":123,"url":["u"],"commit":{"author":{"name":{"a":1},"email":"e"}}}')
    assert (r["id"], r["repo"], r["commit_author"]["name"], r["commit_author"]["email"]) == (None, None, None, "e")
    # an element that is no object is null alone, and a wrong type inside an element too
    r = _clean_one(spark, '{"sha":"x","files":["f",{"filename":"a","additions":"5","changes":2},{"filename":7},null]}')
    assert [f and tuple(f) for f in r["files"]] == [None, ("a", None, None, 2, None), (None,) * 5, None]
    r = _clean_one(spark, '{"sha":"x","files":[{"filename":"a","additions":"5","changes":2}],"stats":{"total":1.5}}')
    assert (tuple(r["files"][0]), tuple(r["stats"])) == (("a", None, None, 2, None), (None, None, None))
    for text in ('{"sha":"a"} xyz', "{'sha':'a'}", '{"sha":"a",\'url\':1}', '{"sha":"a"},{"sha":"b"}', '{"sha":"a","n":NaN}'):
        assert _clean_one(spark, text)["id"] is None, text
    assert _clean_one(spark, ' {"sha":"a"}\n')["id"] == "a"
    for raw, expect in [
        ('"2022-11-01T10:00Z"', dt.datetime(2022, 11, 1, 10, 0)), ('"2022-11-01T12:00+02:00"', dt.datetime(2022, 11, 1, 10, 0)),
        ('"2022-11-01T12:00:00+02:00"', dt.datetime(2022, 11, 1, 10, 0)),
        ("1667296800", dt.datetime(2022, 11, 1, 10, 0)),
        ('"2022-11-01T10:00:00.123456Z"', dt.datetime(2022, 11, 1, 10, 0, 0, 123456)),
        ('"soon"', None), ('""', None), ('"Tue Mar 1 10:00:00 2022"', None), ('"2022-02-30T10:00:00Z"', None),
        ('"2022-11-01T10:00:00"', None), ('"2022-11-01"', None), ("true", None),
    ]:
        r = _clean_one(spark, '{"commit":{"author":{"name":"n","date":%s}}}' % raw)
        assert r["commit_author"]["date"] == expect, raw


def test_clean_json_wire_format(spark):
    from commitlake.operators.clean import clean_text

    # made-up commit documents: a full one, a non-JSON one, and an escaped letter
    docs = [
        '{"sha":"a","url":"https://h/repos/o/r/commits/a","commit":{"author":{"name":"Zoë","email":"Z@x",'
        '"date":"2022-11-01T10:00:00.123456Z"}},"stats":{"additions":1,"deletions":2,"total":3},'
        '"files":[null,{},{"filename":"a.py","status":"added","additions":1,"deletions":0,"changes":1}]}',
        "nope",
        '{"sha":"\\u00e9"}',
    ]
    df = spark.createDataFrame([(0, 0, i, t) for i, t in enumerate(docs)], "topic int, partition int, offset int, text string")
    values = [r[0] for r in clean_text(df).orderBy("offset").select(C.clean_json(*CLEAN_COLUMNS)).collect()]
    assert values[0] == (
        '{"commit_author":{"name":"Zoë","email":"Z@x","date":"2022-11-01T10:00:00.123Z"},'
        '"stats":{"additions":1,"deletions":2,"total":3},'
        '"files":[null,{},{"filename":"a.py","additions":1,"deletions":0,"changes":1,"status":"added"}],'
        '"repo":"r","id":"a"}')
    assert values[1] == "{}"
    assert values[2] == '{"id":"é"}'


def test_decode_replaces_invalid_utf8(spark):
    # deliberately invalid UTF-8 bytes, made up for the test
    df = spark.createDataFrame([(b"ok \xff\xfe!",), (None,)], "v binary")
    got = df.select(C.decode_text("v"), C.is_utf8("v")).collect()
    assert got[0][0] == b"ok \xff\xfe!".decode("utf-8", "replace") and got[0][1] is False
    assert got[1][0] is None


def test_calendar_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2022, 1, 3, 2, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        r = df.select(C.utc_date("t"), C.utc_hour("t"), C.iso_weekday(C.utc_date("t")),
                      C.week_start(C.utc_date("t")), C.month_start(C.utc_date("t"))).first()
        assert tuple(r) == (dt.date(2022, 1, 3), 2, 1, dt.date(2022, 1, 3), dt.date(2022, 1, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

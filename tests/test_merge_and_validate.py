"""Keyed upsert laws, record validation codes and the quarantine split."""

from pyspark.sql import functions as F

from commitlake.operators import merge, validate
from commitlake.operators.clean import clean_records
from commitlake.schemas import COORDINATES


def _source_rows(spark, sf01):
    recs = spark.read.parquet(f"{sf01}/commit_records.parquet")
    clean = clean_records(recs, keep=COORDINATES + ["timestamp"]).dropDuplicates(COORDINATES)
    return merge.as_source_rows(clean)


def test_upsert_independent_of_split_order_and_reruns(spark, sf01, scratch):
    rows = _source_rows(spark, sf01)
    one = merge.merge(spark, f"{scratch}/one", rows)
    halves = [rows.where(F.col("source_partition") % 2 == 0), rows.where(F.col("source_partition") % 2 == 1)]
    merge.merge(spark, f"{scratch}/two", halves[1])
    merge.merge(spark, f"{scratch}/two", halves[0])
    two = merge.merge(spark, f"{scratch}/two", halves[1])
    assert one.count() == rows.select("id").distinct().count()
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def _check(spark, values):
    df = spark.createDataFrame([(v, "t", 0, i, None) for i, v in enumerate(values)],
                               "value binary, topic string, partition int, offset long, timestamp timestamp")
    return [list(r.problems) for r in validate.check_records(df).orderBy("offset").collect()]


def test_problem_codes(spark):
    # made-up raw records, one problem each (plus the order of several)
    docs = [
        None,
        b"\xff{}",
        b'{"sha":"a"',
        b'{"message":"Not Found","documentation_url":"x"}',
        b'{"url":"https://h/repos/o/r/commits/a","commit":{"author":{"date":"2022-01-01T00:00:00Z"}}}',
        b'{"sha":"a","url":"https://h/o/r","commit":{"author":{"date":"soon"}},"stats":{"additions":"3"},'
        b'"files":[1]}',
        b'{"sha":"a","url":"https://h/repos/o/r/commits/a","commit":{"author":{"date":1667296800}},'
        b'"stats":{"additions":1},"files":[]}',
    ]
    assert _check(spark, docs) == [
        ["null_value"],
        ["not_utf8", "not_object"],
        ["not_object"],
        ["error_body"],
        ["no_sha"],
        ["bad_url", "bad_date", "bad_stats", "bad_files"],
        [],
    ]


def test_files_must_be_an_array_of_objects(spark):
    # made-up commit documents
    files = ['"[]"', "{}", "1", '["{x"]', '[{"filename":"a"},null]', "[[]]", "[]", "null", '[{}]', '[{"filename":1},{"a":{}}]']
    docs = ['{"sha":"a","url":"https://h/repos/o/r/commits/a","commit":{"author":{"date":1667296800}},"files":%s}' % f for f in files]
    assert _check(spark, [d.encode() for d in docs]) == [["bad_files"]] * 6 + [[]] * 4


def test_quarantine_split_is_a_partition(spark, sf01):
    recs = spark.read.parquet(f"{sf01}/commit_records.parquet").dropDuplicates(COORDINATES)
    checked = validate.check_records(recs, keep=())
    accepted, rejected = validate.split_records(checked)
    assert accepted.count() + rejected.count() == recs.count()
    assert accepted.where(F.col("id").isNull() | F.col("repo").isNull()).count() == 0

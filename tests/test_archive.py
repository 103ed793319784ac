"""Archive maintenance: rolling files, incremental append, compaction, coverage."""

import glob
import os

from commitlake.operators import archive


def test_rank_offsets_across_blocks(spark):
    rows = [("t", 0, o) for o in [1, 2, 5, 9, 10, 11, 30, 31]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted((r.offset, r.idx) for r in archive.rank_offsets(df, block=4).collect())
    assert got == [(o, i) for i, o in enumerate([1, 2, 5, 9, 10, 11, 30, 31])]


def test_small_files_hold_their_groups_and_are_replaced_when_written_again(spark, scratch):
    # made-up records: one topic partition with gaps and a repeated offset, and a topic whose name needs escaping
    records = [("t", 0, 2 * i, None, f"v{i}") for i in range(25)] + [("t", 0, 48, "k", "other"), ("a:b", 1, 7, "k", None)]
    rows = spark.createDataFrame(records, "topic string, partition int, offset long, key string, value string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)  # groups go on in the next batch
    try:
        for _ in range(2):
            report = archive.write_rolling(archive.rolling_groups(rows, 3), f"{scratch}/archive").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stored = spark.read.parquet(f"{scratch}/archive").select("topic", "partition", "offset", "key", "value")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(records, key=repr)
    assert sorted(map(tuple, report)) == sorted(map(tuple, archive.stored_ranges(spark, f"{scratch}/archive").select(
        "topic", "partition", "offset", "last_offset", "n", "file").collect()))
    assert sorted(r.n for r in report) == [1] + [2] + [3] * 8
    assert os.listdir(f"{scratch}/archive").count("_SUCCESS") == 1 and not glob.glob(f"{scratch}/archive/_writing*")

"""Writing very many small Parquet files.

Where Hadoop's native library is missing, its local file system starts a
process for every file that it creates, which takes far longer than writing a
few records.  On mounted folders the tasks therefore write the files themselves.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from commitlake.operators.lineage import stored

WRITTEN_FILE = "topic string, partition int, offset long, last_offset long, n int, file string"


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain name of a folder on a mounted file system; None for stores that only Spark reaches."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_groups(grouped: DataFrame, folder: str) -> DataFrame:
    """Each group (topic, partition, file_no) as one file below ``folder``; returns the files with their offset ranges.

    A group's rows must follow each other in one task.  Files appear in their
    topic partition when all are written.  They are named after their first
    record, so writing the same groups again replaces them.
    """
    staged = f"{folder}/_writing-{uuid.uuid4().hex}"
    special = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""  # what Spark escapes in folder names

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, group, writer, done = TaskContext.get().taskAttemptId(), None, None, []

        def close() -> None:
            writer.close()
            os.replace(unfinished, f"{staged}/{name}")

        for batch in batches:
            rows, offsets, start = batch.select(["offset", "key", "value"]), batch["offset"].to_pylist(), 0
            for key, same in groupby(zip(*(batch[c].to_pylist() for c in ("topic", "partition", "file_no")))):
                stop = start + sum(1 for _ in same)
                if key != group:
                    if writer:
                        close()
                    group, (topic, partition, file_no) = key, key
                    place = f"topic={re.sub(special, lambda c: f'%{ord(c[0]):02X}', topic)}/partition={partition}"
                    name, unfinished = f"{place}/{offsets[start]}-{file_no}.parquet", f"{staged}/{place}/.{offsets[start]}-{file_no}.{attempt}"
                    os.makedirs(f"{staged}/{place}", exist_ok=True)
                    writer = pq.ParquetWriter(unfinished, rows.schema, store_schema=False)
                    done.append([topic, partition, offsets[start], None, 0, "file:" + quote(f"{folder}/{name}", safe="/=,;+&@!$()")])
                writer.write_batch(rows.slice(start, stop - start))
                done[-1][3:5] = offsets[stop - 1], done[-1][4] + stop - start
                start = stop
            # the last group may go on in the next batch
            yield report(done[:-1])
            done = done[-1:]
        if writer:
            close()
            yield report(done)

    types = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("last_offset", pa.int64()),
                       ("n", pa.int32()), ("file", pa.string())])

    def report(files: list[list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([f[i] for f in files], t) for i, t in enumerate(types.types)], schema=types)

    os.makedirs(staged)
    try:
        files = stored(grouped.select("topic", "partition", "file_no", "offset", "key", "value").mapInArrow(write, WRITTEN_FILE), "archive_files")
        for source in Path(staged).glob("*/*"):
            target = Path(folder, source.relative_to(staged))
            if target.exists():
                for file in source.glob("[!.]*"):
                    file.replace(target / file.name)
            else:
                target.parent.mkdir(exist_ok=True)
                source.rename(target)
        Path(folder, "_SUCCESS").touch()
    finally:
        shutil.rmtree(staged)
    return files

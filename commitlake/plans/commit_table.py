"""The de-duplicated commit table, built once and shared by the reports.

Every report over commits needs the same expensive step: parse the whole raw
history (archive and topics) and collapse it to one row per commit.  Doing
that inside each report would parse the raw documents once per report, and
again for every branch of a report's plan.  Instead the table is written once
as Parquet under the session's checkpoint folder and read back with column
pruning.  Its folder is named by a fingerprint of the input files (paths,
sizes, modification times) and the parse rules, so a change to either builds a
new table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import activity, graph, history
from commitlake.session import checkpoint_root
from commitlake.sources import tables

# Raw-document fields kept next to the clean columns for the reports that need them.
EXTRAS = {**activity.AUTHOR_TYPE, **activity.MESSAGE, **graph.RENAMES}

# Raise it whenever documents are parsed or de-duplicated by other rules, so that no older table is read.
RULES = 2


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out, it = [], fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(out)


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    h = hashlib.sha256(repr((RULES, sorted((name, ddl) for name, (ddl, _) in EXTRAS.items()))).encode())
    for name in (tables.COMMIT_RECORDS, tables.ARCHIVE_RECORDS):
        for entry in _files(spark, tables.table_path(data_dir, name)):
            h.update(repr(entry).encode())
    return h.hexdigest()[:24]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def commit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated commits of ``data_dir`` (with ``EXTRAS``), built on first use.

    The table is written to a staging folder and moved into place with one
    rename, so a concurrent or failed build never leaves a partial table.
    """
    root = checkpoint_root(spark)
    path = f"{root}/commit_table/{fingerprint(spark, data_dir)}"
    if not _exists(spark, f"{path}/_SUCCESS"):
        staged = f"{path}.staging-{uuid.uuid4().hex}"
        commits = history.dedup_commits(tables.commit_records(spark, data_dir),
                                        tables.archive_records(spark, data_dir), extras=EXTRAS)
        commits.write.parquet(staged)
        jvm = spark.sparkContext._jvm
        src, dst = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
        fs = dst.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            # another build published the same table first; drop this run's copy
            fs.delete(src, True)
            if not fs.exists(dst.suffix("/_SUCCESS")):
                raise OSError(f"could not publish the commit table at {path}")
    return spark.read.parquet(path)

"""Cutting the lineage of iterative and multi-branch jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.session import run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the session's checkpoint folder and restart lineage there.

    Later steps read the checkpoint instead of recomputing the plan:
    iterative jobs keep plans small, multi-branch jobs compute a shared input
    once, and a lost executor recomputes one step rather than the whole
    chain.  The rows are persisted while the checkpoint is written, so the
    plan is evaluated once rather than once for the count and again for the
    files; the persisted copy is released afterwards.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Removes at its end the tables that ``stored`` wrote within the block, but for those to ``keep``.

    Steps within it also free their shuffle files as soon as they end, so the
    disk holds one step's data at a time.
    """
    made: list[str] = []
    before = spark.conf.get(FREE_SHUFFLES)
    token = _scopes.set((*_scopes.get(), made))
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
        _scopes.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, job: str, keep: bool = False) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of computing the rows again, and
    survive the loss of any executor.  Within ``scratch`` the files go when the
    block ends; with ``keep`` they last as long as those stored around it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    scopes = _scopes.get()[:-1] if keep else _scopes.get()
    if scopes:
        scopes[-1].append(path)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, job: str, from_files: bool = False) -> DataFrame:
    """``df`` as a column ``doc``, where no name clashes, and ``row``, which tells each row from all others.

    The result can be read several times.  So the rows are numbered and stored
    once.  A table that is read ``from_files`` as it is, without joins or
    generators, needs no such copy: its rows are known by their Parquet file
    and their place in it.
    """
    doc = F.struct("*").alias("doc")
    if from_files:
        try:
            return df.select(doc, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("row"))
        except AnalysisException:  # not read from Parquet files
            pass
    return stored(df.select(doc, F.monotonically_increasing_id().alias("row")), job)

"""Exact de-duplication of documents by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.texts import documents


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "min") -> DataFrame:
    """Every document with the one that stands for its text.

    Documents are grouped by the 128-bit MD5 of their text and, within a hash,
    by the text itself, so texts whose hashes collide stay apart.  The
    grouping combines map-side: a text that a third of all rows repeat crosses
    the network once per task.  ``keep`` says which id stays: ``min`` or
    ``max``.  The result comes back to the rows over hashes, never over texts.

    Null texts equal empty ones.  An id names one document: rows repeating the
    kept id are all kept, and a null id is kept only if its group has no other.
    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    hashes = F.unhex(F.md5("t")).alias("h"), F.sha2("t", 256).alias("text_sha256")
    chosen = {"min": F.min, "max": F.max}[keep]
    groups = (rows.select("doc_id", "t", hashes[0]).groupBy("h", "t")
              .agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("h", hashes[1], "keep_id", "group_size"))
    return (rows.select("doc_id", *hashes).join(groups, ["h", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus' exact copies; of equal texts the latest document (largest id) stays."""
    return exact_duplicates(documents(spark, data_dir), keep="max")

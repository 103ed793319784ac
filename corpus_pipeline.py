"""Prepares the documents of a corpus for training: from raw texts to packed token sequences.

Null and empty texts pass the toxicity stage; all but one go as near duplicates
of each other.  Rows that repeat a doc_id are documents of their own.  Further
columns of the documents stay, whatever their names, until packing.  A stage
takes a table as it was read from files, not a query on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.line_dedup import without_repeated_lines
from commitlake.llm.mixing import mix
from commitlake.llm.packing import default_tokenizer, packed, pieces
from commitlake.llm.simhash_dedup import without_near_duplicates
from commitlake.llm.texts import documents
from commitlake.llm.toxicity import without_toxic
from commitlake.operators.lineage import scratch, stored
from commitlake.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has, and with their new length."""
    return without_repeated_lines(docs, count=None, from_files=True).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within four bits."""
    return without_near_duplicates(docs, from_files=True)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their weights."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 4096."""
    return packed(pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_first_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        with scratch(spark):
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"), keep=True)
    return STAGES[-1][1](spark, docs, data_dir)

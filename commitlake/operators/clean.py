"""Cleaning raw commit records into typed clean commits.

The same functions serve batch and streaming DataFrames: they only project,
so a streaming plan stays a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import clean_columns, clean_json, decode_text, parse_commit
from commitlake.schemas import CLEAN_COLUMNS, COORDINATES, RAW_COMMIT


def with_text(records: DataFrame, keep=COORDINATES) -> DataFrame:
    """Topic records with their value decoded to text (invalid UTF-8 as U+FFFD)."""
    return records.select(*keep, decode_text("value").alias("text"))


def clean_text(df: DataFrame, text_col: str = "text", keep=COORDINATES) -> DataFrame:
    """Parse a text column as a raw commit and project the clean columns.

    The parse is produced by a generator (``inline`` of a one-element
    array): filters written later on clean columns cannot be pushed below
    it, so they read the parsed struct instead of copying the parse.
    """
    parsed = df.select(*keep, F.inline(F.array(F.struct(parse_commit(text_col, RAW_COMMIT).alias("doc")))))
    return parsed.select(*keep, *clean_columns("doc"))


def clean_records(records: DataFrame, keep=COORDINATES) -> DataFrame:
    """Clean topic records (bytes in ``value``), one output row per input row."""
    return clean_text(with_text(records, keep), "text", keep)


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Records stored twice at one coordinate are copies, so whole-row
    ``distinct`` keeps one per coordinate.  Unlike keeping "any" value per
    key, it plans as a hash aggregation with map-side combining: no sort of
    the records, and a redelivered copy is dropped before the shuffle.
    """
    return df.distinct()


def clean_commits(commit_records: DataFrame) -> DataFrame:
    """Typed clean commits, one per distinct record coordinate.

    Cleaning happens before the de-duplication so that only the narrow
    clean columns, not the raw documents, cross the shuffle.
    """
    return distinct_coordinates(clean_records(commit_records))


def clean_values(clean: DataFrame, keep=()) -> DataFrame:
    """The clean topic's wire format: one compact JSON ``value`` per commit."""
    return clean.select(*keep, clean_json(*CLEAN_COLUMNS).alias("value"))


def require_repo(clean: DataFrame) -> DataFrame:
    """Fail the job at the first record whose URL yields no repository.

    This is the strict policy: one unusable record stops everything, with
    its coordinates in the error.  ``quarantine`` jobs offer the lenient one.
    """
    where = F.format_string("record %s/%s/%s has no repository in its url",
                            F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    # a filter runs whatever columns the job reads
    return clean.where(F.when(F.col("repo").isNull(), F.raise_error(where).cast("boolean")).otherwise(F.lit(True)))

"""Schemas of the records that flow through the ingestion jobs.

All fields are nullable: the raw feed is dirty and every stage keeps a row
even when a field cannot be read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Coordinates that identify one record of a topic.
COORDINATES = ["topic", "partition", "offset"]

# A record as a topic source delivers it (the row shape of Spark's Kafka source).
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A record of the raw archive: text key and value, stored verbatim.
ARCHIVE_RECORD = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

AUTHOR = StructType(
    [
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("date", TimestampType()),
    ]
)

STATS = StructType(
    [
        StructField("additions", IntegerType()),
        StructField("deletions", IntegerType()),
        StructField("total", IntegerType()),
    ]
)

FILE_CHANGE = StructType(
    [
        StructField("filename", StringType()),
        StructField("additions", IntegerType()),
        StructField("deletions", IntegerType()),
        StructField("changes", IntegerType()),
        StructField("status", StringType()),
    ]
)

FILES = ArrayType(FILE_CHANGE)

# Marks a text field that takes any JSON value, not strings only.
ANY_JSON = {"any_json": True}

# The author as read from a raw document: the date, text or a number, stays text
# until converted by rule (see functions.columns.instant), so no session time zone leaks in.
RAW_AUTHOR = StructType(
    [
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("date", StringType(), metadata=ANY_JSON),
    ]
)

# The declared part of a raw commit document; every other field is ignored.
RAW_COMMIT = StructType(
    [
        StructField("commit", StructType([StructField("author", RAW_AUTHOR)])),
        StructField("url", StringType()),
        StructField("sha", StringType()),
        StructField("stats", STATS),
        StructField("files", FILES),
    ]
)

# A clean commit; the column order is also the key order of its JSON form.
CLEAN_COMMIT = StructType(
    [
        StructField("commit_author", AUTHOR),
        StructField("stats", STATS),
        StructField("files", FILES),
        StructField("repo", StringType()),
        StructField("id", StringType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_COMMIT.fields]

# Field names of the declared raw schema, per nesting level.
DECLARED_FIELDS = {
    "top": ["commit", "url", "sha", "stats", "files"],
    "commit": ["author"],
    "file": ["filename", "additions", "deletions", "changes", "status"],
}

# One landed REST API response.
API_RESPONSE = StructType(
    [
        StructField("request_url", StringType()),
        StructField("org", StringType()),
        StructField("page", IntegerType()),
        StructField("status", IntegerType()),
        StructField("link", StringType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

HARVEST_TARGET = StructType(
    [
        StructField("org", StringType()),
        StructField("base_url", StringType()),
        StructField("enabled", BooleanType()),
        StructField("added_at", TimestampType()),
    ]
)

"""The full record history: archive and topics together, and commits by id.

The raw topic keeps only its recent offsets; older ones survive in the
archive.  The history is the union of both, one row per coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from commitlake.functions.columns import clean_columns, decode_text, parse_commit
from commitlake.schemas import CLEAN_COLUMNS, COORDINATES, FILE_CHANGE, RAW_COMMIT


def history_text(commit_records: DataFrame, archive_records: DataFrame) -> DataFrame:
    """Union of topic and archive records as text, not yet de-duplicated.

    Columns: topic, partition, offset, key, text, timestamp (null for
    archive rows, which carry none) and ``from_topic``.
    """
    topic = commit_records.select(
        *COORDINATES,
        decode_text("key").alias("key"),
        decode_text("value").alias("text"),
        F.col("timestamp"),
        F.lit(True).alias("from_topic"),
    )
    archive = archive_records.select(
        *COORDINATES,
        F.col("key"),
        F.col("value").alias("text"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(False).alias("from_topic"),
    )
    return topic.unionByName(archive)


def merge_schemas(a: StructType, b: StructType) -> StructType:
    """Union of two struct schemas; structs (also array elements) present in both merge recursively."""
    fields = {f.name: f for f in a.fields}
    for f in b.fields:
        old = fields.get(f.name)
        if old is None:
            fields[f.name] = f
        else:
            fields[f.name] = StructField(f.name, _merge_types(old.dataType, f.dataType))
    return StructType(list(fields.values()))


def _merge_types(a, b):
    if isinstance(a, StructType) and isinstance(b, StructType):
        return merge_schemas(a, b)
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(_merge_types(a.elementType, b.elementType))
    return a


def parse_history(history: DataFrame, schema=RAW_COMMIT) -> DataFrame:
    """Parse each history row's text once; keeps coordinates and timestamp.

    The parse sits in a generator, so later filters are not pushed below it
    (which would copy the parse into each filter).
    """
    doc = F.inline(F.array(F.struct(parse_commit("text", schema).alias("doc"))))
    return history.select(*COORDINATES, "timestamp", doc)


def history_clean(commit_records: DataFrame, archive_records: DataFrame) -> DataFrame:
    """Cleaned history with one row per coordinate and the topic timestamp.

    Coordinates held by both tables carry equal records; the timestamp comes
    from the topic copy, since the archive stores none.
    """
    parsed = parse_history(history_text(commit_records, archive_records))
    cleaned = parsed.select(*COORDINATES, "timestamp", *clean_columns("doc"))
    # copies of a coordinate clean to equal rows: grouping on them is a hash
    # aggregation (no sort), and the timestamp is the topic copy's
    return cleaned.groupBy(*COORDINATES, *CLEAN_COLUMNS).agg(F.max("timestamp").alias("timestamp"))


def replay_clean(commit_records: DataFrame, archive_records: DataFrame) -> DataFrame:
    """Clean rows for the whole history, in the clean_commits column layout."""
    return history_clean(commit_records, archive_records).select(*COORDINATES, *CLEAN_COLUMNS)


def commits_by_id(per_coordinate: DataFrame, content_cols, extra_aggs=()) -> DataFrame:
    """Collapse per-coordinate rows with an ``id`` to one row per id.

    The copy at the least (topic, partition, offset) supplies ``content_cols``.
    A single hash partitioning on ``id`` serves both the per-coordinate and
    the per-id aggregation, so the history crosses one shuffle.
    """
    rows = per_coordinate.where(F.col("id").isNotNull()).repartition("id")
    # copies of a coordinate are equal, so they group together (hash aggregation)
    per_coord = rows.groupBy("id", *COORDINATES, *content_cols).agg(F.max("timestamp").alias("timestamp"))
    order = F.struct(*COORDINATES)
    winner = F.min_by(F.struct(*content_cols), order)
    return per_coord.groupBy("id").agg(
        winner.alias("w"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        *extra_aggs,
    )


def dedup_commits(commit_records: DataFrame, archive_records: DataFrame, extras: dict | None = None) -> DataFrame:
    """One clean row per commit id across topics and archive.

    Columns: id, repo, commit_author, stats, files, copies (distinct history
    coordinates carrying the id), first_seen and last_seen (topic record
    times; null when every copy is archive-only).

    ``extras`` adds columns read from the same winning copy in the same
    parse: a mapping of name to ``(schema fields DDL, doc -> Column)``, e.g.
    ``{"author_type": ("author struct<type: string>", lambda d: d["author"]["type"])}``.
    """
    extras = extras or {}
    schema = RAW_COMMIT
    for ddl, _ in extras.values():
        schema = merge_schemas(schema, StructType.fromDDL(ddl))
    parsed = parse_history(history_text(commit_records, archive_records), schema)
    extra_cols = [fn(F.col("doc")).alias(name) for name, (_, fn) in extras.items()]
    cleaned = parsed.select(*COORDINATES, "timestamp", *clean_columns("doc"), *extra_cols)
    if schema["files"].dataType != RAW_COMMIT["files"].dataType:
        # extras widened the file elements: the clean column keeps the declared fields
        declared = [f.name for f in FILE_CHANGE.fields]
        cleaned = cleaned.withColumn("files", F.transform(
            "files", lambda f: F.when(f.isNotNull(), F.struct(*[f[n].alias(n) for n in declared]))))
    content = ["repo", "commit_author", "stats", "files", *extras]
    by_id = commits_by_id(cleaned, content)
    return by_id.select(
        "id", *[F.col("w")[c].alias(c) for c in content], "copies", "first_seen", "last_seen"
    )


def winning_documents(commit_records: DataFrame, archive_records: DataFrame, schema) -> DataFrame:
    """One parsed document per sha (``id``), from the copy at the least coordinate.

    ``schema`` must declare a top-level ``sha``; the result has columns
    id and doc (the parsed struct).
    """
    parsed = parse_history(history_text(commit_records, archive_records), schema)
    rows = parsed.select(*COORDINATES, F.col("doc")["sha"].alias("id"), "doc")
    rows = rows.where(F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.min_by("doc", F.struct(*COORDINATES)).alias("doc"))

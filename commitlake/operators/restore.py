"""Putting archived records back onto a topic that has dropped them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.operators.archive import rank_offsets
from commitlake.operators.lineage import stored
from commitlake.schemas import COORDINATES
from commitlake.sources.topics import source_coordinates, with_source_header

SOURCE = ["source_topic", "source_partition", "source_offset"]


def places(missing: DataFrame, restored: DataFrame) -> DataFrame:
    """Where on the restore topic each archived coordinate goes.

    ``missing`` has the coordinates to restore, ``restored`` what the topic
    holds: partition, offset and the ``SOURCE`` columns.  An archived partition
    keeps the restore partition it has; new ones get the next free numbers.
    Offsets go on after the highest one held, in archived order.  They are
    counted by blocks of offsets, so that no task numbers a whole partition.
    """
    held = restored.groupBy(*SOURCE[:2]).agg(F.max("partition").alias("held"), F.max("offset").alias("head"))
    pairs = missing.select("topic", "partition").distinct().join(
        held.select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), "held", "head"),
        ["topic", "partition"], "left")
    next_free = restored.agg(F.coalesce(F.max("partition") + 1, F.lit(0))).first()[0]
    # one row per archived partition, as few as a topic has
    new = F.row_number().over(Window.partitionBy(F.col("held").isNull()).orderBy("topic", "partition")) - 1 + F.lit(next_free)
    pairs = pairs.select("topic", "partition", F.coalesce("held", new).alias("to"), F.coalesce("head", F.lit(-1)).alias("head"))
    return rank_offsets(missing).join(pairs, ["topic", "partition"]).select(
        *COORDINATES, "to", (F.col("head") + 1 + F.col("idx")).alias("at"))


def records_to_restore(archived: DataFrame, on_topic: DataFrame, restored: DataFrame, topic: str) -> DataFrame:
    """Records for the restore topic: archived rows that neither their own topic nor the restore topic holds.

    A record stored twice is restored once.  Coordinates are compared and
    numbered without the texts, which are joined to their places at the end.
    Columns: key, value, topic, partition, offset, and headers that name the
    archived coordinate.
    """
    done = restored.select(*(F.col(s).alias(c) for s, c in zip(SOURCE, COORDINATES)))
    missing = stored(archived.select(*COORDINATES).distinct().join(
        on_topic.select(*COORDINATES).union(done), COORDINATES, "left_anti"), "restore")
    rows = archived.join(places(missing, restored), COORDINATES).select(*COORDINATES, "key", "value", "to", "at").distinct()
    return with_source_header(rows).select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(topic).alias("topic"),
        F.col("to").alias("partition"), F.col("at").alias("offset"), "headers")


def restored_records(records: DataFrame) -> DataFrame:
    """Records of a restore topic with their archived coordinate in columns."""
    return records.select("topic", "partition", "offset", "key", "value", *source_coordinates("headers"))

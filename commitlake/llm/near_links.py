"""Grouping near-equal 64-bit signatures that share buckets, without forming all pairs of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distance(a: str, b: str) -> Column:
    """Number of differing bits."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def star_links(entries: DataFrame, close: Column) -> DataFrame:
    """Links from each entry to the first and last signature of its bucket: ``(id, sig, other)``.

    ``entries`` has ``bucket``, ``id`` and ``sig``; ``close`` compares columns
    ``sig`` and ``other``.  A group of n near-equal rows gets about 2n links
    here instead of n squared; ``cross_links`` finds what they leave open.
    """
    ends = entries.groupBy("bucket").agg(F.min("sig").alias("lo"), F.max("sig").alias("hi"))
    near = entries.join(ends.where("lo <> hi"), "bucket")
    return (near.select("id", "sig", F.explode(F.array("lo", "hi")).alias("other"))
            .where((F.col("sig") != F.col("other")) & close).distinct())


def cross_links(entries: DataFrame, groups: DataFrame, close: Column) -> DataFrame:
    """Links between entries of one bucket that ``groups`` (node, component) has not joined: ``(id, other_id)``.

    In each bucket, rows outside its leading group are compared with all rows
    of other groups.  A bucket that one group fills drops out before the join.
    ``close`` compares columns ``sig`` and ``other``.
    """
    e = entries.join(groups.withColumnRenamed("node", "id"), "id", "left")
    e = e.select("bucket", "id", "sig", F.coalesce("component", "id").alias("g"))
    lead = e.groupBy("bucket").agg(F.min("g").alias("lead"), F.max("g").alias("last")).where("lead <> last")
    rest = e.join(lead, "bucket").where("g <> lead").select(
        "bucket", F.col("id").alias("other_id"), F.col("sig").alias("other"), F.col("g").alias("other_g"), "lead")
    apart = (F.col("g") < F.col("other_g"))  # the leading group has the least label: each pair is seen once
    return e.join(rest, "bucket").where(apart & close).select("id", "other_id").distinct()

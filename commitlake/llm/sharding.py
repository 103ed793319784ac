"""Dealing records into shards of near-equal size through fixed virtual slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm.texts import documents
from commitlake.operators.lineage import stored
from commitlake.session import run_folder
from commitlake.sources.tables import table_bytes

SLOTS = 4096
MAP = "version int, slot int, shard int"


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)`` of an even deal that knows no sizes yet."""
    return spark.range(slots).select(F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))


def latest_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of the map stored in ``folder``: version, slot, shard."""
    versions = spark.read.schema(MAP).parquet(folder)
    return versions.join(F.broadcast(versions.agg(F.max("version").alias("version"))), "version", "left_semi")


def save_map(slot_map: DataFrame, folder: str) -> int:
    """Adds ``slot_map`` to ``folder`` as its next version, whose number is returned; earlier ones stay readable."""
    spark, version = slot_map.sparkSession, 0
    if table_bytes(spark, folder):
        version = spark.read.schema(MAP).parquet(folder).agg(F.max("version")).first()[0] + 1
    slot_map.select(F.lit(version).alias("version"), "slot", "shard").coalesce(1).write.mode("append").partitionBy(
        "version").parquet(folder)
    return version


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The map edited so that shards 0 to ``shards`` - 1 hold near-equal bytes, with few slots moved.

    ``loads`` has the bytes of each used slot.  Each shard keeps its largest
    slots up to an equal share and gives the others away; shards beyond the
    new number give all.  These slots go, largest first, to whichever shard is
    emptiest.  The map has a fixed number of rows, so one row holds it here.
    """
    known = slot_map.join(loads, "slot", "left").select("slot", "shard", F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes"))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    one = known.withColumn("filled", filled).agg(
        F.collect_list(F.struct("slot", "shard", "bytes", "filled")).alias("all"), (F.sum("bytes") / shards).alias("share"))

    def stays(slot):
        return (slot["shard"] < shards) & ((slot["filled"] <= F.col("share")) | (slot["bytes"] == 0))

    def load(shard):
        own = F.filter("kept", lambda k: k["shard"] == shard)
        return F.struct(F.aggregate(own, F.lit(0).cast("long"), lambda n, k: n + k["bytes"]).alias("bytes"), shard.alias("shard"))

    leaving = F.transform(F.filter("all", lambda s: ~stays(s)), lambda s: F.struct(s["bytes"].alias("bytes"), s["slot"].alias("slot")))
    one = one.select(F.filter("all", stays).alias("kept"), F.sort_array(leaving, asc=False).alias("moving")).select(
        "kept", "moving", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load).alias("fill"))

    def place(state, slot):
        emptiest = F.array_min(state["fill"])["shard"]
        fill = F.transform(state["fill"], lambda f: F.struct(
            (f["bytes"] + F.when(f["shard"] == emptiest, slot["bytes"]).otherwise(F.lit(0).cast("long"))).alias("bytes"),
            f["shard"].alias("shard")))
        return F.struct(fill.alias("fill"), F.concat(state["placed"], F.array(
            F.struct(slot["slot"].alias("slot"), emptiest.alias("shard")))).alias("placed"))

    start = F.struct(F.col("fill"), F.array().cast("array<struct<slot:int,shard:int>>").alias("placed"))
    placed = F.aggregate("moving", start, place, lambda state: state["placed"])
    stayed = F.transform("kept", lambda k: F.struct(k["slot"].alias("slot"), k["shard"].alias("shard")))
    return one.select(F.inline(F.concat(stayed, placed)))


def sharded(docs: DataFrame, folder: str, shards: int, slots: int = SLOTS, doc_id: str = "doc_id",
            text: str = "text") -> DataFrame:
    """Every document with its shard, and its place there.

    Records are hashed into a fixed number of slots, by id and text, so that
    rows without an id or with a repeated one spread as well.  Slots, not
    records, belong to shards: ``folder`` keeps all versions of that map.  The
    newest is edited to even out the bytes per slot found in ``docs``, and
    stored as the next one.  A record's size is its text's bytes in UTF-8 and
    8 more; null texts have none.  A single text larger than a shard's equal
    share makes its shard the largest.

    Places count from 0 without a gap: a slot's rows stand together, after
    those of the shard's earlier slots.  Rows equal in id and text take places
    next to each other.  Returns doc_id, size, text_crc32, shard, place,
    virtual_slot and map_version.
    """
    spark, content = docs.sparkSession, F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(doc_id), content), F.lit(slots)).cast("int").alias("slot")), "sharding")
    loads = rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    current = latest_map(spark, folder) if table_bytes(spark, folder) else first_map(spark, shards, slots)
    version = save_map(rebalanced(current, loads.select("slot", "bytes"), shards), folder)

    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = latest_map(spark, folder).join(loads, "slot").select(
        "slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    at = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    # one row per slot: a broadcast of fixed size
    return rows.withColumn("at", at).join(F.broadcast(starts), "slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at") - 1).alias("place"),
        F.col("slot").alias("virtual_slot"), F.lit(version).alias("map_version"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in 24 shards of near-equal bytes; ``slot`` is a document's place in its shard."""
    rows = sharded(documents(spark, data_dir), run_folder(spark, "shard-maps"), shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")

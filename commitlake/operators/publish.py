"""Publishing harvested commit documents to the raw topic.

With a broker, the Kafka sink assigns partitions and offsets.  With a
folder topic, records are spread over the topic's existing partitions by a
hash of their harvest position, and each partition's new offsets continue
after its highest existing offset with no gap or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def partition_heads(records: DataFrame, topic: str) -> list[tuple[int, int]]:
    """(partition, highest offset) of each partition of a topic.

    This is topic metadata - one row per partition - as a broker would report it.
    """
    rows = records.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("head")).collect()
    return sorted((int(r["partition"]), int(r["head"])) for r in rows)


def records_to_publish(spark: SparkSession, docs: DataFrame, heads: list[tuple[int, int]], topic: str,
                       order_cols=("org", "page", "pos")) -> DataFrame:
    """Topic records for harvested documents: null key, body bytes as value.

    ``docs`` needs ``body`` and ``order_cols``; the records keep those columns
    for tracing.  Partitions come from ``heads``; the per-partition numbering
    only orders that partition's new records, never a whole topic.
    """
    if not heads:
        heads = [(0, -1)]
    slots = spark.createDataFrame([(i, p, h) for i, (p, h) in enumerate(heads)], "slot int, partition int, head long")
    keyed = docs.withColumn("slot", F.pmod(F.xxhash64(*order_cols), F.lit(len(heads))).cast("int"))
    # the slot table has one row per topic partition: a bounded broadcast
    placed = keyed.join(F.broadcast(slots), "slot")
    w = Window.partitionBy("partition").orderBy(*order_cols)
    return placed.select(
        *order_cols,
        F.lit(None).cast("binary").alias("key"),
        F.encode("body", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int"),
        (F.col("head") + F.row_number().over(w)).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def append_to_folder_topic(records: DataFrame, path: str) -> None:
    records.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType").write.mode(
        "append").parquet(path)

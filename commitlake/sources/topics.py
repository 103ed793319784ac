"""Topics: Kafka in deployment, a folder of topic records where no broker exists.

Both transports deliver the same row shape (key, value, topic, partition,
offset, timestamp, timestampType), so every job downstream is unaware of
which one feeds it.  A folder topic is a Parquet dataset of such rows; new
files appended to it become new micro-batches of a stream reading it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.schemas import TOPIC_RECORD
from commitlake.sources.tables import stream_glob

# Columns a topic sink accepts (the Kafka sink's write schema).
SINK_COLUMNS = ["key", "value", "topic", "headers", "partition"]


@dataclass
class KafkaTopics:
    """Kafka topics on a broker; options pass through to Spark's Kafka source and sink, or another ``connector``."""

    bootstrap_servers: str
    topics: list[str]
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def source_options(self, starting_offsets: str = "earliest") -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        opts.update(self.options)
        return opts

    def read_stream(self, spark: SparkSession, starting_offsets: str = "earliest") -> DataFrame:
        return spark.readStream.format(self.connector).options(**self.source_options(starting_offsets)).load()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.connector).options(**self.source_options()).load()

    def sink_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        opts.update(self.options)
        return opts

    def write(self, records: DataFrame, topic: str | None = None) -> None:
        """Append records in one batch, to ``topic`` or to the one that each record's topic column names."""
        sink_rows(records, topic).write.format(self.connector).mode("append").options(**self.sink_options()).save()


def sink_rows(records: DataFrame, topic: str | None = None) -> DataFrame:
    """The columns of ``records`` that a broker takes; it assigns offsets, and partitions where none are given."""
    rows = records.withColumn("topic", F.lit(topic)) if topic else records
    return rows.select(*(c for c in SINK_COLUMNS if c in rows.columns))


@dataclass
class FolderTopics:
    """Topic records stored as Parquet under one or more paths.

    ``paths`` may name a folder or a single Parquet file; a stream lists
    each path and unions them, starting from the earliest record.
    """

    paths: list[str]

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        streams = []
        for p in self.paths:
            reader = spark.readStream.schema(TOPIC_RECORD)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            streams.append(reader.parquet(stream_glob(p)).select(*TOPIC_RECORD.fieldNames()))
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s)
        return out

    def read(self, spark: SparkSession) -> DataFrame:
        frames = [spark.read.schema(TOPIC_RECORD).parquet(p).select(*TOPIC_RECORD.fieldNames()) for p in self.paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def with_source_header(df: DataFrame) -> DataFrame:
    """Adds a ``headers`` column naming the source record's coordinates.

    Downstream consumers can trace a derived record back to its raw record.
    """
    coord = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return df.withColumn("headers", F.array(F.struct(F.lit("source").alias("key"), F.encode(coord, "UTF-8").alias("value"))))


def header_value(headers, name: str):
    """Text of the first header called ``name``."""
    hit = F.filter(headers, lambda h: h["key"] == name)
    return F.decode(F.try_element_at(hit, F.lit(1))["value"], "UTF-8")


def source_coordinates(headers) -> list:
    """Columns source_topic, source_partition and source_offset from the ``source`` header."""
    parts = F.split(header_value(headers, "source"), "/")
    return [F.get(parts, F.lit(0)).alias("source_topic"), F.get(parts, F.lit(1)).cast("int").alias("source_partition"),
            F.get(parts, F.lit(2)).cast("long").alias("source_offset")]


def write_topic_stream(df: DataFrame, sink, topic: str, checkpoint: str, query_name: str | None = None):
    """Start a streaming query appending records (value, optional key/headers) to a topic.

    ``sink`` is a KafkaTopics (the broker assigns partitions and offsets) or a
    folder path (Parquet file sink, exactly-once through its commit log).
    """
    out = sink_rows(df, topic)
    w = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if isinstance(sink, KafkaTopics):
        return w.format(sink.connector).options(**sink.sink_options())
    return w.format("parquet").option("path", sink)

"""Topic transports: Kafka options, folder topics and source headers."""


from commitlake.sources.tables import stream_glob
from commitlake.sources.topics import FolderTopics, KafkaTopics, header_value, with_source_header


def test_kafka_options():
    k = KafkaTopics("broker:9092", ["forge.commits.raw", "forge.commits.backfill"], {"maxOffsetsPerTrigger": "1000"})
    assert k.source_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "forge.commits.raw,forge.commits.backfill",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "1000",
    }
    assert k.sink_options()["kafka.bootstrap.servers"] == "broker:9092"


def test_single_file_glob(tmp_path):
    f = tmp_path / "t.parquet"
    f.write_bytes(b"x")
    assert stream_glob(str(f)) == str(f)[:-1] + "[t]"
    assert stream_glob(str(tmp_path)) == str(tmp_path)


def test_folder_topic_and_headers(spark, sf01):
    df = FolderTopics([f"{sf01}/commit_records.parquet"]).read(spark)
    assert df.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    r = with_source_header(df).select(header_value("headers", "source").alias("s"), "topic", "partition", "offset").first()
    assert r.s == f"{r.topic}/{r.partition}/{r.offset}"

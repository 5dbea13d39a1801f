"""The post topic, read in batch or as a stream.

A topic is either a Kafka topic (``kafka_servers`` and ``topic``) or, offline, a
Parquet folder holding the columns of a message-source read (``path`` with an
optional file name pattern).  Both give ``key, value, topic, partition, offset,
timestamp, timestampType``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from postflow.schemas import MESSAGE


@dataclass(frozen=True)
class TopicSource:
    path: str | None = None
    file_pattern: str | None = None
    kafka_servers: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.kafka_servers is not None


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Every message of the topic, earliest to latest offsets."""
    if source.is_kafka:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.kafka_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**source.options)
            .load()
        )
    reader = spark.read.schema(MESSAGE)
    if source.file_pattern:
        reader = reader.option("pathGlobFilter", source.file_pattern)
    return reader.parquet(source.path)


def stream_topic(
    spark: SparkSession,
    source: TopicSource,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream from its oldest message."""
    if source.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.kafka_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**source.options).load()
    reader = spark.readStream.schema(MESSAGE)
    if source.file_pattern:
        reader = reader.option("pathGlobFilter", source.file_pattern)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(source.path)

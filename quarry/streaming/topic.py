"""Message topics: subscribe to and publish string messages with the Kafka envelope.

Two transports share one interface:

* :class:`KafkaTopic` uses Spark's Kafka source and sink (the connector package must be
  on the classpath). Kafka assigns partitions and offsets; the stream checkpoint holds
  the read position, replacing a consumer group.
* :class:`FileTopic` keeps messages as Parquet files with the envelope columns (key,
  value, topic, partition, offset, timestamp, timestamp_type) under one folder. New
  files are new messages, so Spark's file stream source reads it incrementally and its
  checkpoint records which files were consumed. Spark's file sink writes it. Where a
  message's place matters, the job that publishes it derives partition and offset from
  its source, such as file and line.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

ENVELOPE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files under ``path``.

    ``glob`` restricts the files that belong to the topic by name (for a topic kept as a
    single file next to other tables).
    """

    path: str
    name: str = "topic"
    glob: str | None = None


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


Topic = FileTopic | KafkaTopic


def _file_reader(reader, topic: FileTopic):
    # Files that the sink did not commit are hidden by its log, which Spark finds by itself.
    reader = reader.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def subscribe(
    spark: SparkSession, topic: Topic, starting: str = "earliest", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the topic's messages with the envelope columns.

    ``starting`` applies to a fresh checkpoint only; a restarted query resumes from its
    checkpoint. A file topic is always read from its first file.
    """
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
        )
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())
    reader = _file_reader(spark.readStream, topic)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message currently in the topic, as a batch DataFrame."""
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())
    return _file_reader(spark.read, topic).parquet(topic.path)


def _position(messages: DataFrame) -> list[Column]:
    """Partition and offset as the frame gives them, NULL where it gives none."""
    kinds = {"partition": "int", "offset": "long"}
    return [(F.col(c) if c in messages.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]


def _key(messages: DataFrame) -> Column:
    return (F.col("key") if "key" in messages.columns else F.lit(None)).cast("string").alias("key")


def _envelope(messages: DataFrame, topic: FileTopic) -> DataFrame:
    return messages.select(
        _key(messages),
        F.col("value").cast("string").alias("value"),
        F.lit(topic.name).alias("topic"),
        *_position(messages),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )


def _kafka_writer(writer, topic: KafkaTopic):
    writer = writer.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers).option("topic", topic.name)
    for k, v in topic.options.items():
        writer = writer.option(k, v)
    return writer


def publish(messages: DataFrame, topic: Topic) -> None:
    """Publish every row of ``messages`` (a ``value`` column, optional ``key``) in one batch.

    A file topic is written whole, so its folder must not exist yet; messages without an
    ``offset`` column are numbered in the order of the frame. Later messages come by
    :func:`publish_stream`.
    """
    if isinstance(topic, KafkaTopic):
        _kafka_writer(messages.select(_key(messages), F.col("value").cast("string").alias("value")).write, topic).save()
        return
    if "offset" not in messages.columns:
        messages = messages.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    _envelope(messages, topic).write.mode("errorifexists").parquet(topic.path)


def publish_stream(
    messages: DataFrame, topic: Topic, checkpoint: str, available_now: bool = True, query_name: str | None = None
):
    """Publish a streaming DataFrame; returns the started ``StreamingQuery``.

    A file topic is written by Spark's file sink, whose log makes each micro-batch appear
    whole and once, to batch readers and to subscribers. One stream with one checkpoint
    feeds a file topic. ``partition`` and ``offset`` columns, if given, are kept.
    """
    if isinstance(topic, KafkaTopic):
        writer = _kafka_writer(messages.select(_key(messages), F.col("value").cast("string").alias("value")).writeStream, topic)
    elif topic.glob:
        raise ValueError("a topic selected by a file-name pattern is read-only; publish to a topic folder")
    else:
        writer = _envelope(messages, topic).writeStream.format("parquet").option("path", topic.path)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

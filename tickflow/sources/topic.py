"""The trade topic as a batch table, a stream, and a publish target.

A topic is read either from Kafka (``format('kafka')``) or, offline, from
Parquet files holding the same columns a Kafka source produces (``partition``,
``offset``, ``timestamp``, ``key``, ``value``, ...).  Both give the same
DataFrame shape, so every job downstream is written once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.messages import decode_utf8
from tickflow.tables import TOPIC_RECORD_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``kind='kafka'`` subscribes to ``topic`` on ``brokers`` from ``start``
    (``'latest'`` or ``'earliest'``, or a JSON offsets map); ``kind='files'``
    replays Parquet record files under ``folder`` whose names match ``glob``.
    ``min_partitions`` spreads each batch over at least that many tasks, so a
    busy topic partition is not parsed by a single task (Kafka splits offset
    ranges; a file replay is round-robined).
    """

    kind: str = "files"
    folder: str = ""
    glob: str = "*.parquet"
    brokers: str = ""
    topic: str = ""
    start: str = "earliest"
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)


def kafka_options(source: TopicSource) -> dict:
    """Reader options for a Kafka subscription with an explicit start position."""
    if not source.brokers or not source.topic:
        raise ValueError("a Kafka source needs brokers and a topic")
    opts = {
        "kafka.bootstrap.servers": source.brokers,
        "subscribe": source.topic,
        "startingOffsets": source.start,
        "failOnDataLoss": "true",
    }
    if source.min_partitions:
        opts["minPartitions"] = str(source.min_partitions)
    opts.update(source.options)
    return opts


KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13"


def _kafka(action):
    """Run a Kafka read or write, explaining a missing connector instead of a bare lookup failure."""
    try:
        return action()
    except Exception as err:
        if "kafka" in str(err).lower() and ("data source" in str(err).lower() or "DATA_SOURCE_NOT_FOUND" in str(err)):
            raise RuntimeError(
                f"the Kafka connector is not on the classpath; start Spark with --packages {KAFKA_PACKAGE}:<spark version>"
            ) from err
        raise


def read_records(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All records of the topic as a batch DataFrame."""
    if source.kind == "kafka":
        opts = kafka_options(source)
        opts.setdefault("endingOffsets", "latest")
        return _kafka(lambda: spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(TOPIC_RECORD_SCHEMA).option("pathGlobFilter", source.glob).parquet(source.folder)


def read_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame with the Kafka source's columns."""
    if source.kind == "kafka":
        return _kafka(lambda: spark.readStream.format("kafka").options(**kafka_options(source)).load())
    if source.start not in ("earliest",):
        raise ValueError("a file replay always starts at the earliest record")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    stream = reader.parquet(source.folder)
    return stream.repartition(source.min_partitions) if source.min_partitions else stream


def decoded(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the value as text (invalid UTF-8 replaced by U+FFFD)."""
    return records.select("partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("value"))


@dataclass(frozen=True)
class PublishTarget:
    """Where published records go: a Kafka topic, or a folder of Parquet files offline."""

    kind: str = "folder"
    path: str = ""
    brokers: str = ""
    topic: str = ""


def publish(records: DataFrame, target: PublishTarget) -> None:
    """Publish every record's value unchanged with a null key, in offset order within each source partition.

    Nothing is filtered, parsed or rewritten.  For Kafka, each source
    partition is sent by one task in offset order to the partition of the same number (a topic partition is a
    serial log), so the target topic needs at least as many partitions.  For a folder, records are range-partitioned by (partition,
    offset) and sorted, so file order followed by row order is offset order
    and no task holds more than its share of a hot partition.
    """
    if target.kind == "kafka":
        out = (
            records.repartition("partition")
            .sortWithinPartitions("partition", "offset")
            .select(F.lit(None).cast("binary").alias("key"), "value", "partition")
        )
        _kafka(
            lambda: out.write.format("kafka")
            .option("kafka.bootstrap.servers", target.brokers)
            .option("topic", target.topic)
            .save()
        )
        return
    out = (
        records.repartitionByRange("partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .select("partition", "offset", F.lit(None).cast("binary").alias("key"), "value")
    )
    out.write.mode("errorifexists").parquet(target.path)

"""Reading message envelopes straight from a broker.

The ingest stream needs envelopes shaped as ``schema.MESSAGE_SCHEMA``.  A
file capture (``landing.message_stream``) already has that shape; a
Kafka-compatible source is projected into it here.  Options are passed
through to Spark's own source; the per-batch cap maps to
``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_message_stream(spark: SparkSession, options: Mapping[str, str], max_messages_per_batch: int,
                         starting_offsets: str = "latest") -> DataFrame:
    """Streaming envelopes from a Kafka-compatible broker: body, partition,
    offset (as text and as sequence number), broker time and key."""
    raw = (spark.readStream.format("kafka").options(**options)
           .option("startingOffsets", starting_offsets)
           .option("maxOffsetsPerTrigger", str(max_messages_per_batch))
           .load())
    return raw.select(
        F.col("value").alias("body"),
        F.col("partition").alias("partition_id"),
        F.col("offset").cast("string").alias("offset"),
        F.col("offset").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("key").cast("string").alias("partition_key"),
    )

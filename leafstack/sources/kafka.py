"""Read Kafka messages into the ``raw_messages`` schema. Requires Spark's ``spark-sql-kafka`` package."""

from pyspark.sql import DataFrame, SparkSession

SERVERS_SETTING = "spark.leafstack.kafka.servers"
STARTING_OFFSETS_SETTING = "spark.leafstack.kafka.startingOffsets"
BATCH_MESSAGES_SETTING = "spark.leafstack.kafka.maxMessagesPerBatch"


def to_raw_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``raw_messages``. IDs combine partition and offset, so they are stable on replay."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "topic",
        "timestamp AS received_at",
        "make_valid_utf8(string(key)) AS message_key",
        "make_valid_utf8(string(value)) AS payload",
    )


def subscribe(spark: SparkSession, topic: str) -> DataFrame:
    """Read a topic as a stream. The starting offsets are ignored once the stream has a checkpoint."""
    options = {
        "kafka.bootstrap.servers": spark.conf.get(SERVERS_SETTING),
        "subscribe": topic,
        "startingOffsets": spark.conf.get(STARTING_OFFSETS_SETTING, "earliest"),
        "maxOffsetsPerTrigger": spark.conf.get(BATCH_MESSAGES_SETTING, "100000000"),
    }
    return to_raw_messages(spark.readStream.format("kafka").options(**options).load())

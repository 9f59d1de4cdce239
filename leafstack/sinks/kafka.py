"""Kafka sink for rows that a stream appends to a table. Requires Spark's ``spark-sql-kafka`` package."""

from pyspark.sql import DataFrame

from leafstack.sources.kafka import SERVERS_SETTING

TOPIC_SETTING_PREFIX = "spark.leafstack.kafka.publish."


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON value, keyed by its first column so that consumers can deduplicate."""
    return df.selectExpr(
        f"string(`{df.columns[0]}`) AS key", "to_json(struct(*)) AS value"
    )


def publish_if_configured(df: DataFrame, table_name: str) -> None:
    """Publish ``df`` to the topic in ``spark.leafstack.kafka.publish.<table_name>``, if set (at-least-once delivery)."""
    conf = df.sparkSession.conf
    if topic := conf.get(TOPIC_SETTING_PREFIX + table_name, None):
        options = {"kafka.bootstrap.servers": conf.get(SERVERS_SETTING), "topic": topic}
        to_kafka_records(df).write.format("kafka").options(**options).save()

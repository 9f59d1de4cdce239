"""Tests for table storage, scratch directories and connectors."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leafstack.operators.evaluation import materialise
from leafstack.sinks.kafka import to_kafka_records
from leafstack.sinks.table import MicroBatch
from leafstack.sources.files import DROP_ROOT_SETTING
from leafstack.sources.kafka import to_raw_messages
from leafstack.sources.schemas import get_column_types
from leafstack.sources.tables import read_dropped_files, create_literal_df
from leafstack.streaming.drop_folders import drop_folder_routing_stream
from tests.building import NOON, values


def parts(spark, *rows):
    return create_literal_df(spark, rows, "part string, amount bigint")


def test_micro_batch_append_is_idempotent_and_rejects_checkpoint_reset(spark, output):
    table = output.table("log")
    for batch_id in (0, 0, 1, 1):
        table.append(parts(spark, ("a", batch_id)), MicroBatch("stream", batch_id))
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.append(parts(spark, ("a", 0)), MicroBatch("stream", 0))
    table.append(parts(spark, ("a", 7)), MicroBatch("other", 0))
    assert values(table.read(), "amount") == [0, 1, 7]


def test_failed_write_leaves_table_unchanged(spark, output):
    table = output.table("state")
    table.replace(parts(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr(
                "'b' AS part", "if(id = 8, raise_error('disk full'), id) AS amount"
            )
        )
    assert values(table.read(), "part", "amount") == [("a", 1)]


def test_merge_rewrites_only_affected_partitions_and_retains_old_files(spark, output):
    table = output.table("totals", partition_by="part")
    table.replace(parts(spark, ("a/b: c", 1), ("calm", 2)))
    affected_dir, unaffected_dir = table.folders()
    table.merge(
        parts(spark, ("a/b: c", 10)),
        lambda df: df.groupBy("part").agg(F.sum("amount").alias("amount")),
    )
    assert values(table.read(), "part", "amount") == [("a/b: c", 11), ("calm", 2)]
    assert unaffected_dir in table.folders()
    assert table.superseded_folders() == [affected_dir]
    assert Path(affected_dir).is_dir()


def test_replace_partitions_clears_listed_partition_with_no_new_rows(spark, output):
    table = output.table("days", partition_by="part")
    table.replace(parts(spark, ("a", 1)))
    table.replace_partitions(parts(spark), also=["a"])
    assert table.read().collect() == []
    assert table.read().columns == ["part", "amount"]


@pytest.mark.parametrize(("partition_by", "folders"), [("part", 2), (None, 1)])
def test_compaction_preserves_rows_and_micro_batch_idempotency(
    spark, output, partition_by, folders
):
    table = output.table("log", partition_by, "json")
    for batch_id, partition in enumerate("aab"):
        table.append(
            parts(spark, (partition, batch_id)), MicroBatch("stream", batch_id)
        )
    output.table("log").compact()
    table.append(parts(spark, ("b", 2)), MicroBatch("stream", 2))
    assert (values(table.read(), "amount"), len(table.folders())) == (
        [0, 1, 2],
        folders,
    )


def test_json_table_round_trip_is_lossless(spark, output):
    row = (NOON.replace(microsecond=123_456), 0.1 + 0.2, "", None)
    df = create_literal_df(
        spark, [row], "time timestamp, amount double, empty string, missing string"
    )
    assert tuple(output.store("published", df, file_format="json").first()) == row


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_kafka_record_round_trip_preserves_rows(spark):
    sent_df = to_kafka_records(parts(spark, ("Thaï", 5)))
    received_df = sent_df.selectExpr(
        "binary(key) key",
        "binary(value) value",
        "'grades' topic",
        "2 partition",
        "9L offset",
        "now() timestamp",
    )
    raw_messages_df = to_raw_messages(received_df)
    assert dict(raw_messages_df.dtypes) == get_column_types("raw_messages")
    message = raw_messages_df.first()
    assert (message.message_id, message.message_key) == (2 * 2**48 + 9, "Thaï")
    assert json.loads(message.payload) == {"part": "Thaï", "amount": 5}


def test_drop_folders_are_read_with_landing_files_schema(
    spark, data, output, configure
):
    configure({DROP_ROOT_SETTING: data})
    (data / "recipes").mkdir()
    (data / "recipes" / "two + more.json").write_text(
        '[{"recipe_id": "é"}, {}]', encoding="utf-8"
    )
    (data / "recipes" / ".hidden.json").write_text("{}")
    files_df = read_dropped_files(spark, "unused", "recipes")
    assert dict(files_df.dtypes) == get_column_types("landing_files")
    assert values(files_df, "file_name", "file_text") == [
        ("two + more.json", '[{"recipe_id": "é"}, {}]')
    ]

    drop_folder_routing_stream(spark, "unused", output_dir=output.folder)
    (data / "recipes" / "later.csv").write_text("a\n\nb\nc")
    routed_df = drop_folder_routing_stream(spark, "unused", output_dir=output.folder)
    assert values(routed_df, "folder", "route", "record_count") == [
        ("recipes", "csv", 3),
        ("recipes", "json", 2),
    ]

"""Flatten crop encyclopaedia responses into a catalog table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from leafstack.functions.parsing import parse_json_number_sql
from leafstack.jobs import job
from leafstack.operators.evaluation import cached
from leafstack.operators.joins import null_safe_lookup_join
from leafstack.operators.picking import get_last_per_key
from leafstack.sinks.output import Output
from leafstack.sources.json_text import documents
from leafstack.sources.tables import read_successful_responses

ENTRY_SCHEMA = """
    suitability string,
    data struct<
        attributes struct<name string, binomial_name string, height string, tags_array array<string>>,
        relationships struct<companions struct<data array<struct<id string>>>>>
"""


def get_latest_crop_entries(responses: DataFrame) -> DataFrame:
    """Parse the responses and return the latest entry for each crop."""
    entries = documents(
        responses.filter("subject_id IS NOT NULL"), "body", ENTRY_SCHEMA
    ).selectExpr(
        "subject_id AS crop_id",
        "coalesce(doc.data.attributes.name, 'Unknown') AS crop_name",
        "doc.data.attributes.binomial_name",
        f"{parse_json_number_sql('doc.data.attributes.height')} AS height",
        "coalesce(doc.data.attributes.tags_array, array()) AS tags",
        "coalesce(filter(doc.data.relationships.companions.data.id, id -> id != ''), array()) AS companions",
        "doc.suitability",
        "fetched_at",
        "fetch_id",
    )
    return get_last_per_key(entries, ["crop_id"], ["fetched_at", "fetch_id"]).drop(
        "fetched_at", "fetch_id"
    )


def with_peer_counts(crops: DataFrame) -> DataFrame:
    """Add ``crops_alike``, the number of crops with the same indoor suitability rating."""
    peer_counts = crops.groupBy("suitability").agg(count("*").alias("crops_alike"))
    return null_safe_lookup_join(crops, peer_counts, ["suitability"])


@job
def crop_catalog_flatten(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the flattened crop catalog, with companion plants and suitability counts."""
    with cached(
        get_latest_crop_entries(
            read_successful_responses(spark, data_dir, "crop_catalog")
        )
    ) as crops:
        return Output(spark, output_dir).store("crop_catalog", with_peer_counts(crops))

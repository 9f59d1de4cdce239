"""Routing of files that arrive in the drop folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, when

from leafstack.functions.basics import first_match
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.sinks.output import Output
from leafstack.sources.csv_text import split_non_empty_lines
from leafstack.sources.json_text import parse_json_variant
from leafstack.sources.tables import stream_dropped_files
from leafstack.streaming.runner import build_append_query, run_streams


def route_files(files: DataFrame) -> DataFrame:
    """Assign each non-hidden file a ``route`` by extension, and a ``record_count`` if it can be parsed."""
    route = first_match(
        (
            (col("file_name").endswith(f".{extension}"), extension)
            for extension in ("json", "csv")
        ),
        "unknown",
    )
    routed_df = files.filter("file_name NOT LIKE '.%'").withColumn("route", route)
    parsed_df = with_columns_once(
        routed_df, _json=when(expr("route = 'json'"), parse_json_variant("file_text"))
    )
    json_record_count = expr("""
        coalesce(
            array_size(try_cast(_json AS array<variant>)),
            if(try_cast(_json AS map<string, variant>) IS NOT NULL, 1, NULL))
    """)
    csv_line_count = coalesce(array_size(split_non_empty_lines("file_text")), lit(0))
    record_count = when(expr("route = 'csv'"), csv_line_count).otherwise(
        json_record_count
    )
    return parsed_df.withColumn("record_count", record_count.cast("bigint")).drop(
        "_json"
    )


@job
def drop_folder_routing_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each dropped file and its content exactly once, partitioned by route (json, csv or unknown)."""
    output = Output(spark, output_dir)
    routed_table = output.table("routed_files", partition_by="route")
    run_streams(
        output,
        build_append_query(
            route_files(stream_dropped_files(spark, data_dir)), routed_table
        ),
    )
    return routed_table.read().select(
        "file_id", "folder", "file_name", "route", "record_count"
    )

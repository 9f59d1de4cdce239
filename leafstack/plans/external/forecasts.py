"""Parse the parallel arrays in weather API responses and estimate crop water demand from them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, posexplode, to_date

from leafstack.functions.agronomy import crop_coefficient
from leafstack.functions.basics import alias_columns, year_month
from leafstack.functions.parsing import parse_json_number, cast_text
from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.operators.picking import get_last_per_key
from leafstack.sinks.output import Output
from leafstack.sources.json_text import documents
from leafstack.sources.tables import read_successful_responses, read_table

# Output column -> source array field in the API response.
HOURLY_MEASURES = {
    "temp_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "wind_speed": "wind_speed_10m",
    "solar_radiation": "shortwave_radiation",
}
DAILY_MEASURES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation_mm": "precipitation_sum",
    "et0_mm": "et0_fao_evapotranspiration",
}
_RECENCY_COLUMNS = ("fetched_at", "fetch_id", "position")


def _parse_observations(
    responses: DataFrame,
    section: str,
    measures: Mapping[str, str],
    time_col: str,
    time_type: str,
) -> DataFrame:
    fields_ddl = ", ".join(f"{field} array<string>" for field in measures.values())
    schema = f"{section} struct<time array<string>, {fields_ddl}>"
    parsed = documents(responses.filter("subject_id IS NOT NULL"), "body", schema)
    # arrays_zip pads shorter arrays with nulls but returns null if any input is null, so default to empty arrays.
    arrays = (
        expr(f"coalesce(doc.{section}.{field}, array()) AS {name}")
        for name, field in measures.items()
    )
    entries = arrays_zip(col(f"doc.{section}.time").alias("time"), *arrays)
    columns = {time_col: cast_text("entry.time", time_type)} | {
        name: parse_json_number(f"entry.{name}") for name in measures
    }
    return (
        parsed.select(
            "subject_id",
            "fetched_at",
            "fetch_id",
            posexplode(entries).alias("position", "entry"),
        )
        .select(*alias_columns(farm_id="subject_id", **columns), *_RECENCY_COLUMNS)
        .filter(col(time_col).isNotNull())
    )


def parse_hourly_observations(responses: DataFrame) -> DataFrame:
    """Explode each response into hourly rows. Overlapping responses can produce duplicates per farm and hour."""
    return _parse_observations(
        responses, "hourly", HOURLY_MEASURES, "observed_at", "timestamp"
    )


def parse_daily_observations(responses: DataFrame) -> DataFrame:
    """Explode each response into daily rows."""
    return _parse_observations(
        responses, "daily", DAILY_MEASURES, "weather_date", "date"
    )


def _upsert_latest(
    output: Output, name: str, observations: DataFrame, time_col: str
) -> DataFrame:
    def deduplicate(df: DataFrame) -> DataFrame:
        return get_last_per_key(
            df, ["year_month", "farm_id", time_col], _RECENCY_COLUMNS
        )

    table = output.table(name, partition_by="year_month")
    table.merge(
        deduplicate(observations.withColumn("year_month", year_month(time_col))),
        deduplicate,
    )
    return table.read()


def estimate_water_demand(telemetry: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate each batch's daily water demand as its crop coefficient times the farm's latest ET0 for that day."""
    observations = parse_daily_observations(responses).filter("et0_mm IS NOT NULL")
    daily_et0 = observations.selectExpr(
        "farm_id", "weather_date AS report_date", "et0_mm", *_RECENCY_COLUMNS
    )
    evapotranspiration = get_last_per_key(
        daily_et0, ["farm_id", "report_date"], _RECENCY_COLUMNS
    )
    batch_days = (
        telemetry.filter("batch_id IS NOT NULL AND days_since_planting IS NOT NULL")
        .groupBy("farm_id", "batch_id", to_date("event_ts").alias("report_date"))
        .agg(F.max("days_since_planting").alias("age_days"))
        .withColumn("kc", crop_coefficient(col("age_days")))
    )
    return lookup_join(
        batch_days, evapotranspiration, ["farm_id", "report_date"]
    ).selectExpr(*batch_days.columns, "et0_mm", "kc * et0_mm AS water_need_mm")


@job
def weather_hourly_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert hourly weather observations, keeping the latest record per farm and hour."""
    observations = parse_hourly_observations(
        read_successful_responses(spark, data_dir, "weather_api", since)
    )
    merged = _upsert_latest(
        Output(spark, output_dir), "farm_weather_hourly", observations, "observed_at"
    )
    return merged.select("farm_id", "observed_at", "fetch_id", *HOURLY_MEASURES)


@job
def weather_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert daily weather observations, keeping the latest record per farm and day."""
    observations = parse_daily_observations(
        read_successful_responses(spark, data_dir, "weather_api", since)
    )
    merged = _upsert_latest(
        Output(spark, output_dir), "farm_weather_daily", observations, "weather_date"
    )
    return merged.select("farm_id", "weather_date", "fetch_id", *DAILY_MEASURES)


@job
def crop_water_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's daily water demand from its age and the weather at its farm."""
    return estimate_water_demand(
        read_table(spark, data_dir, "telemetry"),
        read_successful_responses(spark, data_dir, "weather_api"),
    )

"""Grid energy mix, carbon intensity and outdoor air quality metrics parsed from API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr, get, lit

from leafstack.functions.basics import alias_columns, translate
from leafstack.functions.parsing import parse_json_number, parse_json_number_sql
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.sources.json_text import documents
from leafstack.sources.tables import read_successful_responses

GRID_MIX_SCHEMA = """
    actual_generations_per_production_type array<struct<production_type string, values array<struct<value string>>>>
"""
CARBON_SCHEMA = "zones map<string, struct<carbonIntensity string>>"
AIR_QUALITY_SCHEMA = "results array<struct<parameter string, value string>>"

PRODUCTION_FAMILIES = {
    "renewable": ("WIND", "SOLAR", "HYDRAULIC", "BIOENERGY"),
    "nuclear": ("NUCLEAR",),
    "fossil": ("GAS", "COAL", "OIL"),
}
AIR_RATINGS = ["good", "moderate", "poor", "very_poor"]
# Inclusive upper bounds in µg/m³ for each pollutant's good, moderate and poor ratings.
POLLUTANT_LIMITS = {
    "pm25": [15, 35, 55],
    "pm10": [45, 75, 100],
    "no2": [40, 100, 200],
    "o3": [60, 100, 140],
}


def compute_energy_mix(responses: DataFrame) -> DataFrame:
    """Compute total generation and production family shares per response, using each type's latest value."""
    latest_mw_sql = parse_json_number_sql("try_element_at(plant.values, -1).value")
    generation_by_type = expr(f"""
        transform(doc.actual_generations_per_production_type,
            plant -> struct(plant.production_type AS kind, coalesce({latest_mw_sql}, 0) AS mw))
    """)

    def sum_mw_sql(condition: str) -> str:
        return f"aggregate(outputs, 0D, (so_far, output) -> so_far + if({condition}, output.mw, 0))"

    family_totals = {
        name: sum_mw_sql(f"output.kind IN ({', '.join(map(repr, production_types))})")
        for name, production_types in PRODUCTION_FAMILIES.items()
    }
    return (
        with_columns_once(
            documents(responses, "body", GRID_MIX_SCHEMA), outputs=generation_by_type
        )
        .select(
            "fetch_id",
            "subject_id",
            *alias_columns(total=sum_mw_sql("true"), **family_totals),
        )
        .selectExpr(
            "fetch_id",
            "subject_id AS region",
            "if(total > 0, total, 0) AS total_mw",
            *(
                f"if(total > 0, 100 * {name} / total, 0) AS {name}_pct"
                for name in family_totals
            ),
        )
    )


def parse_carbon_intensities(responses: DataFrame) -> DataFrame:
    """Return each grid zone's carbon intensity and band, with the response's mean and its lowest and highest zones."""
    zones = expr(f"""
        filter(
            transform(map_entries(doc.zones),
                zone -> struct({parse_json_number_sql("zone.value.carbonIntensity")} AS intensity, zone.key AS grid_zone)),
            zone -> zone.intensity != 0)
    """)
    summary_exprs = {
        "average_intensity": "try_divide(aggregate(zones, 0D, (so_far, zone) -> so_far + zone.intensity), size(zones))",
        "lowest_zone": "array_min(zones).grid_zone",
        "highest_zone": "array_min(transform(zones, zone -> struct(-zone.intensity, zone.grid_zone AS name))).name",
    }
    return (
        with_columns_once(documents(responses, "body", CARBON_SCHEMA), zones=zones)
        .select("fetch_id", "zones", *alias_columns(**summary_exprs))
        .selectExpr("*", "inline(zones)")
        .selectExpr(
            "fetch_id",
            "grid_zone",
            "intensity",
            "CASE WHEN intensity < 100 THEN 'LOW' WHEN intensity < 300 THEN 'MODERATE' ELSE 'HIGH' END AS band",
            "intensity > 500 AS consider_storage",
            *summary_exprs,
        )
    )


def air_quality(responses: DataFrame) -> DataFrame:
    """Summarize and rate each pollutant per response, using the worst rating as the overall rating."""
    measurements = (
        documents(responses, "body", AIR_QUALITY_SCHEMA)
        .selectExpr("fetch_id", "inline(doc.results)")
        .withColumn("value", parse_json_number("value"))
        .filter("parameter != '' AND value IS NOT NULL")
    )
    pollutant_stats = measurements.groupBy("fetch_id", "parameter").agg(
        *alias_columns(
            measurements="count(*)",
            avg_value="avg(value)",
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    limits = translate(
        "parameter", {name: lit(bounds) for name, bounds in POLLUTANT_LIMITS.items()}
    )
    exceeded_count = array_size(
        F.filter(limits, lambda limit: F.round("avg_value", 9) > limit)
    )
    max_exceeded_count = F.max("exceeded").over(Window.partitionBy("fetch_id"))
    ratings = {
        "quality": coalesce(get(lit(AIR_RATINGS), "exceeded"), lit("unknown")),
        "overall_quality": get(lit(AIR_RATINGS), coalesce(max_exceeded_count, lit(0))),
    }
    return (
        pollutant_stats.withColumn("exceeded", exceeded_count)
        .withColumns(ratings)
        .drop("exceeded")
    )


@job
def energy_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable, nuclear and fossil generation shares for each grid mix response."""
    return compute_energy_mix(read_successful_responses(spark, data_dir, "grid_mix"))


@job
def carbon_intensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grid zones by carbon intensity to help decide where and when to run heavy loads."""
    return parse_carbon_intensities(
        read_successful_responses(spark, data_dir, "grid_carbon")
    )


@job
def air_quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate outdoor air quality per pollutant and overall."""
    return air_quality(read_successful_responses(spark, data_dir, "air_quality"))

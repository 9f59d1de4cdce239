"""Predict quality grades and days to harvest for incoming reports."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leafstack.functions.basics import (
    date_after_days,
    alias_columns,
    fill_null_or_zero,
    year_month,
)
from leafstack.jobs import job
from leafstack.plans.learning.quality import predict_grades
from leafstack.sinks.output import Output
from leafstack.sources.tables import stream_table
from leafstack.streaming.runner import (
    build_append_query,
    build_fan_out_query,
    run_streams,
)
from leafstack.vocabulary import TARGET_WEIGHT_G

# Inputs stored with each grade: output column -> (telemetry column, default for null or 0).
_GRADING_INPUTS = {
    "health_score_input": ("health_score", 0.5),
    "air_temp": ("air_temp_internal", 22.0),
    "vpd": ("vapor_pressure_deficit", 1.0),
    "dli": ("light_dli_accumulated", 14.0),
    "ec": ("nutrient_solution_ec", 1.8),
    "days_since_planting": ("days_since_planting", 20),
}
_GRADE_BY_HEALTH = """
    CASE WHEN health_score > 0.85 THEN 'PREMIUM' WHEN health_score > 0.6 THEN 'STANDARD' ELSE 'REJECT' END"""


def grade_reports(
    telemetry: DataFrame, model: PipelineModel | None = None
) -> DataFrame:
    """Predict each report's quality grade. Without a model, use the health score and leave ``confidence`` null."""
    if model is None:
        graded = telemetry.select(
            "*",
            *alias_columns(predicted_grade=_GRADE_BY_HEALTH, confidence="double(NULL)"),
        )
    else:
        graded = predict_grades(telemetry, model)
    return graded.select(
        "record_id",
        "event_ts",
        *alias_columns(
            batch_id="coalesce(batch_id, 'UNKNOWN')",
            predicted_quality_grade="predicted_grade",
            confidence="confidence",
            **{
                name: fill_null_or_zero(*input_spec)
                for name, input_spec in _GRADING_INPUTS.items()
            },
        ),
    )


@job
def quality_grading_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Grade incoming reports, store each grade with its inputs and publish it as JSON.

    ``model_path`` points to a model saved by ``quality_model_training``, used instead of the health score rule.
    """
    output = Output(spark, output_dir)
    model = PipelineModel.load(model_path) if model_path else None
    grades_table = output.table("quality_classifications", partition_by="year_month")
    routes = {
        grades_table: lambda df: df.withColumn("year_month", year_month("event_ts")),
        output.table("quality_grade_messages", file_format="json"): lambda df: df.drop(
            *_GRADING_INPUTS
        ),
    }
    graded = grade_reports(stream_table(spark, data_dir, "telemetry"), model)
    run_streams(output, build_fan_out_query(graded, "quality_grades", routes))
    return grades_table.read().drop("event_ts", "year_month", "confidence")


def harvest_countdowns(telemetry: DataFrame) -> DataFrame:
    """Estimate days to target weight for each biomass report at its current growth rate, floored at 0.1 g/day."""
    remaining_g = (
        f"coalesce(target_harvest_weight, {TARGET_WEIGHT_G}) - fresh_biomass_est"
    )
    return (
        telemetry.filter("fresh_biomass_est IS NOT NULL")
        .withColumn("growth_rate", expr("greatest(biomass_accumulation_daily, 0.1)"))
        .withColumn(
            "days_remaining", expr(f"greatest(({remaining_g}) / growth_rate, 0)")
        )
        .withColumn(
            "predicted_harvest_date", date_after_days("event_ts", "days_remaining")
        )
        .select(
            "record_id",
            "rack_id",
            "batch_id",
            "growth_rate",
            "days_remaining",
            "predicted_harvest_date",
        )
    )


@job
def harvest_countdown_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a harvest countdown as JSON for each incoming biomass report."""
    output = Output(spark, output_dir)
    table = output.table("harvest_countdowns", file_format="json")
    run_streams(
        output,
        build_append_query(
            harvest_countdowns(stream_table(spark, data_dir, "telemetry")), table
        ),
    )
    return table.read()

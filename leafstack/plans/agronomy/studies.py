"""Comparative analyses across varieties, racks, batches and hours of the day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    date_trunc,
    expr,
    hour,
    to_date,
    unix_date,
    unix_seconds,
)

from leafstack.functions.aggregates import correlation, mean_aggs
from leafstack.functions.basics import TOLERANCE, snap_to_zero, alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.operators.scans import RunningAggregates, running_max, total
from leafstack.operators.series import Series
from leafstack.sources.tables import read_table

# Output column -> (explanatory variable, response variable).
HYPOTHESES = {
    "r_light_growth": ("light_dli_accumulated", "fresh_biomass_est"),
    "r_temp_quality": ("air_temp_internal", "essential_oil_yield"),
    "r_co2_speed": ("co2_level_ambient", "relative_growth_rate"),
    "r_k_stomata": ("nutrient_k_potassium", "stomatal_conductance"),
}
STUDY_PERIOD = timedelta(days=30)


def _filter_study_reports(telemetry_df: DataFrame, as_of: datetime | None) -> DataFrame:
    now = resolve_as_of(telemetry_df, "event_ts", as_of)
    return filter_lookback(
        telemetry_df.filter("data_integrity_flag = 0"), "event_ts", STUDY_PERIOD, now
    )


def hypothesis_tests(
    telemetry_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute each hypothesis's correlation per variety, and classify the light-growth correlation by strength."""
    return (
        _filter_study_reports(telemetry_df, as_of)
        .groupBy("species_variety")
        .agg(
            *alias_columns(
                **{name: correlation(*pair) for name, pair in HYPOTHESES.items()},
                sample_size="count(*)",
            )
        )
        .selectExpr(
            "*",
            "sample_size >= 100 AS significant",
            """CASE WHEN abs(r_light_growth) > 0.8 THEN 'STRONG_LINK'
                    WHEN abs(r_light_growth) > 0.5 THEN 'MODERATE_LINK'
                    ELSE 'NO_LINK'
               END AS conclusion""",
        )
    )


def rack_comparison(
    telemetry_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute each rack's mean biomass and 95% confidence interval, and compare racks of the same variety.

    Racks whose intervals lie entirely below or above are counted with a sweep line, avoiding pairwise comparisons.
    With a variety's interval endpoints sorted, the running count of upper bounds at a rack's lower bound is the
    number of racks below it. The same sweep over the negated endpoints gives the number above it.
    """
    margin_sql = "1.96 * stddev_pop(fresh_biomass_est) / sqrt(count(*))"
    aggs = alias_columns(
        sample_size="count(*)",
        avg_biomass="avg(fresh_biomass_est)",
        var_biomass="var_pop(fresh_biomass_est)",
        std_biomass="stddev_pop(fresh_biomass_est)",
        ci_lower=f"avg(fresh_biomass_est) - {margin_sql}",
        ci_upper=f"avg(fresh_biomass_est) + {margin_sql}",
        avg_oil_yield="avg(essential_oil_yield)",
        performance_score="avg(fresh_biomass_est) * avg(essential_oil_yield)",
    )
    biomass_df = _filter_study_reports(telemetry_df, as_of).filter(
        "fresh_biomass_est IS NOT NULL"
    )
    rack_stats_df = materialise(
        biomass_df.groupBy("rack_id", "species_variety").agg(*aggs)
    )
    endpoints_df = rack_stats_df.selectExpr(
        "*",
        "hash(rack_id) AS tie",
        f"""stack(4,
            'below', ci_upper, 1, 'below', ci_lower - {TOLERANCE}, 0,
            'above', -ci_lower, 1, 'above', -ci_upper - {TOLERANCE}, 0) AS (side, point, counts)""",
    )
    return (
        Series(
            ["species_variety", "side"], ["point", "counts", "tie"], like=endpoints_df
        )
        .scan(endpoints_df, RunningAggregates(passed=total("counts")))
        .filter("counts = 0")
        .groupBy(*rack_stats_df.columns)
        .agg(
            *alias_columns(
                racks_beaten="max(passed) FILTER (WHERE side = 'below')",
                beaten_by="max(passed) FILTER (WHERE side = 'above')",
            )
        )
    )


def batch_yields(harvests_df: DataFrame) -> DataFrame:
    """Compute the mean yield per plant, ``yield_g``, for each batch with a recorded yield."""
    valid_df = harvests_df.filter("batch_id IS NOT NULL AND actual_yield_g IS NOT NULL")
    return valid_df.groupBy("batch_id").agg(avg("actual_yield_g").alias("yield_g"))


def efficient_frontier(telemetry_df: DataFrame, harvests_df: DataFrame) -> DataFrame:
    """Compute each harvested batch's yield and energy use, and flag the batches on the Pareto frontier.

    In ascending order of energy use, a batch is on the frontier if and only if its (yield, -energy) pair equals
    the running maximum.
    """
    valid_df = telemetry_df.filter(
        "data_integrity_flag = 0 AND energy_footprint_hourly IS NOT NULL"
    )
    energy_df = valid_df.groupBy("batch_id").agg(
        avg("energy_footprint_hourly").alias("energy_kwh")
    )
    batches_df = materialise(
        batch_yields(harvests_df)
        .join(energy_df, "batch_id")
        .selectExpr(
            "*", "round(energy_kwh, 9) AS cost", "-round(yield_g, 9) AS shortfall"
        )
    )
    objectives_sql = "struct(-shortfall AS harvest, -cost AS thrift)"
    return (
        Series([], ["cost", "shortfall", "batch_id"], like=batches_df)
        .scan(batches_df, RunningAggregates(best=running_max(objectives_sql)))
        .selectExpr(
            "batch_id",
            "yield_g",
            "energy_kwh",
            f"best = {objectives_sql} AS on_frontier",
        )
    )


def health_trend(telemetry_df: DataFrame) -> DataFrame:
    """Compare each rack's daily mean health score with its trailing 7-day mean."""
    valid_df = telemetry_df.filter(
        "data_integrity_flag = 0 AND rack_id IS NOT NULL AND health_score IS NOT NULL"
    )
    week_window = (
        Window.partitionBy("rack_id")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    avg_cols = alias_columns(
        day_avg="health / reports",
        week_avg=F.sum("health").over(week_window) / F.sum("reports").over(week_window),
    )
    return (
        valid_df.groupBy("rack_id", to_date("event_ts").alias("report_date"))
        .agg(*alias_columns(health="sum(health_score)", reports="count(*)"))
        .select("rack_id", "report_date", *avg_cols)
        .withColumn("declining", expr(f"0.9 * week_avg - day_avg > {TOLERANCE}"))
    )


def temperature_decomposition(telemetry_df: DataFrame) -> DataFrame:
    """Decompose each farm's hourly temperature into a centred 24-hour trend, daily seasonality and a residual."""
    trend_window = (
        Window.partitionBy("farm_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-12 * 3600, 11 * 3600)
    )
    seasonal_window = Window.partitionBy("farm_id", hour("hour_start"))
    return (
        telemetry_df.filter("data_integrity_flag = 0 AND air_temp_internal IS NOT NULL")
        .groupBy("farm_id", date_trunc("hour", "event_ts").alias("hour_start"))
        .agg(avg("air_temp_internal").alias("observed"))
        .withColumn("trend", avg("observed").over(trend_window))
        .withColumn(
            "seasonal",
            snap_to_zero(avg(expr("observed - trend")).over(seasonal_window)),
        )
        .withColumn("residual", snap_to_zero(expr("observed - trend - seasonal")))
    )


def feeding_and_light(telemetry_df: DataFrame) -> DataFrame:
    """Average nutrient ratios and light metrics per zone. Ratios are computed per report to weight reports equally."""
    aggs = mean_aggs(
        n_p_ratio="try_divide(nutrient_n_total, nutrient_p_phosphorus)",
        n_k_ratio="try_divide(nutrient_n_total, nutrient_k_potassium)",
        ca_mg_ratio="try_divide(nutrient_ca_calcium, nutrient_mg_magnesium)",
        avg_ppfd="light_intensity_ppfd",
        avg_red_blue="light_ratio_red_blue",
    )
    return telemetry_df.groupBy("farm_id", "zone_id").agg(
        *alias_columns(samples="count(*)"), *aggs
    )


@job
def zone_nutrient_light_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each zone's nutrient ratios and light spectrum."""
    return feeding_and_light(read_table(spark, data_dir, "telemetry"))


@job
def variety_correlations(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute correlations for four agronomic hypotheses per variety, over the last 30 days."""
    return hypothesis_tests(read_table(spark, data_dir, "telemetry"), as_of)


@job
def rack_ab_testing(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compare the biomass of racks growing the same variety, over the last 30 days."""
    return rack_comparison(read_table(spark, data_dir, "telemetry"), as_of)


@job
def yield_energy_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the harvested batches that are Pareto-optimal for yield and energy use."""
    return efficient_frontier(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "harvests"),
    )


@job
def quality_decline_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a rack's health score is more than 10% below its trailing 7-day mean."""
    return health_trend(read_table(spark, data_dir, "telemetry"))


@job
def climate_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each farm's indoor temperature into trend, daily seasonality and residual."""
    return temperature_decomposition(read_table(spark, data_dir, "telemetry"))

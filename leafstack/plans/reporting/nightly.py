"""Nightly summaries of climate, growth and sales, partitioned by date.

Each job takes ``days_back``, the number of days to recompute, up to and including yesterday; the default is the
full history. A rerun overwrites only the partitions in that range. A dry run writes nothing.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date

from leafstack.functions import agronomy
from leafstack.functions.aggregates import mean_aggs, sum_aggs
from leafstack.functions.basics import clamp_min, alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.operators.quantiles import counted_values_at_positions
from leafstack.sinks.output import Output
from leafstack.sinks.table import MicroBatch, Table
from leafstack.sources.tables import read_table

_ZONE_DAY_KEYS = ("metric_date", "facility_id", "zone_id")


def with_vpd_and_growth_score(readings: DataFrame) -> DataFrame:
    """Add ``vpd_kpa`` and ``growth_score``, derived from ``temperature_c``, ``humidity_pct`` and ``co2_ppm``."""
    temperature = col("temperature_c")
    humidity = col("humidity_pct")
    vpd = clamp_min(agronomy.vapour_pressure_deficit(temperature, humidity), 0.0)
    score = agronomy.growth_score(temperature, humidity, col("co2_ppm"), col("vpd_kpa"))
    return readings.withColumn("vpd_kpa", vpd).withColumn("growth_score", score)


def extract_climate_readings(telemetry: DataFrame) -> DataFrame:
    """Map reports with non-null temperature and humidity to the enriched sensor reading schema."""
    non_null_df = telemetry.filter(
        "air_temp_internal IS NOT NULL AND air_humidity IS NOT NULL"
    )
    return with_vpd_and_growth_score(
        non_null_df.selectExpr(
            "event_ts",
            "farm_id AS facility_id",
            "zone_id",
            "species_variety AS cultivar",
            "air_temp_internal AS temperature_c",
            "air_humidity AS humidity_pct",
            f"coalesce(double(co2_level_ambient), {agronomy.AMBIENT_CO2_PPM}) AS co2_ppm",
            "light_intensity_ppfd AS light_ppfd",
        )
    )


def aggregate_environment_by_day(readings: DataFrame) -> DataFrame:
    """Aggregate climate metrics by day and facility."""
    return readings.groupBy(
        to_date("event_ts").alias("metric_date"), "facility_id"
    ).agg(
        *alias_columns(
            avg_temperature_c="avg(temperature_c)",
            max_temperature_c="max(temperature_c)",
            min_temperature_c="min(temperature_c)",
        ),
        *mean_aggs(
            avg_humidity_pct="humidity_pct",
            avg_vpd_kpa="vpd_kpa",
            avg_co2_ppm="co2_ppm",
            avg_growth_score="growth_score",
        ),
        *alias_columns(sample_count="count(*)"),
    )


def aggregate_growth_by_day(readings: DataFrame) -> DataFrame:
    """Compute growth score (mean, exact p5 and p95), mean light and the most frequent cultivar by day and zone."""
    dated_df = readings.withColumn("metric_date", to_date("event_ts"))
    aggs = alias_columns(
        light="sum(light_ppfd)", lit="count(light_ppfd)", copies="count(*)"
    )
    counts = materialise(
        dated_df.groupBy(*_ZONE_DAY_KEYS, "cultivar", "growth_score").agg(*aggs)
    )
    per_cultivar = counts.groupBy(*_ZONE_DAY_KEYS, "cultivar").agg(
        *sum_aggs(light="light", lit="lit", observations="copies")
    )
    zone_day = struct(*_ZONE_DAY_KEYS).alias("zone_day")
    per_zone = per_cultivar.groupBy(zone_day).agg(
        *alias_columns(
            avg_light_ppfd="try_divide(sum(light), sum(lit))",
            dominant_cultivar="min_by(cultivar, struct(-observations, cultivar)) FILTER (WHERE cultivar IS NOT NULL)",
            observations="sum(observations)",
        )
    )
    positions = {
        "p95_growth_score": "95 * n DIV 100",
        "p05_growth_score": "5 * n DIV 100",
    }
    score_counts = counts.filter("growth_score IS NOT NULL").select(
        *_ZONE_DAY_KEYS, "growth_score", "copies"
    )
    percentiles = counted_values_at_positions(
        score_counts, _ZONE_DAY_KEYS, "growth_score", **positions
    )
    score_stats = percentiles.select(
        zone_day, col("mean").alias("avg_growth_score"), *positions
    )
    return per_zone.join(score_stats, "zone_day", "left").select(
        "zone_day.*",
        "avg_growth_score",
        "avg_light_ppfd",
        "p95_growth_score",
        "p05_growth_score",
        "dominant_cultivar",
        "observations",
    )


def aggregate_finances_by_day(harvests: DataFrame) -> DataFrame:
    """Aggregate revenue, cost, margin and yield by sale date."""
    return (
        harvests.filter("sale_date IS NOT NULL")
        .groupBy("sale_date")
        .agg(
            *sum_aggs(
                **{
                    name: name
                    for name in (
                        "revenue_usd",
                        "cogs_usd",
                        "gross_margin_usd",
                        "ebitda_usd",
                    )
                }
            ),
            *mean_aggs(
                yield_kg_m2_year="yield_kg_m2_year", cost_per_kg_usd="cost_per_kg_usd"
            ),
            *sum_aggs(plants_harvested="plants_harvested"),
        )
    )


def overwrite_daily_partitions(
    table: Table,
    summary: DataFrame,
    date_col: str,
    dates: Iterable[date | str] = (),
    batch: MicroBatch | None = None,
) -> None:
    """Overwrite the partitions in ``summary``, splitting large ones across tasks, and clear any others in ``dates``."""
    table.replace_partitions(summary.hint("rebalance", date_col), dates, batch)


def _list_lookback_dates(now: datetime, days_back: int | None) -> list[date] | None:
    if days_back is None:
        return None
    if days_back < 1:
        raise ValueError("days_back must be at least 1, which is yesterday alone.")
    return [now.date() - timedelta(days=offset) for offset in range(1, days_back + 1)]


def _filter_completed_days(
    telemetry: DataFrame, now: datetime, days_back: int | None
) -> DataFrame:
    midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
    completed_df = telemetry.filter(col("event_ts") < midnight)
    if days_back is None:
        return completed_df
    return filter_lookback(
        completed_df, "event_ts", timedelta(days=days_back), midnight, closed=True
    )


def _publish(
    summary: DataFrame,
    output: Output,
    name: str,
    date_col: str,
    dates: list[date] | None,
) -> DataFrame:
    table = output.table(name, partition_by=date_col)
    previous_version = table.version()
    overwrite_daily_partitions(table, summary, date_col, dates or ())
    return table.read(table.partitions_written_after(previous_version))


@job
def daily_environment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days_back: int | None = None,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Summarise each facility's climate for every completed day."""
    telemetry = read_table(spark, data_dir, "telemetry")
    now = resolve_as_of(telemetry, "event_ts", as_of)
    dates = _list_lookback_dates(now, days_back)
    summary = aggregate_environment_by_day(
        extract_climate_readings(_filter_completed_days(telemetry, now, days_back))
    )
    return (
        summary
        if dry_run
        else _publish(
            summary, Output(spark, output_dir), "daily_climate", "metric_date", dates
        )
    )


@job
def daily_growth_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days_back: int | None = None,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Summarise each zone's growth score, light and dominant cultivar for every completed day."""
    telemetry = read_table(spark, data_dir, "telemetry")
    now = resolve_as_of(telemetry, "event_ts", as_of)
    dates = _list_lookback_dates(now, days_back)
    summary = aggregate_growth_by_day(
        extract_climate_readings(_filter_completed_days(telemetry, now, days_back))
    )
    return (
        summary
        if dry_run
        else _publish(
            summary, Output(spark, output_dir), "daily_growth", "metric_date", dates
        )
    )


@job
def daily_financial_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days_back: int | None = None,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Summarise revenue, cost, margin and yield for every day with sales."""
    harvests = read_table(spark, data_dir, "harvests")
    dates = None
    if days_back is not None:
        dates = _list_lookback_dates(
            resolve_as_of(harvests, "timestamp(sale_date)", as_of), days_back
        )
        harvests = harvests.filter(col("sale_date").between(min(dates), max(dates)))
    summary = aggregate_finances_by_day(harvests)
    return (
        summary
        if dry_run
        else _publish(
            summary, Output(spark, output_dir), "daily_finances", "sale_date", dates
        )
    )

"""Weather station and grid history: telemetry enrichment, per-farm temperatures and source quality scoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, explode, expr, lag, lead, lit

from leafstack.functions.basics import (
    first_match,
    alias_columns,
    seconds_between,
    round_for_comparison,
)
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import as_of_join, lookup_join
from leafstack.operators.picking import get_last_per_key
from leafstack.operators.spatial import MAX_DISTANCE_KM, join_within_distance
from leafstack.sources.tables import read_table

NEAREST_STATION_KM = 25.0
REGIONAL_KM = 50.0

# Quality score weights. Accuracy cannot be measured from the data, so it is assumed to be perfect.
QUALITY_WEIGHTS = {
    "completeness": 0.30,
    "validity": 0.25,
    "consistency": 0.25,
    "timeliness": 0.15,
}
ACCURACY_WEIGHT = 0.05
QUALITY_BANDS = {"EXCELLENT": 0.95, "GOOD": 0.85, "ACCEPTABLE": 0.70}

_VALID_TEMP_FILTER = "temp_c BETWEEN -50 AND 60"
_LOCATION_COLUMNS = ["location_id", "latitude", "longitude"]
_FARM_HOUR_KEYS = ["farm_id", "observed_at"]
_NEAREST_OBSERVATION_SQL = "min(struct(distance_km, location_id, temp_c))"


def get_latest_revisions(weather: DataFrame, *columns: str) -> DataFrame:
    """Return the latest revision of each observation, with its temperature and any extra ``columns``."""
    keys = ["location_id", "observed_at"]
    order_by = ["ingested_at", "observation_id"]
    return get_last_per_key(
        weather.select(*keys, *order_by, "temp_c", *columns), keys, order_by
    )


def with_location_and_weather(
    telemetry: DataFrame, sensors: DataFrame, weather: DataFrame
) -> DataFrame:
    """Enrich each record with its sensor's registered location and the outdoor temperature as of the event time."""
    registry = sensors.selectExpr(
        "sensor_id AS sensor_hardware_id",
        "location_id",
        "struct(farm_id, parcel_id, rack_id) AS registered",
    )
    valid_temps = (
        get_latest_revisions(weather)
        .filter(_VALID_TEMP_FILTER)
        .select("location_id", "observed_at", "temp_c")
    )
    latest_hourly = F.max(
        expr(
            "if(observed_at = date_trunc('hour', observed_at), struct(observed_at, temp_c), NULL)"
        )
    )
    history = valid_temps.withColumn(
        "hourly",
        latest_hourly.over(Window.partitionBy("location_id").orderBy("observed_at")),
    )

    enriched = lookup_join(telemetry, registry, ["sensor_hardware_id"])
    return as_of_join(
        enriched, "event_ts", history, "observed_at", "location_id", "outside"
    ).selectExpr(
        "record_id",
        "if(registered IS NULL, 'PARTIAL_UNKNOWN_DEVICE', 'FULL') AS enrichment_status",
        "if(registered IS NULL, 'UNKNOWN', registered.farm_id) AS farm_id",
        "if(registered IS NULL, parcel_id, registered.parcel_id) AS parcel_id",
        "if(registered IS NULL, rack_id, registered.rack_id) AS rack_id",
        "location_id",
        "if(outside.hourly.observed_at = date_trunc('hour', event_ts), outside.hourly.temp_c, NULL) AS hour_temp_c",
        "outside.observed_at AS asof_observed_at",
        "outside.temp_c AS asof_temp_c",
        "air_temp_internal - outside.temp_c AS temp_delta_isolation",
    )


def get_farm_coordinates(sensors: DataFrame) -> DataFrame:
    """Return each farm's coordinates, taken from its lowest-ID sensor that has them."""
    geolocated = sensors.dropna(subset=["farm_id", "latitude", "longitude"])
    return geolocated.groupBy("farm_id").agg(
        *alias_columns(
            latitude="min_by(latitude, sensor_id)",
            longitude="min_by(longitude, sensor_id)",
        )
    )


def _aggregate_within_radius(
    farms: DataFrame, observations: DataFrame, radius_km: float
) -> DataFrame:
    """Return the nearest observation and the inverse-distance-weighted mean within the radius, per farm and time."""
    pairs = join_within_distance(
        farms, observations.select(*_LOCATION_COLUMNS).distinct(), radius_km
    )
    aggregations = alias_columns(
        nearest=_NEAREST_OBSERVATION_SQL,
        blend="try_divide(sum(try_divide(temp_c, distance_km)), sum(try_divide(1, distance_km)))",
        in_reach="int(count(*))",
    )
    nearby_observations = lookup_join(
        pairs, observations, _LOCATION_COLUMNS, how="inner"
    )
    return nearby_observations.groupBy(_FARM_HOUR_KEYS).agg(*aggregations)


def _find_nearest_observations(
    farms: DataFrame, observations: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest observation per farm and hour, expanding the search radius only for unmatched pairs."""
    matches = new_matches = materialise(
        _aggregate_within_radius(farms, observations, radius_km).select(
            *_FARM_HOUR_KEYS, "nearest"
        )
    )
    # The result needs one row per farm and hour, so this cross product is no larger than the output.
    hours = observations.agg(collect_set("observed_at")).scalar()
    unmatched = (
        farms.withColumn("hours", hours)
        .withColumn("observed_at", explode("hours"))
        .drop("hours")
    )
    while radius_km < MAX_DISTANCE_KM:
        unmatched = materialise(unmatched.join(new_matches, _FARM_HOUR_KEYS, "anti"))
        if unmatched.isEmpty():
            break
        radius_km *= 4
        candidates = join_within_distance(
            unmatched, observations, radius_km, on=["observed_at"]
        )
        new_matches = materialise(
            candidates.groupBy(_FARM_HOUR_KEYS).agg(
                *alias_columns(nearest=_NEAREST_OBSERVATION_SQL)
            )
        )
        matches = matches.union(new_matches)
    return matches


def blend_temperatures(
    sensors: DataFrame, weather: DataFrame, grid_search_km: float = 400.0
) -> DataFrame:
    """Estimate each farm's hourly outdoor temperature from a nearby station, else a regional blend, else the grid.

    ``grid_search_km`` is the initial search radius for grid points. It affects performance but not the result,
    and is best set to a few times the grid spacing.
    """
    if grid_search_km <= 0:
        raise ValueError("grid_search_km must be positive.")
    num_partitions = sensors.sparkSession.sparkContext.defaultParallelism
    # Each farm fans out to thousands of rows, which adaptive query execution cannot predict from the input size.
    # Materialise first, or Spark merges this repartition with the previous shuffle and coalesces it to one task.
    farms = materialise(get_farm_coordinates(sensors)).repartition(
        num_partitions, "farm_id"
    )
    valid_temps = materialise(
        get_latest_revisions(weather, "api_source", "latitude", "longitude").filter(
            _VALID_TEMP_FILTER
        )
    )
    stations = _aggregate_within_radius(
        farms, valid_temps.filter("api_source = 'STATION'"), REGIONAL_KM
    )
    grid = _find_nearest_observations(
        farms, valid_temps.filter("api_source = 'GRID'"), grid_search_km
    )
    method_sql = f"""
        CASE WHEN nearest.distance_km <= {NEAREST_STATION_KM} THEN 'NEAREST'
             WHEN in_reach > 0 THEN 'BLEND'
             ELSE 'GRID'
        END"""
    grid_temps = grid.selectExpr("farm_id", "observed_at", "nearest.temp_c AS gridded")
    return (
        stations.join(grid_temps, _FARM_HOUR_KEYS, "full")
        .withColumn("method", expr(method_sql))
        .selectExpr(
            "farm_id",
            "observed_at",
            "method",
            "if(method = 'BLEND', in_reach, 1) AS sources",
            "CASE method WHEN 'NEAREST' THEN nearest.temp_c WHEN 'BLEND' THEN blend ELSE gridded END AS temp_c",
        )
    )


def score_source_quality(weather: DataFrame) -> DataFrame:
    """Compute each location's completeness, validity, consistency, timeliness and weighted quality score."""
    epoch_hour = "floor(unix_seconds(observed_at) / 3600)"
    expected_hours = weather.selectExpr(
        f"max({epoch_hour}) - min({epoch_hour}) + 1"
    ).first()[0]
    observations = get_latest_revisions(weather).withColumn(
        "valid_temp", expr(f"if({_VALID_TEMP_FILTER}, temp_c, NULL)")
    )
    with_consensus = observations.withColumn(
        "consensus", avg("valid_temp").over(Window.partitionBy("observed_at"))
    ).withColumn(
        "previous_at",
        lag("observed_at").over(
            Window.partitionBy("location_id").orderBy("observed_at")
        ),
    )
    is_first_in_hour = (
        "NOT date_trunc('hour', previous_at) <=> date_trunc('hour', observed_at)"
    )
    metrics = alias_columns(
        completeness=expr(f"count_if({is_first_in_hour})") / lit(expected_hours),
        validity="count(valid_temp) / count(*)",
        consistency="coalesce(avg(int(round(abs(valid_temp - consensus), 9) <= 5)), 0)",
        timeliness="avg(int(ingested_at <= observed_at + INTERVAL 1 HOUR))",
        gaps="count_if(observed_at > previous_at + INTERVAL 1 HOUR)",
    )
    score = (
        sum(weight * col(name) for name, weight in QUALITY_WEIGHTS.items())
        + ACCURACY_WEIGHT
    )
    band = first_match(
        (
            (round_for_comparison("quality_score") >= min_score, name)
            for name, min_score in QUALITY_BANDS.items()
        ),
        "POOR",
    )
    return (
        with_consensus.groupBy("location_id")
        .agg(*metrics)
        .withColumn("quality_score", score)
        .withColumn("band", band)
    )


def find_observation_gaps(weather: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find gaps of over an hour between each location's valid temperatures, and count the affected farms."""
    next_observed_at = lead("observed_at").over(
        Window.partitionBy("location_id").orderBy("observed_at")
    )
    farm_counts = sensors.groupBy("location_id").agg(
        *alias_columns(farms_affected="count(DISTINCT farm_id)")
    )
    return (
        get_latest_revisions(weather)
        .filter(_VALID_TEMP_FILTER)
        .select(
            "location_id",
            *alias_columns(last_observed_at="observed_at", resumed_at=next_observed_at),
        )
        .withColumn(
            "gap_hours", seconds_between("last_observed_at", "resumed_at") / 3600
        )
        .filter("gap_hours > 1")
        .join(farm_counts, "location_id", "left")
        .fillna({"farms_affected": 0})
    )


@job
def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps to backfill in each location's temperature history."""
    return find_observation_gaps(
        read_table(spark, data_dir, "weather_history"),
        read_table(spark, data_dir, "sensors"),
    )


@job
def context_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich telemetry with each sensor's registered location and the outdoor temperature as of the event time."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("telemetry", "sensors", "weather_history")
    )
    return with_location_and_weather(*tables)


@job
def farm_weather_blend(
    spark: SparkSession, data_dir: str, *, grid_search_km: float = 400.0
) -> DataFrame:
    """Estimate the hourly outdoor temperature at each farm from the best available weather source."""
    sensors, weather = (
        read_table(spark, data_dir, name) for name in ("sensors", "weather_history")
    )
    return blend_temperatures(sensors, weather, grid_search_km)


@job
def weather_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score and gap count for each weather location."""
    return score_source_quality(read_table(spark, data_dir, "weather_history"))

"""Import measurements from files: CSV exports, LED and nutrient logs, and a research climate archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_trunc,
    explode,
    lit,
    timestamp_seconds,
)

from leafstack.functions.agronomy import vapour_pressure_deficit
from leafstack.functions.basics import alias_columns, translate, year_month
from leafstack.functions.parsing import parse_iso_timestamp, parse_json_number
from leafstack.jobs import job
from leafstack.operators.evaluation import cached
from leafstack.session import run_concurrently
from leafstack.sinks.output import Output
from leafstack.sources.csv_text import (
    split_non_empty_lines,
    read_by_name,
    read_by_position,
)
from leafstack.sources.json_text import explode_records, with_records
from leafstack.sources.tables import read_dropped_files

# Fields imported from the headerless export, as position -> (column name, type).
EXPORT_LAYOUT = {
    0: ("event_ts", "timestamp"),
    1: ("farm_id", "string"),
    2: ("greenhouse_id", "string"),
    3: ("latitude", "double"),
    4: ("longitude", "double"),
    5: ("zone_id", "string"),
    6: ("rack_id", "string"),
    7: ("level_index", "int"),
    8: ("sensor_id", "string"),
    9: ("batch_id", "string"),
    10: ("plant_species", "string"),
    11: ("plant_age_days", "double"),
    13: ("air_temp_internal", "double"),
    14: ("water_temp", "double"),
    15: ("air_humidity", "double"),
    16: ("co2_level_ambient", "double"),
    17: ("light_intensity_ppfd", "double"),
    18: ("water_ph", "double"),
    19: ("nutrient_solution_ec", "double"),
    30: ("nutrient_n_total", "double"),
    31: ("nutrient_p_phosphorus", "double"),
    32: ("nutrient_k_potassium", "double"),
    59: ("light_dli_accumulated", "double"),
    81: ("ext_temp_nasa", "double"),
}
LED_SCHEMA = """
    timestamp string, farm_id string, rack_id string, level_id string, level_index string,
    spectral_recipe_id string, light_intensity_ppfd string, light_ratio_red_blue string
"""
NUTRIENT_SCHEMA = """
    timestamp string, zone_id string, tank_id string, nutrient_n_total string, nutrient_p_phosphorus string
"""
ARCHIVE_SCHEMA = {
    **dict.fromkeys(
        ("date", "time", "container", "bay", "placement", "rep", "crop"), "string"
    ),
    **dict.fromkeys(("temp_c", "relative_humidity_%", "dewpoint"), "double"),
}


def parse_telemetry_exports(files: DataFrame) -> DataFrame:
    """Parse each CSV export line into a typed row. Missing strings default to UNKNOWN and missing numbers to 0."""

    def get_columns(sql_type: str) -> list[str]:
        return [
            name
            for name, column_type in EXPORT_LAYOUT.values()
            if column_type == sql_type
        ]

    return read_by_position(files, EXPORT_LAYOUT).selectExpr(
        "file_id",
        "line_no",
        "date_trunc('second', event_ts) AS event_ts",
        *(
            f"if(trim({name}) NOT IN ('', 'nan'), trim({name}), 'UNKNOWN') AS {name}"
            for name in get_columns("string")
        ),
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in get_columns("int") + get_columns("double")
        ),
    )


@job
def telemetry_csv_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import the headerless CSV exports into a table partitioned by month, failing on a row count mismatch.

    Rows without a valid timestamp are kept in partition ``year_month=0``.
    """
    files = read_dropped_files(spark, data_dir, "telemetry_csv")
    parsed = parse_telemetry_exports(files).withColumn(
        "year_month", coalesce(year_month("event_ts"), lit(0))
    )
    lines = files.select(explode(split_non_empty_lines("file_text")))
    line_count, row_count = run_concurrently(spark, [lines.count, parsed.count])
    if row_count != line_count:
        raise RuntimeError(
            f"Read {line_count} lines but made {row_count} rows; the table is left as it was."
        )
    return (
        Output(spark, output_dir)
        .store("imported_telemetry", parsed, partition_by="year_month")
        .drop("year_month")
    )


def _to_single_line(expr: str) -> Column:
    return F.expr(rf"coalesce(translate({expr}, '\t\r\n', '   '), '')")


def _number_or_zero(expr: str) -> Column:
    return coalesce(parse_json_number(expr), lit(0.0))


def _extract_measurements(files: DataFrame, **columns: Column) -> DataFrame:
    event_ts = coalesce(
        date_trunc("second", parse_iso_timestamp("doc.timestamp")),
        timestamp_seconds(lit(0)),
    )
    return explode_records(files).select(
        "file_id", "record_no", "folder", *alias_columns(event_ts=event_ts, **columns)
    )


def led_measurements(files: DataFrame) -> DataFrame:
    """Extract LED-spectrum measurements from each file's ``records`` array."""
    return _extract_measurements(
        files,
        farm_id=_to_single_line("doc.farm_id"),
        rack_id=_to_single_line("doc.rack_id"),
        level_id=_to_single_line("coalesce(doc.level_id, doc.level_index)"),
        spectral_recipe_id=_to_single_line("doc.spectral_recipe_id"),
        light_intensity_ppfd=_number_or_zero("doc.light_intensity_ppfd"),
        light_ratio_red_blue=_number_or_zero("doc.light_ratio_red_blue"),
    )


def nutrient_measurements(files: DataFrame) -> DataFrame:
    """Extract nutrient-tank measurements from each file's ``records`` array."""
    return _extract_measurements(
        files,
        zone_id=_to_single_line("doc.zone_id"),
        tank_id=_to_single_line("doc.tank_id"),
        nutrient_n_total=_number_or_zero("doc.nutrient_n_total"),
        nutrient_p_phosphorus=_number_or_zero("doc.nutrient_p_phosphorus"),
    )


_IOT_FOLDERS = {
    "led_spectrum": (LED_SCHEMA, led_measurements),
    "nutrient_data": (NUTRIENT_SCHEMA, nutrient_measurements),
}


@job
def iot_file_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import LED-spectrum and nutrient JSON files into separate tables, and report row and malformed file counts."""
    output = Output(spark, output_dir)

    def ingest(folder: str) -> DataFrame:
        schema, extract_measurements = _IOT_FOLDERS[folder]
        files = with_records(read_dropped_files(spark, data_dir, folder), schema)
        with cached(files.select("file_id", "folder", "records")) as parsed:
            stored = output.store(folder, extract_measurements(parsed))
            malformed_count = parsed.filter("records IS NULL").count()
        output.report(
            f"{folder}_import",
            {"rows_written": stored.count(), "unreadable_files": malformed_count},
        )
        return stored

    led, nutrients = run_concurrently(
        spark, [lambda: ingest("led_spectrum"), lambda: ingest("nutrient_data")]
    )
    return led.unionByName(nutrients, allowMissingColumns=True)


def parse_archive_records(files: DataFrame) -> DataFrame:
    """Parse archive lines into telemetry records. Temperatures of 0 or >= 50 C are logger faults and become null."""
    timestamp_sql = r"regexp_replace(concat(date, ' ', time), r'\A(\d{4})(\d\d)(\d\d \d\d:\d\d:\d\d)\z|.+', '$1-$2-$3')"
    temperature = F.expr("if(temp_c != 0 AND temp_c < 50, temp_c, NULL)")
    humidity = col("relative_humidity_%")
    columns = alias_columns(
        event_ts=F.expr(f"coalesce(try_cast({timestamp_sql} AS timestamp), landed_at)"),
        farm_id="concat('ARCHIVE-', container)",
        rack_id="concat('R', lpad(pmod(try_cast(bay AS bigint), 100), 2, '0'))",
        module_id="concat('BAY-', bay, '-', upper(placement))",
        batch_id="concat('REP-', rep)",
        species_variety="concat(upper(left(crop, 1)), lower(substr(crop, 2)))",
        level_index=translate("placement", {"mid": 2, "top": 3}, 1),
        air_temp_internal=temperature,
        air_humidity=humidity,
        dew_point="dewpoint",
        vapor_pressure_deficit=vapour_pressure_deficit(temperature, humidity),
        lineage_id="md5(concat_ws('/', folder, file_id, line_no))",
    )
    return read_by_name(files, ARCHIVE_SCHEMA).select("file_id", "line_no", *columns)


@job
def climate_archive_prepare(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert the research climate archive to telemetry records and export them as JSON Lines."""
    records = parse_archive_records(
        read_dropped_files(spark, data_dir, "climate_archive")
    )
    return (
        Output(spark, output_dir)
        .export("climate_archive_records", records, "json")
        .drop("lineage_id")
    )

"""Telemetry masking for use outside production."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.session import secret
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table

SALT_SETTING = "spark.leafstack.masking.secret"
TEST_SALT = "test-salt"


def mask_telemetry(telemetry: DataFrame, salt: str) -> DataFrame:
    """Replace identifiers with salted hashes that still work as join keys, and generalise dates and measures."""

    def tokenise(column_name: str) -> Column:
        return sha2(concat(lit(f"{salt}:"), column_name), 256)

    # In floating point, 2.3 is slightly below 2.3. To truncate, round to the nearest tenth and step down if too large.
    rounded_tenths = "rint(abs(fresh_biomass_est) * 10)"
    masked_columns = alias_columns(
        farm_token=tokenise("farm_id"),
        parcel_token=tokenise("parcel_id"),
        sensor_suffix="right(sensor_hardware_id, 4)",
        calibration_year="year(last_calibration_date)",
        air_temp="round(air_temp_internal)",
        biomass_g=f"sign(fresh_biomass_est) * ({rounded_tenths} - int({rounded_tenths} / 10 > abs(fresh_biomass_est))) / 10",
    )
    return telemetry.select("record_id", *masked_columns)


@job
def masked_telemetry_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export telemetry with identifiers tokenised and sensitive values generalised.

    The salt comes from the session setting ``spark.leafstack.masking.secret``. It is required, except in a
    dry run (no ``output_dir``).
    """
    salt = secret(spark, SALT_SETTING, None if output_dir else TEST_SALT)
    return Output(spark, output_dir).export(
        "masked_telemetry",
        mask_telemetry(read_table(spark, data_dir, "telemetry"), salt),
    )

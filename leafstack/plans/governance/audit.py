"""Audit signing: a content hash for each record, and an HMAC signature that binds it to a timestamp and farm.

The signing key comes from the session setting ``spark.leafstack.audit.secret`` and is never written to the output.
It does appear in the query plan, so treat Spark's event logs as being as sensitive as the key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    format_string,
    lit,
    map_filter,
    map_keys,
    map_values,
    md5,
    pmod,
    replace,
    sha2,
    transform,
)

from leafstack.functions.basics import alias_columns
from leafstack.functions.sealing import canonical_json, hmac_sha256
from leafstack.jobs import job
from leafstack.operators.evaluation import (
    estimate_size_bytes,
    materialise,
    with_columns_once,
)
from leafstack.session import secret
from leafstack.sinks.output import Output
from leafstack.sources.csv_text import parse_lines_with_header
from leafstack.sources.json_text import with_json
from leafstack.sources.tables import read_dropped_files, read_topic

SIGNING_KEY_SETTING = "spark.leafstack.audit.secret"
TEST_SIGNING_KEY = "test-key"
SIGNATURE_VERSION = "v1.0"
SIGNATURE_FIELDS = ("blockchain_hash", "audit_trail_signature")

_INPUT_BYTES_PER_WRITER = 16 * 1024**2


def _compute_signature(key: str, content_hash: str) -> Column:
    farm_id_sql = "coalesce(record.farm_id, 'UNKNOWN')"
    message_sql = f"concat('{SIGNATURE_VERSION}:', {content_hash}, ':', record.timestamp, ':', {farm_id_sql})"
    return hmac_sha256(key, expr(message_sql))


def parse_audit_exports(files: DataFrame) -> DataFrame:
    """Parse each export line into ``record``, a map of column name to text. Duplicate names keep the last value."""
    entries = """
        filter(
            transform(header, (name, at) -> struct(name, coalesce(get(fields, at), '') AS value)),
            (entry, at) -> NOT array_contains(slice(header, at + 2, size(header)), entry.name))"""
    return parse_lines_with_header(files).selectExpr(
        "file_id", "line_no", f"map_from_entries({entries}) AS record"
    )


def sign_records(records: DataFrame, key: str) -> DataFrame:
    """Add the content hash and signature columns, computed from ``record``."""
    hashed = with_columns_once(
        records, blockchain_hash=sha2(canonical_json("record"), 256)
    )
    return hashed.withColumn(
        "audit_trail_signature", _compute_signature(key, "blockchain_hash")
    )


def verify_signatures(messages: DataFrame, key: str) -> DataFrame:
    """Verify the content hash and signature of each signed message. A check with missing inputs fails."""
    parsed = with_json(messages, "sealed", "payload", "map<string, string>")
    content = map_filter("sealed", lambda name, _: ~name.isin(*SIGNATURE_FIELDS))
    checks = alias_columns(
        hash_ok=col("sealed.blockchain_hash") == sha2(canonical_json("record"), 256),
        signature_ok=col("sealed.audit_trail_signature")
        == _compute_signature(key, "sealed.blockchain_hash"),
    )
    return (
        with_columns_once(parsed.filter("sealed IS NOT NULL"), record=content)
        .select("message_id", *checks)
        .fillna(False)
        .withColumn("tampered", expr("NOT (hash_ok AND signature_ok)"))
    )


def _format_csv_line(fields: Column) -> Column:
    quoted = transform(
        fields, lambda field: format_string('"%s"', replace(field, lit('"'), lit('""')))
    )
    return array_join(quoted, ",")


def _to_csv_lines(signed_records: DataFrame) -> DataFrame:
    """Format each record as a CSV ``line`` and matching ``header``, appending the signature fields to both."""
    csv_columns = alias_columns(
        header=_format_csv_line(
            concat(map_keys("record"), lit(list(SIGNATURE_FIELDS)))
        ),
        line=_format_csv_line(concat(map_values("record"), array(*SIGNATURE_FIELDS))),
    )
    return signed_records.select("file_id", "line_no", *SIGNATURE_FIELDS, *csv_columns)


def _write_csv_by_header(lines: DataFrame, folder: str, num_writers: int) -> None:
    """Write one ``sheet=`` partition per header, split across writer tasks. Each file starts with the header."""
    bucketed = lines.withColumn("writer", pmod(F.hash("file_id"), lit(num_writers)))
    headers = bucketed.select(
        "header", "writer", col("header").alias("line")
    ).distinct()
    (
        bucketed.unionByName(headers, allowMissingColumns=True)
        .select(md5("header").alias("sheet"), "writer", "file_id", "line_no", "line")
        .repartitionById(num_writers, "writer")
        .sortWithinPartitions("sheet", "file_id", "line_no")
        .select("sheet", "line")
        .write.partitionBy("sheet")
        .text(folder)
    )


@job
def audit_seal_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sign exported audit records and write them as CSV with their original columns plus the hash and signature.

    A signing key must be configured, except in a dry run (no ``output_dir``).
    """
    key = secret(spark, SIGNING_KEY_SETTING, None if output_dir else TEST_SIGNING_KEY)
    files = read_dropped_files(spark, data_dir, "audit_export")
    lines = materialise(_to_csv_lines(sign_records(parse_audit_exports(files), key)))
    with Output(spark, output_dir).export_folder("sealed_records") as folder:
        _write_csv_by_header(
            lines, folder, 1 + estimate_size_bytes(lines) // _INPUT_BYTES_PER_WRITER
        )
    return lines.select("file_id", "line_no", *SIGNATURE_FIELDS)


@job
def audit_verify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check partners' signed records for tampering."""
    return verify_signatures(
        read_topic(spark, data_dir, "audit.sealed"),
        secret(spark, SIGNING_KEY_SETTING, TEST_SIGNING_KEY),
    )

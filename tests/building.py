"""Builders for small input tables. Omitted columns get a default if required and are null otherwise."""

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafstack.sources.schemas import SCHEMAS

NOON = datetime(2026, 3, 5, 12)

# Default values for each table's non-nullable columns, excluding its ID column.
REQUIRED = {
    "telemetry": {
        "event_ts": NOON,
        "ingested_at": NOON,
        "farm_id": "FARM-A-1",
        "sensor_hardware_id": "SN-1",
        "data_source_type": "IoT",
        "data_integrity_flag": 0,
    },
    "sensor_readings": {
        "event_ts": NOON,
        "received_at": NOON + timedelta(days=1),
        "sensor_id": "PR-1",
        "farm_id": "FARM-A-1",
        "sensor_type": "temperature",
    },
    "raw_messages": {"topic": "sensor.raw", "received_at": NOON},
    "landing_files": {"folder": "misc", "file_name": "file", "landed_at": NOON},
    "external_fetches": {
        "source_name": "weather_api",
        "fetched_at": NOON,
        "success": True,
    },
    "sensors": {"sensor_type": "module", "sensor_status": "online"},
    "plant_recipes": {
        "recipe_id": "REC-1",
        "recipe_version": 1,
        "species_variety": "Genovese",
        "growth_stage": "Semis",
        "is_active": 1,
    },
    "harvests": {"harvested_at": NOON},
    "ml_predictions": {
        "predicted_at": NOON,
        "model_name": "forest",
        "prediction_type": "yield_g",
    },
    "alerts": {"raised_at": NOON},
    "weather_history": {
        "location_id": "WS-1",
        "observed_at": NOON,
        "ingested_at": NOON,
        "api_source": "STATION",
        "latitude": 0.0,
        "longitude": 0.0,
    },
    "market_prices": {
        "price_date": NOON.date(),
        "product_code": "BASIL",
        "market_place": "Hall",
    },
}
REQUIRED["chamber_readings"] = REQUIRED["sensor_readings"]
_ids = itertools.count(1)


def at(**offset: float) -> datetime:
    """Return ``NOON`` plus the given offset."""
    return NOON + timedelta(**offset)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    assert all(set(row) <= set(schema.names) for row in rows), "unknown column"
    return pa.Table.from_pylist(
        [{schema.names[0]: next(_ids)} | REQUIRED[name] | row for row in rows], schema
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_input_file(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows) if isinstance(rows, list) else rows,
        table_dir / f"part-{next(_ids)}.parquet",
    )


def messages(topic: str, *payloads: dict | str | None) -> list[dict]:
    """Build message log rows with IDs starting at 1. Dict payloads are serialized to JSON; others are unchanged."""
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [
        {"message_id": message_id, "topic": topic, "payload": text}
        for message_id, text in enumerate(texts, 1)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples (scalars for a single column), with nulls first."""
    rows = df.select(*columns).orderBy(*range(1, len(columns) + 1)).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def inject_nulls_and_duplicates(name: str, table: pa.Table) -> pa.Table:
    """Set about 20% of nullable values to null and, except in ``sensors``, duplicate about 10% of rows."""
    rng = np.random.default_rng(0)
    id_column, *other_columns = table.column_names
    # Rows that share an ID are exact duplicates and must remain identical.
    ids, inverse_indices = np.unique(table[id_column].to_numpy(), return_inverse=True)
    for column in (col for col in other_columns if col not in REQUIRED[name]):
        with_nulls = pc.if_else(
            (rng.random(len(ids)) < 0.2)[inverse_indices], None, table[column]
        )
        table = table.set_column(table.column_names.index(column), column, with_nulls)
    duplicates = table.filter(rng.random(table.num_rows) < 0.1)
    if name == "sensors":
        return table
    if name not in ("sensor_readings", "chamber_readings", "ml_predictions"):
        duplicates = duplicates.set_column(
            0, table.schema.field(0), pc.add(duplicates[id_column], int(ids.max()) + 1)
        )
    return pa.concat_tables([table, duplicates])

"""Job test cases with hand-computed expected results, and helpers for building their inputs."""

import json
from typing import NamedTuple

from leafstack.jobs import get_all_jobs
from tests.building import append_input_file, values


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"

    def run(self, spark, name, data_dir):
        """Run the job and return the actual and expected rows, with floats rounded to nine decimal places."""
        data_dir.mkdir()
        for table, records in self.tables.items():
            append_input_file(data_dir, table, records)
        actual = values(
            get_all_jobs()[name](spark, str(data_dir)).filter(self.where),
            *self.columns.split()
        )
        return _round_rows(actual), _round_rows(self.expected)


def _round_rows(records):
    return [
        tuple(
            round(value, 9) if isinstance(value, float) else value for value in record
        )
        for record in records
    ]


def rows(columns, *records, **defaults):
    return [
        defaults | dict(zip(columns.split(), record, strict=True)) for record in records
    ]


def reports(columns, *records, **defaults):
    return {"telemetry": rows(columns, *records, **defaults)}


def make_sensor_input(columns, *records, **defaults):
    return {"sensor_readings": rows(columns, *records, **defaults)}


def make_api_input(source, body):
    return {"external_fetches": [{"source_name": source, "body": json.dumps(body)}]}


def make_file_inputs(**texts_by_folder):
    """Build ``landing_files`` input with IDs starting at 1. Non-string content is serialized to JSON."""
    files = [
        (folder, text) for folder, texts in texts_by_folder.items() for text in texts
    ]
    records = (
        (n, folder, t if isinstance(t, str) else json.dumps(t))
        for n, (folder, t) in enumerate(files, 1)
    )
    return {"landing_files": rows("file_id folder file_text", *records)}

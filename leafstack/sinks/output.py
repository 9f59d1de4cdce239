"""Output directory management for jobs."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leafstack.session import generate_scratch_path
from leafstack.sinks.journal import Journal
from leafstack.sinks.table import Table

log = logging.getLogger(__name__)


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Output:
    """Storage for tables, reports, models and streaming checkpoints under one directory, which jobs may share.

    If ``folder`` is omitted, the job is a trial run and writes to a scratch directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else generate_scratch_path(spark)
        )

    def table(
        self, name: str, partition_by: str | None = None, file_format: str = "parquet"
    ) -> Table:
        """Return a handle to the named table. Partitioning and format apply only to writes."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by, file_format)

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back to avoid recomputation."""
        table = self.table(name, partition_by, file_format)
        table.replace(df)
        return table.read()

    @contextmanager
    def export_folder(self, name: str) -> Iterator[str]:
        """Yield a new plain directory path for external consumers, and record it in the report ``name`` on success."""
        export_dir = f"{self.folder}/exports/{name}/{generate_run_id()}"
        yield export_dir
        self.report(name, {"folder": export_dir})

    def export(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` as a self-contained export and read it back."""
        with self.export_folder(name) as export_dir:
            df.write.save(export_dir, format=file_format)
        return self.spark.read.load(export_dir, format=file_format, schema=df.schema)

    def report(self, name: str, content: dict[str, Any]) -> None:
        """Log and save a small JSON report, keeping those from earlier runs."""
        log.info("%s: %s", name, content)
        self._reports(name).add(content)

    def latest_report(self, name: str) -> dict[str, Any] | None:
        """Return the latest report with the given name, or None if there is none."""
        return self._reports(name).latest()

    def advance_clock(self, stream_name: str, event_time: datetime) -> datetime:
        """Update and return the stream's event-time high-water mark, which persists across runs."""
        journal = Journal(self.spark, f"{self.folder}/_clocks/{stream_name}")
        latest_entry = journal.latest()
        if (
            latest_entry is not None
            and datetime.fromisoformat(latest_entry["time"]) >= event_time
        ):
            return datetime.fromisoformat(latest_entry["time"])
        journal.add({"time": event_time.isoformat()})
        return event_time

    def _reports(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/reports/{name}")

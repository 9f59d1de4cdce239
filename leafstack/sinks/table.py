"""Output tables with atomic, versioned writes.

Every write is a regular Spark write to a new folder, ``<table>/table_version=<n>/[<partition>=<value>/]``. It is
committed once the latest manifest in ``<table>/_versions`` lists that folder. As a result, a failed write leaves the
table unchanged, a job can read the table it is overwriting, and replayed micro-batches are detected.

Files are never overwritten, and files from earlier runs are never deleted. Use :meth:`Table.superseded_folders` to
list unreferenced folders.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from leafstack.folders import Folder
from leafstack.operators.evaluation import cached
from leafstack.sinks.journal import Journal
from leafstack.sources.tables import create_empty_df

VERSION_COLUMN = "table_version"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_EMPTY_MANIFEST = {"folders": [], "batches": {}}
_COMPACTION_INTERVAL = 8


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream and batch number."""

    stream: str
    number: int


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix(f"{VERSION_COLUMN}=v").partition("-")[0])


def _generate_version_folder_name(version: int) -> str:
    """Return a folder name with a random suffix to avoid collisions with files left by a failed write."""
    return f"{VERSION_COLUMN}=v{version}-{uuid.uuid4().hex[:8]}"


class Table:
    """A versioned table, optionally partitioned by one non-null date, integer or string column.

    Writes that specify a ``batch`` are idempotent: they are skipped if that batch is already committed.
    Spark only replays its latest batch, so an earlier batch number raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self._spark = spark
        self._partition_by = partition_by
        self._format = file_format
        self._versions = Journal(spark, f"{path}/_versions")
        self._made: list[str] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.last_number() > 0

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._versions.last_number()

    def partitions_written_after(self, version: int) -> list[str]:
        """Return the values, as strings, of the partitions written after ``version``."""
        return sorted(
            {
                _parse_partition_value(folder)
                for folder in self._current()["folders"]
                if _parse_version(folder) > version
            }
        )

    def folders(self) -> list[str]:
        """Return the paths of the table's current data folders, for external readers."""
        return [f"{self.path}/{folder}" for folder in self._current()["folders"]]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(set(map(_parse_partition_value, self.folders())))

    def last_batch(self, stream: str) -> int:
        """Return the stream's latest committed batch number, or -1 if there is none."""
        return self._current()["batches"].get(stream, -1)

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        manifest = self._versions.latest()
        if manifest is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        folders = manifest["folders"]
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._load(manifest, folders)

    def _load(self, manifest: dict[str, Any], folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).options(
            basePath=self.path, **_FORMAT_OPTIONS[manifest["format"]]
        )
        stored_df = reader.load(
            [f"{self.path}/{folder}" for folder in folders], format=manifest["format"]
        )
        return stored_df.selectExpr(*(f"`{name}`" for name in schema.names))

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, batch, lambda old, new: old)

    def replace(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, batch, lambda old, new: [])

    def replace_partitions(
        self, rows: DataFrame, also: Iterable[Any] = (), batch: MicroBatch | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``also``."""

        def get_unaffected_folders(old: list[str], new: list[str]) -> list[str]:
            replaced_partitions = {*map(_parse_partition_value, new), *map(str, also)}
            return [
                folder
                for folder in old
                if _parse_partition_value(folder) not in replaced_partitions
            ]

        self._write(rows, batch, get_unaffected_folders)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Upsert ``rows``, which must have one row per key, rewriting only the affected partitions.

        ``combine`` reduces the union of existing and new rows to one row per key.
        """
        if not self.exists():
            self.replace(rows, batch)
        elif self._partition_by is None:
            self.replace(combine(rows.unionByName(self.read())), batch)
        else:
            with cached(rows):
                affected_partitions = [
                    row[0]
                    for row in rows.select(self._partition_by).distinct().collect()
                ]
                self.replace_partitions(
                    combine(rows.unionByName(self.read(affected_partitions))),
                    affected_partitions,
                    batch,
                )

    @contextmanager
    def replacement_folder(self) -> Iterator[str]:
        """Yield a new folder path to write to. If the block succeeds, commit it as the table's only folder."""
        next_version = self._versions.last_number() + 1
        folder = _generate_version_folder_name(next_version)
        yield f"{self.path}/{folder}"
        self._versions.add(_EMPTY_MANIFEST | {"folders": [folder]}, next_version)

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        after: int = 0,
    ) -> None:
        """Compact the folders written after version ``after``, skipping partitions with only one such folder."""
        manifest = self._current()
        recent_folders = [
            folder for folder in manifest["folders"] if _parse_version(folder) > after
        ]
        partitions = (
            [
                manifest["partition_by"] and _parse_partition_value(folder)
                for folder in recent_folders
            ]
            if len(recent_folders) > 1
            else []
        )
        folder_counts = Counter(partitions)
        self._rewrite(
            [
                folder
                for folder, partition in zip(recent_folders, partitions, strict=False)
                if folder_counts[partition] > 1
            ],
            combine,
        )

    def add_parts(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Append partial results, which readers merge with ``combine``.

        Compaction is tiered: every 8th write compacts the last 8, every 64th the last 64, and so on. This keeps
        write amplification logarithmic and the number of folders per partition small.
        """
        self.append(rows, batch)
        next_version, span = self.version() + 1, 1
        while next_version % (span * _COMPACTION_INTERVAL) == 0:
            span *= _COMPACTION_INTERVAL
        if span > 1:
            self.compact(combine, after=next_version - span)

    def drop_rows(self, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected partitions."""
        manifest = self._current()
        to_delete_df = self.read().filter(condition)
        if partition_column := manifest["partition_by"]:
            affected_partitions = {
                str(row[0])
                for row in to_delete_df.select(partition_column).distinct().collect()
            }
            folders = [
                folder
                for folder in manifest["folders"]
                if _parse_partition_value(folder) in affected_partitions
            ]
        else:
            folders = [] if to_delete_df.isEmpty() else manifest["folders"]
        self._rewrite(folders, lambda rows: rows.filter(~condition.eqNullSafe(True)))

    def erase_own_superseded(self) -> None:
        """Delete the superseded folders that were written by this instance."""
        current_folders = set(self._current()["folders"])
        for folder in set(self._made) - current_folders:
            Folder(self._spark, f"{self.path}/{folder}").remove()
        self._made = [folder for folder in self._made if folder in current_folders]

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted folders. Call this only while no job is writing to the table."""
        current_folders = set(self._current()["folders"])
        partition_parents = {
            folder.split("/")[0] for folder in current_folders
        } - current_folders
        unreferenced_folders = []
        for version_folder in Folder(self._spark, self.path).names():
            if version_folder in partition_parents:
                unreferenced_folders += [
                    folder
                    for folder in self._partition_folders(version_folder)
                    if folder not in current_folders
                ]
            elif version_folder not in current_folders and version_folder.startswith(
                f"{VERSION_COLUMN}="
            ):
                unreferenced_folders.append(version_folder)
        return [f"{self.path}/{folder}" for folder in unreferenced_folders]

    def _rewrite(
        self, folders: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if not folders:
            return
        manifest = self._current()
        replaced_folders = set(folders)
        self._partition_by, self._format = manifest["partition_by"], manifest["format"]
        rows = transform(self._load(manifest, folders)).hint(
            "rebalance", *filter(None, [self._partition_by])
        )
        self._write(
            rows,
            None,
            lambda old, new: [
                folder for folder in old if folder not in replaced_folders
            ],
        )

    def _current(self) -> dict[str, Any]:
        return self._versions.latest() or _EMPTY_MANIFEST

    def _partition_folders(self, version_folder: str) -> list[str]:
        return [
            f"{version_folder}/{name}"
            for name in Folder(self._spark, f"{self.path}/{version_folder}").names()
        ]

    def _write(
        self,
        rows: DataFrame,
        batch: MicroBatch | None,
        get_retained_folders: Callable[[list[str], list[str]], list[str]],
    ) -> None:
        next_version = self._versions.last_number() + 1
        previous_manifest = self._versions.entry(next_version - 1) or _EMPTY_MANIFEST
        batches = dict(previous_manifest["batches"])
        if batch is not None:
            if batch.number == batches.get(batch.stream):
                return
            if batch.number < batches.get(batch.stream, batch.number):
                raise RuntimeError(
                    f"{self.path} is ahead of the checkpoint of {batch.stream}; was that reset?"
                )
            batches[batch.stream] = batch.number

        version_folder = _generate_version_folder_name(next_version)
        writer = rows.write.options(**_FORMAT_OPTIONS[self._format])
        writer.save(
            f"{self.path}/{version_folder}",
            format=self._format,
            partitionBy=self._partition_by,
        )
        new_folders = (
            self._partition_folders(version_folder)
            if self._partition_by
            else [version_folder]
        )
        self._made += new_folders
        metadata = {
            "format": self._format,
            "partition_by": self._partition_by,
            "schema": rows.schema.jsonValue(),
        }
        self._versions.add(
            {
                "batches": batches,
                "folders": get_retained_folders(
                    previous_manifest["folders"], new_folders
                )
                + new_folders,
            }
            | metadata,
            next_version,
        )

"""Spark session setup and helpers for reading job configuration from the session."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # With the default of 100, an application that runs several jobs repeatedly recompiles the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the INT96 default, this type carries min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Required for correct results: day and month boundaries are in UTC, and duplicate JSON keys keep the last value.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_TUNING_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Listing local directories is faster than scheduling a Spark job to do it, and local tasks have low startup overhead.
_LOCAL_TUNING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session in local mode if ``local_cores`` is set, otherwise on the spark-submit master."""
    conf = dict(_STARTUP_SETTINGS)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.ui.showConsoleProgress": "false",
        }
    spark = (
        SparkSession.builder.appName("leafstack")
        .config(map=conf | dict(extra_conf or {}))
        .getOrCreate()
    )
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Apply the required settings to a session, plus tuning defaults for keys that are not already set."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (
        _TUNING_SETTINGS | (_LOCAL_TUNING_SETTINGS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leafstack-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession) -> str:
    """Generate a unique scratch path on shared storage, under a per-application directory."""
    return f"{get_checkpoint_root(spark)}/leafstack-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def secret(spark: SparkSession, conf_key: str, trial_default: str | None = None) -> str:
    """Read a key or salt from the session config; ``trial_default`` is a fallback for trial runs only."""
    value = spark.conf.get(conf_key, None)
    if value:
        return value
    if trial_default is None:
        raise ValueError(f"Set {conf_key} before writing to an output folder.")
    log.warning("%s is not set: using the publicly known trial value", conf_key)
    return trial_default


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks overlap with other work."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

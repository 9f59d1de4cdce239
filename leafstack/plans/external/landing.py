"""Land raw responses from external sources, with an audit record for every fetch."""

import logging
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.session import run_concurrently
from leafstack.sinks.output import Output
from leafstack.sinks.table import Table
from leafstack.sources.tables import read_table

log = logging.getLogger(__name__)

_WRITE_ERRORS = (Py4JJavaError, PySparkException, OSError)


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Aggregate fetch counts, success rate, total duration and failed sources per day and category."""
    return fetches.groupBy(
        *alias_columns(
            run_date="to_date(fetched_at)", category="coalesce(category, 'unknown')"
        )
    ).agg(
        *alias_columns(
            fetches="count(*)",
            successful="count_if(success)",
            failed="count_if(NOT success)",
            success_rate_pct="100 * count_if(success) / count(*)",
            total_seconds="coalesce(sum(duration_seconds), 0)",
            failed_sources="sort_array(collect_set(source_name) FILTER (WHERE NOT success))",
        )
    )


def land_answers(fetches: DataFrame, table: Table) -> list[str]:
    """Write successful responses, partitioned by source, and return the sources that could not be written.

    All sources are written in one pass. If that fails, each is retried separately so one cannot block the rest.
    """
    responses = fetches.filter("success").select(
        "fetch_id", "subject_id", "fetched_at", "body", "source_name"
    )
    try:
        table.replace_partitions(responses)
        return []
    except _WRITE_ERRORS:
        log.exception("Landing all sources together failed; trying them one by one")

    failed_sources = []
    for (source,) in responses.select("source_name").distinct().collect():
        try:
            table.replace_partitions(responses.filter(col("source_name") == source))
        except _WRITE_ERRORS:
            log.exception("Could not land %s", source)
            failed_sources.append(source)
    return sorted(failed_sources)


@job
def external_landing_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sources: Sequence[str] | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Land external responses, partitioned by source, and return daily fetch metrics.

    ``sources`` limits the run to those sources and leaves other partitions intact. ``dry_run`` skips all writes.
    """
    fetches = read_table(spark, data_dir, "external_fetches")
    if sources is not None:
        fetches = fetches.filter(col("source_name").isin(list(sources)))
    if not dry_run:
        output = Output(spark, output_dir)
        landing_table = output.table("external_answers", partition_by="source_name")
        audit_table = output.table(
            "external_answers_audit", partition_by="source_name", file_format="json"
        )
        audit_rows = fetches.selectExpr(
            "* EXCEPT (body)",
            "octet_length(body) AS bytes",
            "sha2(body, 256) AS sha256",
        )
        writes = [
            partial(land_answers, fetches, landing_table),
            partial(audit_table.replace_partitions, audit_rows),
        ]
        failed_sources, _ = run_concurrently(spark, writes)
        if failed_sources:
            raise RuntimeError(
                f"All sources were landed except {', '.join(failed_sources)}."
            )
    return summarize_fetches(fetches)

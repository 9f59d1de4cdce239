"""Run streaming queries that write to one or more tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leafstack.folders import Folder
from leafstack.operators.evaluation import cached
from leafstack.session import run_concurrently
from leafstack.sinks.kafka import publish_if_configured
from leafstack.sinks.output import Output
from leafstack.sinks.table import MicroBatch, Table
from leafstack.sources.tables import create_empty_df

INTERVAL_SETTING = "spark.leafstack.stream.interval"

Transform = Callable[[DataFrame], DataFrame]
Handler = Callable[[DataFrame, MicroBatch], None]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged, for use as a pass-through route."""
    return rows


class Query(NamedTuple):
    """A streaming query definition: the input stream, checkpoint name and micro-batch handler.

    Operations in ``handle`` are not pushed down to the source, so apply projections and filters to ``stream``.
    """

    stream: DataFrame
    name: str
    handle: Handler
    mode: str = "append"


def run_streams(output: Output, *queries: Query, finite: bool = False) -> None:
    """Run queries concurrently, resuming each from its checkpoint in ``output``. If one fails, all are stopped.

    Returns once all input available at startup has been written. If ``spark.leafstack.stream.interval`` is set
    (e.g. ``10 seconds``) and ``finite`` is false, the queries run indefinitely at that trigger interval instead.

    After a failure, Spark replays the interrupted micro-batch. Handlers pass the batch identifier to their
    tables, which skip any batch they have already committed.
    """
    interval = None if finite else output.spark.conf.get(INTERVAL_SETTING, None)
    checkpoint_dir = f"{output.folder}/_checkpoints"

    def start_query(query: Query) -> StreamingQuery:
        return (
            query.stream.writeStream.foreachBatch(
                lambda df, batch_id: query.handle(df, MicroBatch(query.name, batch_id))
            )
            .outputMode(query.mode)
            .option("checkpointLocation", f"{checkpoint_dir}/{query.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    active_queries = []
    try:
        active_queries.extend(map(start_query, queries))
        while active_queries:
            active_queries = [
                active_query
                for active_query in active_queries
                if not active_query.awaitTermination(1)
            ]
    finally:
        for active_query in active_queries:
            active_query.stop()

    for query in queries:
        if not Folder(output.spark, f"{checkpoint_dir}/{query.name}/commits").names():
            # The query has never received data. Write an empty batch so its output tables are readable.
            query.handle(
                create_empty_df(output.spark, query.stream.schema),
                MicroBatch(query.name, -1),
            )


def deliver(table: Table, rows: DataFrame, batch: MicroBatch) -> None:
    """Publish a micro-batch to the table's Kafka topic, if configured, then append it to the table."""
    publish_if_configured(rows, table.name)
    table.append(rows, batch)


def build_append_query(stream: DataFrame, table: Table) -> Query:
    """Build a query that appends a stream to a single table."""
    return Query(stream, table.name, partial(deliver, table))


def append_routes(
    rows: DataFrame, routes: Mapping[Table, DataFrame], batch: MicroBatch
) -> None:
    """Append DataFrames derived from ``rows`` to their tables, caching the micro-batch to read and parse it once."""
    with cached(rows):
        run_concurrently(
            rows.sparkSession,
            [partial(deliver, table, df, batch) for table, df in routes.items()],
        )


def build_fan_out_query(
    stream: DataFrame, name: str, routes: Mapping[Table, Transform]
) -> Query:
    """Build a query that applies each route's transform to every micro-batch and appends the result to its table."""

    def write_batch(rows: DataFrame, batch: MicroBatch) -> None:
        append_routes(
            rows, {table: transform(rows) for table, transform in routes.items()}, batch
        )

    return Query(stream, name, write_batch)


def build_merge_on_read_query(
    stream: DataFrame, table: Table, aggregate: Transform, merge: Transform
) -> Query:
    """Build a query that appends the ``aggregate`` of each micro-batch. Apply ``merge`` when reading the table."""
    return Query(
        stream,
        table.name,
        lambda df, batch: table.add_parts(aggregate(df), merge, batch),
    )

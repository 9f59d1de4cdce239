"""Skew-tolerant window functions that spread hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, and one test rig can send a third of all
reports. A :class:`Series` samples the data and range-partitions any key that is larger than an average shuffle
partition into consecutive blocks. The window runs within each block. State from the other blocks is prepended
as a few *seed rows*, which are dropped afterwards.

Without a hot key this is a regular window. Split points only affect how work is distributed, never the result.
"""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from leafstack.functions.basics import alias_columns
from leafstack.operators.evaluation import with_columns_once

MIN_BLOCK_ROWS_SETTING = "spark.leafstack.series.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 25_000
_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 16


class WindowOrdering(NamedTuple):
    """A window's partitioning and ordering; ``str()`` renders it as SQL."""

    partition: Sequence[str]
    order: Sequence[str]

    def __str__(self) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(self.partition)} " if self.partition else ""
        )
        return f"{partition_clause}ORDER BY {', '.join(self.order)}"


class WindowScan(Protocol):
    """A window computation that can be resumed at a block boundary within a key."""

    def inputs(self) -> dict[str, str]:
        """Return the temporary input columns as row-level SQL expressions."""

    def seeds(self, series: "Series", blocks: DataFrame) -> DataFrame:
        """Return the seed rows to add to each ``_block``, given the rows of the hot keys."""

    def outputs(self, window: WindowOrdering) -> dict[str, str]:
        """Return the output columns as SQL over ``window``. They must ignore rows whose input columns are null."""


class Series:
    """Rows partitioned by ``keys`` and sorted ascending by ``order_by``; no keys means one series over all rows.

    The ordering columns must not be null. ``like`` is only read to choose split points. Pass the cheapest DataFrame
    with about the same distribution as the rows to be processed, such as the table before deduplication.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str], like: DataFrame):
        self.keys, self.order = list(keys), list(order_by)
        self._key_hash = xxhash64(lit(0), *keys).alias("_key_hash")
        self._most_cuts, self._cuts = self._find_cuts(like)

    def scan(self, df: DataFrame, *scans: WindowScan) -> DataFrame:
        """Add the output columns of all ``scans`` with a single shuffle of ``df``."""
        input_df = df.select(
            "*",
            *(column for scan in scans for column in alias_columns(**scan.inputs())),
        )
        if not self._most_cuts:
            return input_df.select(*df.columns, *self._results(scans, self.keys))

        blocks = self.locate(
            input_df.join(
                broadcast(self._cuts), self._key_hash == col("_cut_key"), "left"
            )
        )
        seeded_df = blocks.drop("_cuts").withColumn("_own", lit(True))
        for scan in scans:
            seeds = scan.seeds(self, blocks.filter("_cuts IS NOT NULL"))
            seeded_df = seeded_df.unionByName(seeds, allowMissingColumns=True)
        output_cols = self._results(scans, [*self.keys, "_block"])
        return (
            seeded_df.select(*df.columns, *output_cols, "_own")
            .filter("_own")
            .drop("_own")
        )

    def locate(
        self, df: DataFrame, name: str = "_block", position: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the index of the block containing each row, or containing the given ``position`` within its key.

        Counts the split points at or before the position using a binary search, unrolled for Spark codegen.
        """
        fields = ", ".join(
            f"{expr} AS {field}"
            for expr, field in zip(position or self.order, self.order, strict=True)
        )
        search_df = df.selectExpr("*", f"struct({fields}) AS _sought", "0 AS _passed")
        for step in (
            2**power for power in reversed(range(self._most_cuts.bit_length()))
        ):
            next_index = f"if(get(_cuts, _passed + {step - 1}) <= _sought, _passed + {step}, _passed)"
            search_df = search_df.withColumn("_passed", F.expr(next_index))
        return with_columns_once(search_df, **{name: col("_passed")}).drop(
            "_sought", "_passed"
        )

    def across_blocks(self) -> WindowOrdering:
        """Return the window ordering over per-block summary rows."""
        return WindowOrdering(self.keys, ["_block"])

    def _results(
        self, scans: Sequence[WindowScan], partition_by: Sequence[str]
    ) -> list[Column]:
        return [
            column
            for scan in scans
            for column in alias_columns(
                **scan.outputs(WindowOrdering(partition_by, self.order))
            )
        ]

    def _find_cuts(self, like: DataFrame) -> tuple[int, DataFrame | None]:
        """Return the maximum number of split points for any key, and each hot key's sorted split points (``_cuts``).

        The sample size and number of split points scale with the shuffle partition count, not the data size.
        """
        spark = like.sparkSession
        row_count = like.count()
        min_block_rows = int(
            spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_DEFAULT_MIN_BLOCK_ROWS))
        )
        hot_key_threshold = max(
            row_count // int(spark.conf.get("spark.sql.shuffle.partitions")),
            min_block_rows,
        )
        if row_count <= hot_key_threshold:
            return 0, None

        block_rows = max(hot_key_threshold // _BLOCKS_PER_PARTITION, min_block_rows)
        step = min(_SAMPLES_PER_BLOCK, block_rows)
        splits_df = (
            like.select(self._key_hash, struct(*self.order).alias("position"))
            .sample(step / block_rows, seed=0)
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY _key_hash ORDER BY position) AS rank",
            )
            .groupBy(col("_key_hash").alias("_cut_key"))
            .agg(
                *alias_columns(
                    sampled="count(*)",
                    _cuts=f"collect_list(position) FILTER (WHERE rank % {step} = 0)",
                )
            )
            .filter(col("sampled") > step * hot_key_threshold / block_rows)
            .selectExpr("_cut_key", "sort_array(_cuts) AS _cuts")
        )
        # Collect once so that every branch of the plan and every retried task sees the same split points.
        splits_table = splits_df.toArrow()
        max_splits = max(map(len, splits_table["_cuts"]), default=0)
        return max_splits, (
            spark.createDataFrame(splits_table, splits_df.schema)
            if max_splits
            else None
        )

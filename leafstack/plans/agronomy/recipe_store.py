"""The recipe store: one row per recipe, upserted from landed files and by the optimiser.

Each field has a version stamp that identifies the change that wrote it. Conflicts are resolved per field with
last-write-wins semantics, so applying changes is idempotent and order-independent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, last, lead, when

from leafstack.functions.basics import alias_columns
from leafstack.functions.parsing import cast_json_field
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import filter_since
from leafstack.plans.agronomy.recipes import newest_recipe_per_id
from leafstack.sinks.output import Output
from leafstack.sources.json_text import (
    build_string_schema,
    explode_records,
    with_records,
)
from leafstack.sources.schemas import get_column_types
from leafstack.sources.tables import read_dropped_files, read_table

STORE_TABLE = "recipe_store"
CHANGE_LOG_TABLE = "recipe_changes"

# Updatable fields and their defaults for newly inserted recipes.
RECIPE_DEFAULTS = {
    "species_variety": "Basil",
    "growth_stage": "Unknown",
    "target_temp_day": 0.0,
    "target_ec": 0.0,
    "target_ph": 0.0,
    "target_dli": 0.0,
}
FILE_SCHEMA = build_string_schema("recipe_id", *RECIPE_DEFAULTS)
_STAMP_TYPE = "struct<at: timestamp, file_id: bigint, record_no: int>"


def file_changes(files_df: DataFrame) -> DataFrame:
    """Parse recipe files into change records with ``recipe_id``, ``stamp`` and the fields (null if omitted)."""
    column_types = get_column_types("plant_recipes")
    return (
        explode_records(with_records(files_df, FILE_SCHEMA))
        .filter("doc.recipe_id IS NOT NULL")
        .select(
            "doc.recipe_id",
            *alias_columns(
                stamp="struct(landed_at AS at, file_id, record_no)",
                **{
                    field: cast_json_field(f"doc.{field}", column_types[field])
                    for field in RECIPE_DEFAULTS
                },
            ),
        )
    )


def initial_store(recipes_df: DataFrame) -> DataFrame:
    """Build the initial store from the latest version of each recipe."""
    return newest_recipe_per_id(recipes_df).selectExpr(
        "recipe_id",
        *RECIPE_DEFAULTS,
        "true AS original",
        "timestamp(NULL) AS updated_at",
        "timestamp(NULL) AS optimized_at",
        *(f"CAST(NULL AS {_STAMP_TYPE}) AS {field}_stamp" for field in RECIPE_DEFAULTS),
    )


def apply_changes(store_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert changes into the store. ``changes_df`` may omit the columns of fields that it does not update."""
    versioned_df = changes_df.selectExpr(
        "* EXCEPT (stamp)",
        "false AS original",
        "stamp.at AS updated_at",
        *(
            f"if({field} IS NULL, NULL, stamp) AS {field}_stamp"
            for field in RECIPE_DEFAULTS
            if field in changes_df.columns
        ),
    )
    merged_df = (
        store_df.unionByName(versioned_df, allowMissingColumns=True)
        .groupBy("recipe_id")
        .agg(
            *(
                expr(
                    f"max_by({f}, struct({f}_stamp)) FILTER (WHERE {f} IS NOT NULL) AS {f}"
                )
                for f in RECIPE_DEFAULTS
            ),
            *(
                expr(f"max({name}) AS {name}")
                for name in store_df.columns
                if name not in ("recipe_id", *RECIPE_DEFAULTS)
            ),
        )
    )
    return merged_df.withColumns(
        {
            field: coalesce(field, when(~col("original"), default))
            for field, default in RECIPE_DEFAULTS.items()
        }
    )


def load_store(output: Output, recipes_df: DataFrame) -> DataFrame:
    """Read the store from the output directory, or build it from the latest recipe versions if it does not exist."""
    store_table = output.table(STORE_TABLE)
    return store_table.read() if store_table.exists() else initial_store(recipes_df)


def update_store(
    output: Output, store_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Apply changes that are not yet in the change log, append them to it, and return the updated store."""
    log_table = output.table(CHANGE_LOG_TABLE)
    store_table = output.table(STORE_TABLE)
    if log_table.exists():
        changes_df = changes_df.join(log_table.read(), ["recipe_id", "stamp"], "anti")
    empty_df = store_df.limit(0).select("recipe_id", *RECIPE_DEFAULTS, "optimized_at")
    changes_df = materialise(empty_df.unionByName(changes_df, allowMissingColumns=True))
    if not (log_table.exists() and changes_df.isEmpty()):
        store_table.replace(apply_changes(store_df, changes_df))
        log_table.append(changes_df)
    return store_table.read()


def recipe_periods(recipes_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each recipe.

    Each version is valid from ``updated_at`` until ``replaced_at``. A null bound is open-ended.
    """
    recipe_window = Window.partitionBy("recipe_id").orderBy("stamp")
    is_new = ~F.max(isnull("stamp")).over(recipe_window)
    filled_cols = {
        field: coalesce(last(field, True).over(recipe_window), when(is_new, default))
        for field, default in RECIPE_DEFAULTS.items()
    }
    history_df = (
        initial_store(recipes_df)
        .select("recipe_id", *RECIPE_DEFAULTS)
        .unionByName(changes_df, allowMissingColumns=True)
    )
    validity_cols = alias_columns(
        updated_at="stamp.at", replaced_at=lead("stamp.at").over(recipe_window)
    )
    return history_df.select("recipe_id", *alias_columns(**filled_cols), *validity_cols)


def recipes_as_changed(output: Output, recipes_df: DataFrame) -> DataFrame:
    """Return the recipe table merged with the store's updates and inserts from recipe files and the optimiser."""
    if not output.table(STORE_TABLE).exists():
        return recipes_df
    override_exprs = (
        f"if({field}_stamp IS NULL AND original, NULL, {field}) AS new_{field}"
        for field in RECIPE_DEFAULTS
    )
    joined_df = recipes_df.join(
        output.table(STORE_TABLE).read().selectExpr("recipe_id", *override_exprs),
        "recipe_id",
        "full",
    )
    merged_df = joined_df.withColumns(
        {field: coalesce(f"new_{field}", field) for field in RECIPE_DEFAULTS}
    )
    return merged_df.select(recipes_df.columns).fillna(
        {"recipe_row_id": 0, "recipe_version": 0, "is_active": 1}
    )


@job
def recipe_file_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert landed recipe files into the recipe store, updating existing recipes and inserting new ones."""
    output = Output(spark, output_dir)
    store_df = load_store(output, read_table(spark, data_dir, "plant_recipes"))
    files_df = filter_since(
        read_dropped_files(spark, data_dir, "recipes"), "landed_at", since
    )
    updated_df = update_store(output, store_df, file_changes(files_df))
    change_kind_sql = "CASE WHEN NOT original THEN 'INSERTED' WHEN updated_at IS NOT NULL THEN 'UPDATED' ELSE 'KEPT' END"
    return updated_df.selectExpr(
        "recipe_id", *RECIPE_DEFAULTS, f"{change_kind_sql} AS change_kind", "updated_at"
    )

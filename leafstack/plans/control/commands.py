"""Actuator commands for modules with a nitrogen deficiency or an out-of-range vapour pressure deficit (VPD)."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from leafstack.functions.basics import alias_columns, seconds_between
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import get_last_per_key
from leafstack.operators.scans import RunningAggregates, last_non_null, total
from leafstack.operators.series import Series
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table


class BreachRule(NamedTuple):
    """A threshold rule on a telemetry column, with its alert code, priority and corrective action."""

    code: str
    measure: str
    test: str
    priority: str
    action: str

    @property
    def condition(self) -> str:
        """The SQL predicate built by substituting ``measure`` into the ``test`` template."""
        return self.test.format(self.measure)


BREACH_RULES = (
    BreachRule(
        "N_DEFICIENCY",
        "nutrient_n_total",
        "10 * {} < 9 * ref_n_target",
        "CRITICAL",
        "INJECT_N_SOLUTION",
    ),
    BreachRule(
        "HIGH_VPD_STRESS",
        "vapor_pressure_deficit",
        "{} > 1.5",
        "WARNING",
        "ACTIVATE_MISTING",
    ),
    BreachRule(
        "LOW_VPD_RISK",
        "vapor_pressure_deficit",
        "{} < 0.4",
        "WARNING",
        "INCREASE_VENTILATION",
    ),
)
_MODULE_KEY_COLUMNS = ("farm_id", "module_id")


def command_queues(telemetry_df: DataFrame) -> DataFrame:
    """Generate one command per report and breach, numbered per module: critical first, then oldest first."""
    rule_structs = ", ".join(
        f"struct({rule.condition}, '{rule.code}', '{rule.priority}', '{rule.action}', {rule.measure} AS measure)"
        for rule in BREACH_RULES
    )
    commands_df = materialise(
        telemetry_df.filter("module_id IS NOT NULL")
        .filter(" OR ".join(rule.condition for rule in BREACH_RULES))
        .selectExpr(
            "record_id",
            "event_ts",
            "farm_id",
            "module_id",
            f"inline(array({rule_structs})) AS (breached, alert_code, priority, action, measured)",
        )
        .filter("breached")
        .selectExpr("* EXCEPT (breached)", "priority != 'CRITICAL' AS can_wait")
    )
    queue_series = Series(
        _MODULE_KEY_COLUMNS, ["can_wait", "event_ts", "record_id"], like=commands_df
    )
    return queue_series.scan(
        commands_df, RunningAggregates(queue_position=total("1"))
    ).drop("can_wait")


def command_envelopes(commands_df: DataFrame) -> DataFrame:
    """Format commands as device messages.

    ``command_id`` depends only on the source record and alert code, so it can be used to detect duplicates.
    """
    return commands_df.selectExpr(
        "concat_ws('-', 'CMD', record_id, alert_code) AS command_id",
        "event_ts AS issued_at",
        "struct(farm_id, module_id) AS target",
        "action",
        "priority",
        "queue_position",
        "struct(record_id, alert_code, measured) AS values",
    )


def recovery_rates(telemetry_df: DataFrame) -> DataFrame:
    """Compute, per farm and action, how often a breach cleared in the module's next report with a non-null result.

    Reports are deduplicated by module and timestamp, keeping the last inserted, so that a resent report is not
    counted as a follow-up.
    """
    breach_conditions = {rule.code: rule.condition for rule in BREACH_RULES}
    flagged_df = telemetry_df.filter("module_id IS NOT NULL").select(
        *_MODULE_KEY_COLUMNS,
        "event_ts",
        "record_id",
        *alias_columns(**breach_conditions),
    )
    deduplicated_df = get_last_per_key(
        flagged_df, [*_MODULE_KEY_COLUMNS, "event_ts"], ["record_id"]
    )
    previous_state_aggs = {
        f"before_{code}": last_non_null(
            f"if({code} IS NULL, NULL, struct({code} AS breached, event_ts))"
        )
        for code in breach_conditions
    }
    stack_args = ", ".join(
        f"'{rule.action}', before_{rule.code}, {rule.code}" for rule in BREACH_RULES
    )
    aggs = alias_columns(
        followed_up="count(*)",
        cleared="count_if(NOT breached)",
        cleared_pct="100 * count_if(NOT breached) / count(*)",
        avg_follow_up_minutes=avg(seconds_between("earlier.event_ts", "event_ts")) / 60,
    )
    return (
        Series(_MODULE_KEY_COLUMNS, ["event_ts", "record_id"], like=telemetry_df)
        .scan(deduplicated_df, RunningAggregates(before=True, **previous_state_aggs))
        .selectExpr(
            "farm_id",
            "event_ts",
            f"stack({len(BREACH_RULES)}, {stack_args}) AS (action, earlier, breached)",
        )
        .filter("earlier.breached AND breached IS NOT NULL")
        .groupBy("farm_id", "action")
        .agg(*aggs)
    )


@job
def command_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate for each command type, per farm."""
    return recovery_rates(read_table(spark, data_dir, "telemetry"))


@job
def vital_sign_commands(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Turn nitrogen and VPD breaches into a prioritised queue of JSON commands per module."""
    envelopes_df = command_envelopes(
        command_queues(read_table(spark, data_dir, "telemetry"))
    )
    stored_df = Output(spark, output_dir).store(
        "actuator_commands", envelopes_df, file_format="json"
    )
    return stored_df.select(
        "values.record_id",
        "values.alert_code",
        "target.*",
        "priority",
        "action",
        "queue_position",
    )

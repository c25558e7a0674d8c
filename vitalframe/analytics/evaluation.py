"""Evaluate the heart-rate spike rule against human-labelled hours."""

from pyspark.sql import DataFrame

from vitalframe.alerts.rules import build_spike_rule, spike_conditions
from vitalframe.analytics.population import with_cohort
from vitalframe.functions import named_exprs, named
from vitalframe.schemas import USER_HOUR_KEY
from vitalframe.settings import DEFAULTS, Settings

# Maps each confusion matrix cell to its prediction condition and the label count column to sum.
_CONFUSION_MATRIX_CELLS = {
    "true_alarms": ("flagged", "episodes"),
    "false_alarms": ("flagged", "harmless"),
    "missed": ("NOT flagged", "episodes"),
    "true_quiet": ("NOT flagged", "harmless"),
}


def evaluate_spikes(
    hourly_df: DataFrame,
    labels_df: DataFrame,
    wearers_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the spike rule and its two conditions.

    Each 0 or 1 label that matches a row of ``hourly_df`` counts as one sample. Returns one row per
    rule and cohort with samples, and always includes a total row per rule with a null cohort.
    """
    rules = spike_conditions(settings) | {"hr_spike": build_spike_rule(settings).fires}
    label_counts_df = (
        labels_df.filter("is_anomaly IN (0, 1)")
        .groupBy(*USER_HOUR_KEY)
        .agg(
            *named(
                episodes="count_if(is_anomaly = 1)", harmless="count_if(is_anomaly = 0)"
            )
        )
    )
    flag_entries = ", ".join(
        f"'{name}', ({condition}) IS TRUE" for name, condition in rules.items()
    )
    predictions_df = (
        with_cohort(hourly_df.join(label_counts_df, list(USER_HOUR_KEY)), wearers_df)
        .selectExpr(
            "cohort",
            "episodes",
            "harmless",
            f"explode(map({flag_entries})) AS (rule, flagged)",
        )
        .withColumns(named_exprs(cohort="explode(array(cohort, NULL))"))
    )
    placeholder_df = hourly_df.sparkSession.range(1).selectExpr(
        f"explode(array{tuple(rules)}) AS rule"
    )
    count_exprs = {
        name: f"sum(IF({condition}, {count_col}, 0))"
        for name, (condition, count_col) in _CONFUSION_MATRIX_CELLS.items()
    }
    metric_cols = named_exprs(
        alert_precision="try_divide(true_alarms, true_alarms + false_alarms)",
        alert_recall="try_divide(true_alarms, true_alarms + missed)",
    )
    combined_df = predictions_df.unionByName(placeholder_df, allowMissingColumns=True)
    return (
        combined_df.groupBy("rule", "cohort")
        .agg(*named(**count_exprs))
        .withColumns(metric_cols)
    )

"""Control totals that verify a batch run lost no data between tiers.

The totals are collected as observed metrics during reads and writes, so they need no extra scan.
"""

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.pandas.types import to_arrow_schema

from vitalframe.functions import named
from vitalframe.functions.values import clamp
from vitalframe.plans.processing import Tiers, build_tiers
from vitalframe.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SAMPLES_SCHEMA,
    STRING,
    enforce_schema,
    build_schema,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.datasets import Dataset

log = logging.getLogger(__name__)

REPORT_SCHEMA = build_schema(
    tier=STRING,
    row_count=LONG,
    missing_hr=LONG,
    missing_spo2=LONG,
    total_steps=LONG,
    sleep_mins=LONG,
    max_hr=DOUBLE,
    min_spo2=DOUBLE,
    first_date=DATE,
    last_date=DATE,
)

# Maps each conserved total to the tiers in which it must match the raw readings.
CONSERVED_TOTALS = {
    "row_count": ("minute",),
    **dict.fromkeys(
        ("total_steps", "sleep_mins", "first_date", "last_date"), Tiers._fields
    ),
}

Totals = Mapping[str, Mapping[str, object]]


class ControlTotalsError(RuntimeError):
    """Raised when control totals do not reconcile across the tiers of a run."""


def build_checked_tiers(
    readings: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
) -> Dataset:
    """Write all tiers and a control totals ``report`` under ``folder``, and return the report.

    If the totals do not reconcile, ``ControlTotalsError`` is raised after the report is written.
    """
    spark = readings.sparkSession
    readings = enforce_schema(readings, SAMPLES_SCHEMA, "readings")
    tiers = Tiers.at(spark, folder, file_format)
    observations = {}

    def observe_totals(tier: str, df: DataFrame) -> DataFrame:
        observations[tier] = Observation()
        return df.observe(
            observations[tier], *_control_total_aggregates(tier, settings)
        )

    # Spark prunes an empty branch from the query plan, along with its observation.
    has_rows = build_tiers(readings, tiers, settings, watch=observe_totals)
    totals = (
        {tier: observation.get for tier, observation in observations.items()}
        if has_rows
        else None
    )
    # A stage retried after executor loss is double-counted in the observed metrics.
    if not totals or find_discrepancies(totals):
        log.info("Counting the control totals again from the stored tiers.")
        totals = recompute_totals(readings, tiers, settings)

    rows = [{"tier": tier, **metrics} for tier, metrics in totals.items()]
    report_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(REPORT_SCHEMA)), REPORT_SCHEMA
    )
    report = Dataset(spark, f"{folder}/report", REPORT_SCHEMA, file_format)
    report.write(report_df.coalesce(1), run=tiers.daily.run())
    if discrepancies := find_discrepancies(totals):
        raise ControlTotalsError("; ".join(discrepancies))
    return report


def recompute_totals(
    readings: DataFrame, tiers: Tiers, settings: Settings = DEFAULTS
) -> Totals:
    """Recompute the control totals by scanning the readings and each stored tier."""
    tier_dfs = {"raw": readings} | {
        name: tier.read() for name, tier in tiers._asdict().items()
    }
    return {
        tier: df.agg(*_control_total_aggregates(tier, settings)).first().asDict()
        for tier, df in tier_dfs.items()
    }


def find_discrepancies(totals: Totals) -> list[str]:
    """Return a message for each conserved total that differs between a tier and the raw data."""
    return [
        f"{name} is {totals[tier][name]} in {tier}, but {totals['raw'][name]} in raw"
        for name, tiers in CONSERVED_TOTALS.items()
        for tier in tiers
        if totals[tier][name] != totals["raw"][name]
    ]


def _control_total_aggregates(tier: str, settings: Settings) -> list:
    is_sample_level = tier in ("raw", "minute")
    steps_expr = "steps" if is_sample_level else "total_steps"
    date_expr = "local_date"
    if tier == "raw":
        steps_expr = clamp(steps_expr, settings.steps_range)
        date_expr = "date(ts)"
    return named(
        row_count="count(1)",
        missing_hr=f"count_if({'heart_rate' if is_sample_level else 'avg_hr'} IS NULL)",
        missing_spo2=f"count_if({'spo2' if is_sample_level else 'avg_spo2'} IS NULL)",
        total_steps=f"coalesce(sum(bigint({steps_expr})), 0)",
        sleep_mins=f"coalesce(sum({'is_sleep' if is_sample_level else 'sleep_mins'}), 0)",
        max_hr="max(heart_rate)" if is_sample_level else "max(max_hr)",
        min_spo2="min(spo2)" if is_sample_level else "min(min_spo2)",
        first_date=f"min({date_expr})",
        last_date=f"max({date_expr})",
    )

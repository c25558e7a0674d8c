"""Write the prioritised alert list and the user summaries."""

import hashlib
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vitalframe.alerts.listing import prioritise
from vitalframe.figures import Figures
from vitalframe.plans.processing import Tiers, build_tiers
from vitalframe.schemas import (
    PRIORITISED_ALERTS_SCHEMA,
    SAMPLES_SCHEMA,
    SUMMARIES_SCHEMA,
    enforce_schema,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.datasets import Dataset

log = logging.getLogger(__name__)


class Insights(NamedTuple):
    """The stored alerts and summaries."""

    alerts: Dataset
    summaries: Dataset

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Insights":
        """Return the alert and summary datasets under ``folder``."""
        return cls(
            Dataset(spark, f"{folder}/alerts", PRIORITISED_ALERTS_SCHEMA, file_format),
            Dataset(spark, f"{folder}/summaries", SUMMARIES_SCHEMA, file_format),
        )


def write_alerts(figures: Figures, alerts: Dataset, run_id: str | None = None) -> int:
    """Write the alerts from all rules in priority order, and return the alert count."""
    alerts.write(prioritise(figures.alerts(), figures.settings), run=run_id)
    alert_count = alerts.read().count()
    log.info("Raised %d alerts.", alert_count)
    return alert_count


def write_insights(figures: Figures, insights: Insights) -> int:
    """Overwrite the stored alerts and summaries, and return the alert count."""
    figures = figures.condensed()
    alert_count = write_alerts(figures, insights.alerts)
    insights.summaries.write(figures.summaries())
    return alert_count


def run_end_to_end(
    readings: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
) -> Insights:
    """Build tiers, alerts and summaries from raw readings and write them under ``folder``.

    The run ID is a content hash of the readings and settings. A restart reuses every stage that
    completed with the same run ID and rewrites the rest.
    """
    spark = readings.sparkSession
    row_count, run_id = identify(
        enforce_schema(readings, SAMPLES_SCHEMA, "readings"), settings, file_format
    )
    tiers = Tiers.at(spark, folder, file_format)
    if stale_tiers := [
        name for name, tier in tiers._asdict().items() if tier.run() != run_id
    ]:
        build_tiers(
            readings, tiers, settings, only=stale_tiers, row_count=row_count, run=run_id
        )

    figures = Figures(tiers.hourly.read(), tiers.daily.read(), settings)
    insights = Insights.at(spark, folder, file_format)
    if insights.alerts.run() != run_id:
        write_alerts(figures, insights.alerts, run_id)
    if insights.summaries.run() != run_id:
        insights.summaries.write(figures.summaries(), run=run_id)
    return insights


def identify(df: DataFrame, *options: object) -> tuple[int, str]:
    """Return the row count and a hash of the rows and ``options``, independent of row order."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    hashes = df.selectExpr(f"xxhash64({hash_inputs}) AS hash")
    totals = hashes.selectExpr(
        "count(1)", "bit_xor(hash)", "sum(hash % 1000003)"
    ).first()
    return (
        totals[0],
        hashlib.sha256(repr((*totals, *options)).encode()).hexdigest()[:32],
    )

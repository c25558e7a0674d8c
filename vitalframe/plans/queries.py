"""Batch jobs that read the tables in ``data_dir``, each writing to its own work folder.

Incremental jobs replay the tables by ``received_at``. Their cutoff dates are parameters that
default to dates in spring 2025.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.figures import Figures
from vitalframe.ingest.loading import load_export
from vitalframe.plans import exports
from vitalframe.plans.bucketed import BucketedTiers
from vitalframe.plans.control_totals import build_checked_tiers
from vitalframe.plans.erasure import StoredRun, erase_users, find_orphaned_users
from vitalframe.plans.insights import Insights, run_end_to_end, write_insights
from vitalframe.plans.merges import AlertStore, BaselineStore, ReportStore
from vitalframe.plans.processing import Tiers, build_tiers
from vitalframe.plans.publishing import ServingStore
from vitalframe.plans.refresh import IncrementalTiers
from vitalframe.schemas import SAMPLES_SCHEMA
from vitalframe.serving.users import build_overviews
from vitalframe.sources.folders import create_warehouse_folder, create_work_folder
from vitalframe.sources.tables import read_table, split_by_arrival

PREVIOUS_RUN_DATE = date(2025, 3, 31)


def process_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings, write all three tiers, and return the stored daily tier."""
    tiers = Tiers.at(spark, create_work_folder(spark, "tiers"))
    build_tiers(read_table(spark, data_dir, "readings"), tiers)
    return tiers.daily.read()


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tiers and return the stored control totals that check for data loss between them."""
    readings = read_table(spark, data_dir, "readings")
    return build_checked_tiers(readings, create_work_folder(spark, "checked")).read()


def readings_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw readings to stored summaries, and return the alerts."""
    insights = run_end_to_end(
        read_table(spark, data_dir, "readings"), create_work_folder(spark, "all")
    )
    return insights.alerts.read().drop("position", "severity_rank")


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full run, erase the users who have no account, and return the erasure receipt."""
    run = StoredRun(spark, create_work_folder(spark, "erasure"))
    run.store(read_table(spark, data_dir, "readings"))
    orphaned_users = find_orphaned_users(run, read_table(spark, data_dir, "wearers"))
    return erase_users(run, orphaned_users).read()


def generate_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries and prioritised alerts from the device reports, and return the alerts."""
    insights = Insights.at(spark, create_work_folder(spark, "insights"))
    write_insights(Figures.from_feeds(spark, data_dir), insights)
    return insights.alerts.read()


def export_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as gzipped CSV, per user and combined, and return the manifest."""
    readings = read_table(spark, data_dir, "readings")
    datasets = exports.export_readings(
        readings, create_work_folder(spark, "export"), "gzip"
    )
    return exports.build_export_manifest(datasets)


def reload_exported_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as gzipped CSV, then reload and return the combined export."""
    folder = create_work_folder(spark, "reload")
    datasets = exports.export_readings(
        read_table(spark, data_dir, "readings"), folder, "gzip"
    )
    return load_export(spark, datasets["combined"].path, folder).readings.select(
        *SAMPLES_SCHEMA.names
    )


def export_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's three JSON documents, then read them back and return them."""
    figures = Figures.from_feeds(spark, data_dir)
    return exports.read_documents(
        exports.export_documents(figures, create_work_folder(spark, "json"))
    )


def publish_serving_store(
    spark: SparkSession,
    data_dir: str,
    release_days: Sequence[date] = (PREVIOUS_RUN_DATE, date(2025, 4, 11)),
) -> DataFrame:
    """Publish the data received before each of the ``release_days``, and return the entries."""
    serving_store = ServingStore(spark, create_work_folder(spark, "serving"))
    for release, release_day in enumerate(release_days, start=1):
        figures = Figures.from_feeds(
            spark, data_dir, received_before=release_day, whole_rows=True
        )
        serving_store.publish(figures, release, release_day)
    return serving_store.read()


def serve_bucketed_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports bucketed by user, and build every user's overview without a shuffle."""
    tiers = BucketedTiers(spark, create_warehouse_folder(spark, "buckets"))
    tiers.publish(Figures.from_feeds(spark, data_dir))
    figures = tiers.figures()
    return build_overviews(figures.hourly, figures.daily)


def incremental_tier_refresh(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (PREVIOUS_RUN_DATE, date(2025, 4, 5)),
) -> DataFrame:
    """Load the readings incrementally, and return the daily tier with first and last load IDs."""
    tiers = IncrementalTiers(spark, create_work_folder(spark, "refresh"))
    loads = split_by_arrival(read_table(spark, data_dir, "readings"), cuts)
    for load_id, load_df in enumerate(loads, start=1):
        tiers.apply(load_df, load_id)
    return _cast_to_int(tiers.days_with_loads(), "first_load", "last_load")


def upsert_daily_feed(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2025, 3, 1), PREVIOUS_RUN_DATE),
) -> DataFrame:
    """Upsert the daily reports one load at a time, and return the current table."""
    report_store = ReportStore.daily(spark, create_work_folder(spark, "reports"))
    loads = split_by_arrival(read_table(spark, data_dir, "daily_feed"), cuts)
    for load_id, load_df in enumerate(loads, start=1):
        report_store.merge(load_df, load_id)
    return _cast_to_int(report_store.read(), "stored_in_load")


def reconcile_alert_store(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Refresh a previous run's alerts using all reports, and return each alert's outcome."""
    alert_store = AlertStore(spark, create_work_folder(spark, "alerts"))
    alert_store.refresh(
        Figures.from_feeds(spark, data_dir, received_before=previous_run).alerts(), 1
    )
    alert_store.refresh(Figures.from_feeds(spark, data_dir).alerts(), 2)
    return alert_store.outcome(2)


def backfill_baselines(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 27),
    last: date = date(2025, 4, 2),
    previous_run: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Backfill a previous run's baselines from ``first`` to ``last``, and return the full table."""
    reports = read_table(spark, data_dir, "hourly_feed")
    baseline_store = BaselineStore(spark, create_work_folder(spark, "backfill"))
    baseline_store.rebuild(split_by_arrival(reports, [previous_run])[0])
    baseline_store.backfill(reports, first, last)
    is_backfilled = F.col("local_date").between(first.isoformat(), last.isoformat())
    return baseline_store.dataset.read().withColumn("backfilled", is_backfilled)


def _cast_to_int(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("int") for name in columns})

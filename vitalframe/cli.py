"""Run the wearable-data jobs on Spark. Every path may be a URI of any Hadoop file system."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalframe.alerts.listing import DEFAULT_PAGE_SIZE, get_first_page
from vitalframe.figures import Figures
from vitalframe.ingest.loading import load_csv_folder, load_export
from vitalframe.plans import exports, insights, merges, processing
from vitalframe.plans.audit import audit_tiers
from vitalframe.plans.bucketed import BucketedTiers
from vitalframe.plans.control_totals import build_checked_tiers
from vitalframe.plans.erasure import StoredRun, erase_users, find_orphaned_users
from vitalframe.plans.publishing import ServingStore
from vitalframe.plans.refresh import IncrementalTiers
from vitalframe.serving import documents, requests, users
from vitalframe.session import get_spark_session
from vitalframe.settings import DEFAULTS, Range, Settings
from vitalframe.sources.datasets import FORMAT_OPTIONS, Dataset
from vitalframe.streaming import conflicts, escalations, readings, reports, uploads

LIVE_JOBS = {
    "uploads": uploads.LiveUploads,
    "dedupe": readings.LiveDeduplication,
    "clean": readings.LiveMinuteTier,
    "hourly": readings.LiveHourlyRollup,
    "oxygen-alerts": readings.LiveOxygenAlerts,
    "oxygen-escalations": escalations.LiveOxygenEscalations,
    "report-conflicts": conflicts.LiveReportConflicts,
    "wear-sessions": readings.LiveWearSessions,
    "daily": reports.LiveDailyRollup,
    "spike-alerts": reports.LiveSpikeAlerts,
    "trend-alerts": reports.LiveTrendAlerts,
    "summaries": reports.LiveSummaries,
}
_QUERY_PACKAGES = (
    "ingest tiers alerts serving plans quality analytics streaming learning".split()
)

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"vitalframe.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vitalframe").setLevel(logging.INFO)
    try:
        args.settings = _parse_settings(args.overrides)
        args.run(spark or get_spark_session(), args)
    except (
        ValueError,
        FileExistsError,
        AnalysisException,
        users.UnknownUserError,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV uploads into a typed table and a quarantine table."""
    load_csv_folder(spark, args.input, args.output, args.by_name)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Reload a CSV export of readings into a typed table and a quarantine table."""
    load_export(spark, args.input, args.output)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check stored tiers against Parquet readings for missing or stale days."""
    tiers = processing.Tiers.at(spark, args.tiers, args.tier_format)
    findings_df = audit_tiers(spark.read.parquet(args.input), tiers, args.settings)
    Dataset(spark, f"{args.output}/audit", findings_df.schema, args.format).write(
        findings_df
    )


def _process(spark: SparkSession, args: Arguments) -> None:
    """Build the minute, hourly and daily tiers from Parquet readings, with their control totals."""
    readings_df = spark.read.parquet(args.input)
    if args.if_missing:
        tiers = processing.Tiers.at(spark, args.output, args.format)
        processing.ensure_tiers(readings_df, tiers, args.settings)
    else:
        build_checked_tiers(readings_df, args.output, args.settings, args.format)


def _process_csv(spark: SparkSession, args: Arguments) -> None:
    """Build the three tiers from a folder of CSV uploads."""
    processing.process_csv_folder(
        spark, args.input, args.output, args.settings, args.format, args.by_name
    )


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Build tiers, alerts and summaries from Parquet readings, reusing completed stages."""
    readings_df = spark.read.parquet(args.input)
    if args.keep_raw:
        StoredRun(spark, args.output, args.format).store(readings_df, args.settings)
    else:
        insights.run_end_to_end(readings_df, args.output, args.settings, args.format)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Permanently erase users from the output of run-all and print the receipt's path."""
    run = StoredRun(spark, args.input, args.format)
    user_ids_path = args.users or args.all_but
    user_ids_df = spark.read.parquet(user_ids_path)
    print(
        erase_users(
            run, user_ids_df if args.users else find_orphaned_users(run, user_ids_df)
        ).path
    )


def _insights(spark: SparkSession, args: Arguments) -> None:
    """Write the prioritised alerts and the user summaries."""
    outputs = insights.Insights.at(spark, args.output, args.format)
    insights.write_insights(_load_figures(spark, args), outputs)


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print users, summaries, a page of alerts, or a user's profile, days or trends, as JSON."""
    if args.view in ("profile", "daily", "trend") and not args.user:
        raise ValueError(f"the {args.view} view needs --user")
    figures = _load_figures(spark, args).of_user(
        None if args.view == "users" else args.user
    )
    views = {
        "users": lambda: figures.users().orderBy("user_id"),
        "summary": lambda: documents.build_summary_documents(figures.summaries()),
        "profile": lambda: documents.build_profile_documents(
            figures.summaries(), figures.alerts(), args.settings
        ),
        "daily": lambda: documents.build_daily_documents(figures.daily, args.days),
        "trend": lambda: documents.build_trend_documents(figures.daily),
        "alerts": lambda: get_first_page(
            figures.alerts(),
            args.limit,
            severity=args.severity,
            alert_type=args.type,
            settings=args.settings,
        ),
    }
    for (line,) in (
        views[args.view]().selectExpr(documents.to_json_expr("*")).toLocalIterator()
    ):
        print(line)


def _export_readings(spark: SparkSession, args: Arguments) -> None:
    """Export Parquet readings as CSV, per user and combined, with a manifest of both copies."""
    exported = exports.export_readings(
        spark.read.parquet(args.input), args.output, args.compression
    )
    manifest_df = exports.build_export_manifest(exported)
    Dataset(spark, f"{args.output}/manifest", manifest_df.schema, "csv").write(
        manifest_df
    )


def _export_documents(spark: SparkSession, args: Arguments) -> None:
    """Export every user's profile, recent days and trends as JSON lines."""
    exports.export_documents(_load_figures(spark, args), args.output)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a release to the serving store."""
    ServingStore(spark, args.output).publish(
        _load_figures(spark, args), args.number, args.today
    )


def _bucket(spark: SparkSession, args: Arguments) -> None:
    """Write the hourly and daily tables bucketed by user, so reads avoid a shuffle."""
    BucketedTiers(spark, args.output).publish(_load_figures(spark, args), args.buckets)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply one batch of Parquet readings to the incrementally maintained tiers."""
    tiers = IncrementalTiers(spark, args.output, args.settings)
    tiers.apply(spark.read.parquet(args.input), args.number)


def _merge_daily(spark: SparkSession, args: Arguments) -> None:
    """Upsert one batch of daily reports into the table of current reports."""
    merges.ReportStore.daily(spark, args.output).merge(
        spark.read.parquet(args.input), args.number
    )


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored alerts, recording which were raised, changed or withdrawn."""
    merges.AlertStore(spark, args.output).refresh(
        _load_figures(spark, args).alerts(), args.number
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute the stored baselines for a date range from hourly reports."""
    baseline_store = merges.BaselineStore(spark, args.output, args.settings)
    baseline_store.backfill(spark.read.parquet(args.input), args.first, args.last)


def _live(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job = LIVE_JOBS[args.job](spark, args.output, args.settings)
    job.start(
        job.source(args.input, args.files_per_batch), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables, and write its result and any model."""
    query = discover_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = (
        {"folder": f"{args.output}/{args.name}_model"}
        if "folder" in query_params
        else {}
    )
    if args.cutoff:
        if "cutoff" not in query_params:
            raise ValueError(f"{args.name} takes no cutoff")
        options["cutoff"] = args.cutoff
    result_df = query(spark, args.input, **options)
    Dataset(spark, f"{args.output}/{args.name}", result_df.schema, args.format).write(
        result_df
    )


def _load_figures(spark: SparkSession, args: Arguments) -> Figures:
    if args.source == "feeds":
        return Figures.from_feeds(spark, args.input, args.settings)
    if args.source == "buckets":
        return BucketedTiers(spark, args.input).figures(args.settings)
    if args.source == "refreshed":
        tiers = IncrementalTiers(spark, args.input)
    else:
        tiers = processing.Tiers.at(spark, args.input, args.source)
    return Figures(tiers.hourly.read(), tiers.daily.read(), args.settings)


def _location(text: str) -> str:
    return text.rstrip("/") or text


def _parse_settings(overrides: Sequence[str]) -> Settings:
    parsed_overrides = {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in vars(DEFAULTS):
            raise ValueError(
                f"unknown setting {name!r}; choose from {', '.join(vars(DEFAULTS))}"
            )
        try:
            values = json.loads(f"[{raw_value}]")
            parsed_overrides[name] = Range(*values) if len(values) != 1 else values[0]
        except (ValueError, TypeError):
            raise ValueError(
                f"{name} takes a number, true, false or LOW,HIGH"
            ) from None
    return replace(DEFAULTS, **parsed_overrides)


def _build_parser() -> Parser:
    def make_option(*flags: str, **kwargs: object) -> Parser:
        parent_parser = Parser(add_help=False)
        parent_parser.add_argument(*flags, **kwargs)
        return parent_parser

    input_opt = make_option(
        "--input", type=_location, required=True, help="file or folder to read"
    )
    output_opt = make_option(
        "--output", type=_location, required=True, help="folder to write below"
    )
    format_opt = make_option(
        "--format",
        choices=list(FORMAT_OPTIONS),
        default="parquet",
        help="of the output",
    )
    by_name_opt = make_option(
        "--by-name", action="store_true", help="accept any order of columns"
    )
    number_opt = make_option(
        "--number", type=int, required=True, help="rises with every load or release"
    )
    settings_opt = make_option(
        "--set",
        action="append",
        dest="overrides",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting, such as spike_hr=140 or spo2_range=80,100",
    )
    source_opt = make_option(
        "--source",
        choices=[*FORMAT_OPTIONS, "refreshed", "buckets", "feeds"],
        default="parquet",
        help="the input holds tiers of this format, those of refresh or bucket, or the reports",
    )

    parser = Parser(prog="vitalframe", description=__doc__)
    parser.set_defaults(overrides=[])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: Parser) -> Parser:
        subparser = subparsers.add_parser(
            name,
            parents=[input_opt, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, output_opt, by_name_opt)
    add_command("reload", _reload, output_opt)
    process = add_command("process", _process, output_opt, format_opt, settings_opt)
    process.add_argument(
        "--if-missing", action="store_true", help="keep complete tiers"
    )
    process_csv = add_command(
        "process-csv", _process_csv, output_opt, by_name_opt, settings_opt
    )
    process_csv.add_argument(
        "--format", choices=list(FORMAT_OPTIONS), default="csv", help="of the output"
    )
    add_command("insights", _insights, source_opt, output_opt, format_opt, settings_opt)
    run_all = add_command("run-all", _run_all, output_opt, format_opt, settings_opt)
    run_all.add_argument(
        "--keep-raw", action="store_true", help="store the readings with the run"
    )
    erase = add_command("erase", _erase)
    erase.add_argument(
        "--format", choices=list(FORMAT_OPTIONS), default="parquet", help="of the run"
    )
    user_selection = erase.add_mutually_exclusive_group(required=True)
    user_selection.add_argument(
        "--users", type=_location, help="Parquet table of each user_id to erase"
    )
    user_selection.add_argument(
        "--all-but", type=_location, help="Parquet table of each user_id to keep"
    )
    audit = add_command("audit", _audit, output_opt, format_opt, settings_opt)
    audit.add_argument(
        "--tiers", type=_location, required=True, help="folder of the stored tiers"
    )
    audit.add_argument("--tier-format", choices=list(FORMAT_OPTIONS), default="parquet")

    show = add_command("show", _show, source_opt, settings_opt)
    show.add_argument("view", choices=requests.ENDPOINTS)
    for flag in ("--user", "--severity", "--type"):
        show.add_argument(flag)
    show.add_argument("--limit", type=int, default=DEFAULT_PAGE_SIZE)
    show.add_argument("--days", type=int, default=users.DEFAULT_RECENT_DAYS)

    export = add_command("export-readings", _export_readings, output_opt)
    export.add_argument(
        "--compression", choices=["gzip"], help="without it, files are plain text"
    )
    add_command(
        "export-documents", _export_documents, source_opt, output_opt, settings_opt
    )
    publish = add_command(
        "publish", _publish, source_opt, output_opt, number_opt, settings_opt
    )
    publish.add_argument("--today", type=date.fromisoformat, default=date.today())

    bucket = add_command("bucket", _bucket, source_opt, output_opt, settings_opt)
    bucket.add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )

    add_command("refresh", _refresh, output_opt, number_opt, settings_opt)
    add_command("merge-daily", _merge_daily, output_opt, number_opt)
    add_command(
        "reconcile", _reconcile, source_opt, output_opt, number_opt, settings_opt
    )
    backfill = add_command("backfill", _backfill, output_opt, settings_opt)
    for flag in ("--first", "--last"):
        backfill.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )

    live = add_command("live", _live, output_opt, settings_opt)
    live.add_argument("job", choices=list(LIVE_JOBS))
    live.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    live.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, output_opt, format_opt)
    query.add_argument(
        "name", choices=list(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model learns from before it"
    )
    return parser

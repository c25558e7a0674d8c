"""End-to-end tests for the CLI: argument parsing, output files and console output."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_reading_rows, table
from vitalframe.cli import main, discover_queries
from vitalframe.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("raw")
    rows = make_reading_rows(heart_rate=[145] * 90, spo2=[91] * 90, steps=[10] * 90)
    pq.write_table(
        table(INPUT_SCHEMAS["readings"], rows), input_dir / "readings.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def tiers(spark, raw, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tiers"))
    main(["process", "--input", raw, "--output", output_dir, "--format", "csv"], spark)
    return ["--input", output_dir, "--source", "csv"]


def test_setting_overrides_apply_to_alert_rules(spark, tiers, folder):
    main(["insights", *tiers, "--output", folder, "--set", "spike_hr=140"], spark)
    alerts = pq.read_table(Path(folder, "alerts"))
    assert alerts["type"].to_pylist() == ["hr_spike", "hr_spike", "low_spo2"]


@pytest.mark.parametrize(
    "view, key, value",
    [
        ("summary", "7d_avg_steps", 900),
        ("profile", "alert_count", 1),
        ("daily", "days", 1),
        ("trend", "user_id", "ann"),
        ("alerts", "total", 1),
    ],
)
def test_views_print_json(spark, tiers, capsys, view, key, value):
    main(["show", view, *tiers, "--user", "ann"], spark)
    assert json.loads(capsys.readouterr().out)[key] == value


@pytest.mark.parametrize("view", ["users", "summary"])
def test_views_without_user_filter(spark, tiers, capsys, view):
    main(["show", view, *tiers], spark)
    assert json.loads(capsys.readouterr().out)["user_id"] == "ann"


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["summary", "--user", "nobody"], "no daily data for user 'nobody'"),
        (["profile"], "needs --user"),
        (["alerts", "--limit", "0"], "from 1 to 500"),
        (["daily", "--user", "ann", "--days", "31"], "from 1 to 30"),
        (["alerts", "--set", "spike=1"], "unknown setting"),
        (["alerts", "--set", "spike_hr=high"], "takes a number"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tiers, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main(["show", *arguments, *tiers], spark)
    assert complaint in capsys.readouterr().err


def test_streaming_job_processes_available_input_and_exits(spark, raw, folder):
    main(["live", "oxygen-alerts", "--input", raw, "--output", folder], spark)
    assert pq.read_table(Path(folder, "notifications"))["event"].to_pylist() == [
        "raised"
    ]


def test_queries_are_documented_and_run_by_name(spark, raw, folder):
    assert all(query.__doc__ for query in discover_queries().values())
    main(["query", "validate_readings", "--input", raw, "--output", folder], spark)
    assert pq.read_table(Path(folder, "validate_readings"))[
        "row_count"
    ].to_pylist() == [90]


def test_gzip_export_round_trips(spark, raw, folder):
    main(
        [
            "export-readings",
            "--input",
            raw,
            "--output",
            folder,
            "--compression",
            "gzip",
        ],
        spark,
    )
    assert {part.suffix for part in Path(folder, "combined").glob("part-*")} == {".gz"}
    main(["reload", "--input", f"{folder}/combined", "--output", folder], spark)
    assert (
        pq.read_table(f"{folder}/lines/rejected=false")["steps"].to_pylist()
        == [10] * 90
    )

"""Small synthetic input tables with a high density of edge cases.

Values are sampled from short lists near the thresholds, so that rounding ties, boundary values,
duplicates and long gaps occur frequently.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.support import table
from vitalframe.schemas import INPUT_SCHEMAS

USERS = [
    "ann",
    "Ann",
    "ann ",
    'ward 4/bed,"2"\\',
    "line\r\nbreak",
    "会员",
    "～",
    "\U0001f600",
]
HEADER = "user_id,timestamp,heart_rate,spo2,steps,is_sleep"

# Synthetic CSV lines that are deliberately malformed.
MALFORMED_LINES = [
    "",
    " ",
    HEADER,
    "ann,2025-03-09T02:30:00,70",
    "ann,2025-03-09T02:30:00,70,97,0,0,",
    '"ann,2025-03-09T02:30:00,70,97,0,0',
    '"ann"x,2025-03-09T02:30:00,70,97,0,0',
    'a"nn,2025-03-09T02:30:00,70,97,0,0',
    '"",2025-03-09T02:30:00,70,97,0,0',
    "ann,2025-02-30T02:30:00,70,97,0,0",
    "ann,2025-03-09T24:00:00,70,97,0,0",
    "ann,2025-03-09T23:59:60,70,97,0,0",
    "ann,2025-03-09 02:30:00,70,97,0,0",
    "ann,2025-03-09T02:30:00.5,70,97,0,0",
    "ann,2025-03-09T02:30:00, 70,97,0,0",
    "ann,2025-03-09T02:30:00,7e1,97,0,0",
    "ann,2025-03-09T02:30:00,70.,97,0,0",
    "ann,2025-03-09T02:30:00,70,nan,0,0",
    "ann,2025-03-09T02:30:00,70,97\u2028,0,0",
    "ann,2025-03-09T02:30:00,70,97,+1,0",
    "ann,2025-03-09T02:30:00,70,97,٣,0",
    "ann,2025-03-09T02:30:00,70,97,9223372036854775808,0",
    "ann,2025-03-09T02:30:00,70,97,0,2",
    '"x,' * 5000,
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    hourly_reports = _generate_reports(
        rng, datetime(2025, 3, 20), timedelta(hours=1), 1
    )
    rows_by_table = {
        "readings": _generate_readings(rng),
        "hourly_feed": hourly_reports,
        "daily_feed": _generate_reports(
            rng, datetime(2025, 2, 20), timedelta(days=1), 6
        ),
        "upload_lines": _generate_upload_lines(rng),
        "hour_labels": [
            report | {"label_id": label_id, "is_anomaly": rng.choice([0, 0, 1, None])}
            for label_id, report in enumerate(rng.choices(hourly_reports, k=300))
        ],
        "api_requests": _generate_requests(rng),
        "wearers": [
            {"user_id": "ann", "cohort": "athlete", "model_id": 5},
            {"user_id": "Ann", "cohort": None, "model_id": 1440},
            {"user_id": "ann ", "cohort": "unknown", "model_id": 99},
            {"user_id": "会员", "cohort": "", "model_id": None},
            {"user_id": "idle", "cohort": "senior", "model_id": 1},
        ],
        "device_models": [
            {"model_id": minutes, "sample_minutes": minutes} for minutes in (1, 5, 1440)
        ],
    }
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        pq.write_table(table(INPUT_SCHEMAS[name], rows), output_dir / f"{name}.parquet")


def _with_missing_runs(rng, values, missing_values):
    """Yield values indefinitely, with missing runs whose lengths are near the gap-fill limits."""
    while True:
        yield from rng.choices(values, k=rng.choice([1, 2, 9, 40]))
        yield from rng.choices(
            missing_values, k=rng.choice([0, 1, 5, 6, 10, 11, 14, 15, 30])
        )


def _generate_readings(rng):
    rows = []
    gap_seconds = [0, 0.001, 20] + [60] * 25 + [300, 301, 1800, 1800.000001]
    start_times = [
        datetime(2025, 3, 9, 1),
        datetime(2025, 3, 30, 22),
        datetime(2025, 4, 4, 21),
    ]
    for user_index, user in enumerate(USERS):
        heart_rates = _with_missing_runs(
            rng, [0, 29.9, 60.1, 60.2, 72.3, 150, 160, 255], [None, math.nan]
        )
        spo2_values = _with_missing_runs(
            rng, [0, 70, 89.9, 90, 92.9, 93, 97.1, 127], [None, math.nan]
        )
        for ts in start_times if user_index < 2 else start_times[1:]:
            for _ in range(1 if user == USERS[-1] else 150):
                ts += timedelta(seconds=rng.choice(gap_seconds))
                delay = timedelta(hours=rng.choice([-1, 24, 25, 130] + [0] * 12))
                row = {
                    "user_id": user,
                    "ts": ts,
                    "heart_rate": next(heart_rates),
                    "spo2": None if user == "Ann" else next(spo2_values),
                    "steps": rng.choice([None, -1, 0, 0, 7, 300, 65535]),
                    "is_sleep": (
                        None if user == "ann " else rng.choice([None, 0, 1, 1, 1])
                    ),
                    "received_at": ts + delay,
                }
                late_duplicate = row | {"received_at": ts + timedelta(days=3)}
                rows += rng.choice([[row]] * 20 + [[row, row], [row, late_duplicate]])
    return rows


def _generate_reports(rng, start, period, sleep_scale):
    rows = []
    missing_values = [None, math.nan]
    for user_index, user in enumerate([*USERS, "", f"only every {period}"]):
        ts, count = start, 0
        while ts < datetime(2025, 4, 6) and count < (1 if user_index == 7 else 400):
            ts += period * rng.choice([1] * 20 + [2, 9])
            count += 1
            heart_rates = {1: [70.0], 2: [50.0 + count]}.get(
                user_index, [70.1, 70.2, 71.5] * 9 + [30, 120]
            )
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                row = {
                    "report_id": len(rows),
                    "user_id": user,
                    "local_date": ts.date(),
                    "local_hour": ts.hour,
                    "avg_hr": rng.choice(
                        heart_rates
                        if user_index in (1, 2)
                        else heart_rates + missing_values
                    ),
                    "max_hr": rng.choice(
                        [90.5] * 12 + [149.9, 150, 160, 162.5] + missing_values
                    ),
                    "min_spo2": rng.choice(
                        [0, 89.9, 90, 92.9, 93, 96, 97] + missing_values
                    ),
                    "avg_spo2": (
                        None
                        if user_index == 3
                        else rng.choice([97.25, 97.3, 98] + missing_values)
                    ),
                    "total_steps": rng.choice([None, -1, 2999, 3000, 3001, 8000]),
                    "sleep_mins": rng.choice(
                        [None, *(sleep_scale * n for n in (57, 60, 63))]
                    ),
                    "received_at": ts + timedelta(days=rng.choice([0, 0, 1, 6])),
                }
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_upload_lines(rng):
    def make_csv_line(header, index):
        fields = {
            "user_id": rng.choice(
                ["ann", "Ann", " ann ", '"ward 4/bed,""2""\\"', "会员", "#1"]
            ),
            "timestamp": (
                datetime(2025, 3, 9) + timedelta(minutes=7 * index)
            ).isoformat(),
            "heart_rate": rng.choice(
                ["", "NaN", "-5", "060", "72.125", "72.35", '"80.1"']
            ),
            "spo2": rng.choice(["", '""', "NaN", "97.005", "127"]),
            "steps": rng.choice(["", "-1", "007", "-9223372036854775808"]),
            "is_sleep": rng.choice(["", "0", '"1"']),
        }
        return ",".join(
            fields.pop(name.strip('"'), "other") for name in header.split(",")
        )

    headers = [
        HEADER,
        "timestamp,battery,user_id,spo2,spo2",
        '"user_id","timestamp",heart_rate,spo2,steps,is_sleep',
        "user_id,recorded,heart_rate",
        HEADER.upper(),
        HEADER.replace(",", ";"),
        '"user_id,timestamp',
        "",
    ]
    valid_lines = [make_csv_line(HEADER, index) for index in range(250)]
    files = [
        [header, *(make_csv_line(header, n) for n in range(30)), *MALFORMED_LINES]
        for header in headers
    ]
    files += [
        ["\ufeff" + HEADER, *valid_lines],
        [HEADER, *valid_lines[:20]],
        [HEADER],
        valid_lines[:3],
    ]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    file_without_first_line = [(2, HEADER), (5, valid_lines[0])]
    return rows + [
        {"file_id": -1, "line_no": n, "line_text": t}
        for n, t in file_without_first_line
    ]


def _generate_requests(rng):
    choices = {
        "endpoint": ["users", "summary", "profile", "trend", "Alerts"]
        + ["alerts", "daily"] * 3,
        "user_id": [*USERS, None, None, "", "nobody", "only every 1:00:00"],
        "severity": [None, None, "", "critical", "warning", "Critical"],
        "alert_type": [
            None,
            None,
            "",
            "hr_spike",
            "low_spo2",
            "rhr_rising_trend",
            "other",
        ],
        "max_alerts": [None, 0, 1, 3, 500, 501, -(2**31)],
        "max_days": [None, 0, 1, 30, 31, 2**31 - 1],
    }
    return [
        {"request_id": request_id}
        | {name: rng.choice(values) for name, values in choices.items()}
        for request_id in range(600)
    ]

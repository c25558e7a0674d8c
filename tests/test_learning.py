"""Model tests using held-out labels, brute-force references and minimal training data."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    days,
    create_df,
    make_hourly_rows,
    hours,
    readings,
    run_sql,
    collect_tuples,
)
from vitalframe.functions import named_exprs
from vitalframe.learning import anomalies, federated, forecasts, peers, shapes, sleep
from vitalframe.learning.queries import LAST_TWO_WEEKS_START, LAST_WEEK_START
from vitalframe.schemas import INPUT_SCHEMAS, USER_HOUR_KEY
from vitalframe.sources.tables import read_table
from vitalframe.tiers import duckdb_sql as tiers_sql
from vitalframe.tiers.feeds import read_daily_feed, read_hourly_feed


def local(df):
    return df.toArrow().to_pandas()


def reference_auc(scores, is_positive):
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    rank_sum = scores.rank()[is_positive].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def join_labels(scored_pdf, labels_df):
    return scored_pdf.merge(local(labels_df).dropna(), on=list(USER_HOUR_KEY))


def perturb_from_cutoff(df, time_column, cutoff, **replacements):
    """Replace column values on and after the cutoff date, to test for data leakage."""
    from_cutoff = f"CAST({time_column} AS DATE) >= DATE '{cutoff}'"
    return df.withColumns(
        named_exprs(
            **{
                name: f"IF({from_cutoff}, {value}, {name})"
                for name, value in replacements.items()
            }
        )
    )


def test_anomaly_scores_rank_health_episodes_first(spark, medium_tables, folder):
    labels_df = read_table(spark, medium_tables, "hour_labels")
    result = anomalies.score_anomalous_hours(
        read_hourly_feed(spark, medium_tables), labels_df, folder
    )
    scored_pdf = local(result.rows)
    labelled_pdf = join_labels(scored_pdf, labels_df)

    assert len(scored_pdf) == run_sql(medium_tables, tiers_sql.HOURS).num_rows
    assert np.isfinite(scored_pdf.score).all()
    ranked_pdf = scored_pdf.sort_values(
        ["score", *USER_HOUR_KEY], ascending=[False, True, True, True]
    )
    assert ranked_pdf.flagged.tolist() == [
        rank < 0.02 * len(ranked_pdf) for rank in range(len(ranked_pdf))
    ]
    auc = reference_auc(labelled_pdf.score, labelled_pdf.is_anomaly == 1)
    assert auc >= 0.75
    assert result.quality == pytest.approx(auc, abs=0.001)


def test_episode_classifier_generalises_to_held_out_labels(
    spark, medium_tables, folder
):
    reports_df = read_hourly_feed(spark, medium_tables)
    labels_df = read_table(spark, medium_tables, "hour_labels")
    result = anomalies.classify_hours(
        reports_df, labels_df, LAST_TWO_WEEKS_START, folder
    )
    labelled_pdf = join_labels(local(result.rows), labels_df)
    assert reference_auc(labelled_pdf.probability, labelled_pdf.is_anomaly == 1) >= 0.8

    flipped_df = perturb_from_cutoff(
        labels_df, "local_date", LAST_TWO_WEEKS_START, is_anomaly="1 - is_anomaly"
    )
    flipped_result = anomalies.classify_hours(
        reports_df, flipped_df, LAST_TWO_WEEKS_START, folder
    )
    assert_same_rows(flipped_result.rows, result.rows)
    assert flipped_result.quality == pytest.approx(1 - result.quality)


def test_erratic_half_hours_have_highest_reconstruction_error(
    spark, medium_tables, folder
):
    scored_df = shapes.score_half_hours(
        read_table(spark, medium_tables, "readings"), folder
    )
    minutes_sql = f"""
        SELECT user_id, date_trunc('minute', ts) AS minute, avg(heart_rate) AS rate
        FROM ({tiers_sql.READINGS}) WHERE heart_rate BETWEEN 30 AND 220 GROUP BY ALL"""
    windows_sql = f"""
        SELECT user_id, time_bucket(INTERVAL 30 MINUTES, minute) AS window_start,
               count(*) AS minutes, min(rate) AS min_hr, max(rate) AS max_hr
        FROM ({minutes_sql}) GROUP BY ALL HAVING count(*) >= 24"""
    assert_same_rows(scored_df.drop("score"), run_sql(medium_tables, windows_sql))

    scored_pdf = local(scored_df)
    hr_range = scored_pdf.max_hr - scored_pdf.min_hr
    is_unambiguous = (hr_range >= 50) | (hr_range <= 20)
    assert (scored_pdf.score >= 0).all()
    assert (
        scored_pdf.score.mean()
        < np.var(run_sql(medium_tables, minutes_sql)["rate"]) / 2
    )
    assert (
        reference_auc(scored_pdf.score[is_unambiguous], hr_range[is_unambiguous] >= 50)
        >= 0.9
    )


def test_detects_sleep_without_label_leakage(spark, medium_tables, folder):
    readings_df = read_table(spark, medium_tables, "readings")
    result = sleep.detect_sleep(readings_df, LAST_WEEK_START, f"{folder}/true")
    scored_pdf = local(result.rows)
    expected_sql = (
        f"FROM readings WHERE ts >= DATE '{LAST_WEEK_START}' OR is_sleep IS NULL"
    )
    assert len(scored_pdf) == run_sql(medium_tables, expected_sql).num_rows
    assert scored_pdf.sleep_probability.between(0, 1).all()

    labelled_pdf = scored_pdf.dropna()
    accuracy = ((labelled_pdf.sleep_probability >= 0.5) == labelled_pdf.is_sleep).mean()
    assert (
        reference_auc(labelled_pdf.sleep_probability, labelled_pdf.is_sleep == 1)
        >= 0.92
    )
    assert result.quality == pytest.approx(accuracy)
    assert accuracy >= 0.88

    flipped_df = perturb_from_cutoff(
        readings_df, "ts", LAST_WEEK_START, is_sleep="1 - is_sleep"
    )
    flipped_result = sleep.detect_sleep(
        flipped_df, LAST_WEEK_START, f"{folder}/flipped"
    )
    assert flipped_result.quality == pytest.approx(1 - accuracy)


def test_forecasts_beat_naive_baseline_without_leakage(spark, medium_tables, folder):
    reports_df = read_daily_feed(spark, medium_tables)
    result = forecasts.forecast_week(reports_df, LAST_WEEK_START, f"{folder}/true")
    forecast_pdf = local(result.rows)
    history_pdf = local(reports_df).melt(
        ["user_id", "local_date"], forecasts.FORECAST_METRICS, "metric"
    )
    history_pdf = (
        history_pdf[history_pdf.local_date < LAST_WEEK_START]
        .dropna()
        .sort_values("local_date")
    )
    series_stats = history_pdf.groupby(["user_id", "metric"]).value.agg(
        ["size", "last"]
    )

    assert len(forecast_pdf) == 7 * (series_stats["size"] >= 14).sum()
    assert (forecast_pdf.lower_bound >= 0).all()
    assert forecast_pdf.forecast.between(
        forecast_pdf.lower_bound, forecast_pdf.upper_bound
    ).all()
    eval_pdf = forecast_pdf.dropna().join(series_stats, on=["user_id", "metric"])
    assert (
        0.65
        <= eval_pdf.actual.between(eval_pdf.lower_bound, eval_pdf.upper_bound).mean()
        <= 0.92
    )
    abs_errors = eval_pdf[["forecast", "last"]].sub(eval_pdf.actual, axis=0).abs()
    mae = abs_errors.groupby(eval_pdf.metric).mean()
    assert (mae.forecast / mae["last"]).mean() <= 0.97
    reported_mae = [row.mean_absolute_error for row in result.accuracy]
    assert reported_mae == pytest.approx(mae.forecast.tolist())

    perturbed_df = perturb_from_cutoff(
        reports_df, "local_date", LAST_WEEK_START, avg_hr="200", total_steps="NULL"
    )
    perturbed_result = forecasts.forecast_week(
        perturbed_df, LAST_WEEK_START, f"{folder}/altered"
    )
    assert_same_rows(perturbed_result.rows.drop("actual"), result.rows.drop("actual"))


def test_predicts_low_activity_weeks_without_leakage(spark, medium_tables, folder):
    reports_df = read_daily_feed(spark, medium_tables)
    result = forecasts.predict_low_activity_risk(
        reports_df, LAST_TWO_WEEKS_START, folder
    )
    daily_steps = {
        row[:2]: row[2]
        for row in collect_tuples(reports_df, "user_id", "local_date", "total_steps")
    }
    for user_id, local_date, outcome in collect_tuples(
        result.rows, "user_id", "local_date", "outcome"
    ):
        next_week_steps = [
            daily_steps.get((user_id, local_date + timedelta(days=offset)))
            for offset in range(1, 8)
        ]
        next_week_steps = [steps for steps in next_week_steps if steps is not None]
        assert outcome == (
            np.mean(next_week_steps) < 3000 if len(next_week_steps) >= 3 else None
        )
    labelled_pdf = local(result.rows).dropna()
    assert reference_auc(labelled_pdf.risk, labelled_pdf.outcome.astype(bool)) >= 0.9

    cutoff = date(2025, 3, 26)
    perturbed_df = perturb_from_cutoff(
        reports_df, "local_date", cutoff, total_steps="0"
    )
    perturbed_result = forecasts.predict_low_activity_risk(
        perturbed_df, LAST_TWO_WEEKS_START, folder
    )
    before_cutoff = f"local_date < DATE '{cutoff}'"
    assert_same_rows(
        *(
            run.rows.where(before_cutoff).drop("outcome")
            for run in (perturbed_result, result)
        )
    )


def test_user_clusters_are_compact_and_deterministic(spark, medium_tables, folder):
    reports_df = read_daily_feed(spark, medium_tables)
    clusters_df = peers.cluster_users(reports_df, folder)
    clusters_pdf = local(clusters_df)
    features = clusters_pdf[["mean_hr", "mean_steps", "mean_sleep_mins"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf.cluster).mean()
    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster
    ]

    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.55 * (scaled_features.values**2).sum()
    saved_centroids = (
        pd.read_parquet(Path(folder, "centres")).set_index("cluster").sort_index()
    )
    assert np.allclose(
        saved_centroids[features.columns], features.groupby(clusters_pdf.cluster).mean()
    )
    assert_same_rows(
        peers.cluster_users(reports_df.repartition(5), folder), clusters_df
    )


def test_federated_averaging_matches_per_user_reference(spark, folder):
    rng = random.Random(1)
    columns_by_user = {
        f"user {size}": {
            "avg_hr": [rng.randrange(500, 1500) / 10 for _ in range(size)],
            "total_steps": [rng.randrange(-100, 4000) for _ in range(size)],
            "sleep_mins": [rng.randrange(-5, 70) for _ in range(size)],
        }
        for size in (1, 4, 40)
    }
    rows = [
        row
        for user_id, columns in columns_by_user.items()
        for row in make_hourly_rows(user_id, **columns)
    ]
    rounds_df = federated.train_federated_model(
        hours(spark, *rows, avg_hr=[999]), folder
    )

    def build_dataset(avg_hr, total_steps, sleep_mins):
        features = [
            np.ones(len(avg_hr)),
            np.divide(total_steps, 3000),
            np.divide(sleep_mins, 60),
        ]
        return np.clip(features, 0, 1).T, np.array(avg_hr)

    def train(weights, features, targets):
        for _ in range(5):
            weights = weights - 0.5 * features.T @ (features @ weights - targets) / len(
                targets
            )
        return weights

    datasets = [build_dataset(**columns) for columns in columns_by_user.values()]
    global_weights, expected = np.zeros(3), []
    for round_no in range(1, 11):
        global_weights = np.average(
            [train(global_weights, *ds) for ds in datasets],
            0,
            [len(y) for _, y in datasets],
        )
        errors = np.concatenate(
            [features @ global_weights - targets for features, targets in datasets]
        )
        expected.append(
            pytest.approx(
                (round_no, *global_weights, np.sqrt(np.mean(errors**2))), rel=1e-10
            )
        )
    assert collect_tuples(rounds_df, *rounds_df.columns) == expected


def test_models_handle_empty_or_minimal_training_data(spark, folder):
    null_hours_df = hours(spark, avg_hr=[None])
    labels_df = create_df(spark, INPUT_SCHEMAS["hour_labels"], [])
    anomaly_result = anomalies.score_anomalous_hours(null_hours_df, labels_df, folder)
    assert (
        collect_tuples(anomaly_result.rows, "score", "flagged"),
        anomaly_result.quality,
    ) == ([(0.0, True)], None)
    classifier_result = anomalies.classify_hours(
        null_hours_df, labels_df, day(1), folder
    )
    assert collect_column(classifier_result.rows, "probability") == [0.5]
    sleep_result = sleep.detect_sleep(
        readings(spark, is_sleep=[1, 1, None]), day(2), folder
    )
    assert collect_column(sleep_result.rows, "sleep_probability") == [
        pytest.approx(0.75)
    ]
    one_window_df = readings(spark, heart_rate=[60] * 30)
    assert collect_column(shapes.score_half_hours(one_window_df, folder), "score") == [
        0
    ]
    assert federated.train_federated_model(null_hours_df, folder).isEmpty()
    one_user_df = days(spark, avg_hr=[60], total_steps=[1], sleep_mins=[400])
    assert collect_column(peers.cluster_users(one_user_df, folder), "cluster") == [0]
    assert peers.cluster_users(days(spark, avg_hr=[60]), folder).isEmpty()
    two_users_df = one_user_df.union(
        one_user_df.withColumns(named_exprs(user_id="'bob'", avg_hr="80D"))
    )
    assert collect_column(
        peers.cluster_users(two_users_df, folder), "cluster", "user_id"
    ) == [0, 1]

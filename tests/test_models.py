"""Tests that evaluate trained models against simple baselines and synthetic patterns."""

from collections import defaultdict
from unittest.mock import MagicMock

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.awkward import write_table
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.records import at, compact, create_df
from tidelog.plans.logins import habits
from tidelog.plans.logins.anomalies import login_anomalies, detect_anomalous_hours
from tidelog.plans.logins.counts import read_logins
from tidelog.plans.logins.habits import login_habit_clusters
from tidelog.plans.orders.raise_model import order_raise_model

HOUR, DAY = 3600, 86400

DRAFTS = """
    SELECT record_key, first(ts ORDER BY seq, shard) AS opened_at,
           bool_or(event_type IS NOT DISTINCT FROM 'RAISED') AS raised,
           first(customer_id ORDER BY seq, shard) AS customer_id
    FROM order_records WHERE status = 'ok' AND record_key IS NOT NULL AND {rows}
    GROUP BY record_key HAVING first(event_type ORDER BY seq, shard) = 'UPDATED' AND {drafts}
"""
EARLY_DRAFTS = DRAFTS.format(rows="ts < DATE '2025-03-01'", drafts="true")
LATER_DRAFTS = DRAFTS.format(rows="true", drafts="opened_at >= DATE '2025-03-01'")


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    positive_ranks = pd.Series(scores).rank()[labels]
    num_positives = sum(labels)
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_every_holdout_draft_is_scored(spark, data_dir):
    predictions = collect_rows(order_raise_model(spark, data_dir))
    expected = [draft[:3] for draft in sql_rows(data_dir, LATER_DRAFTS)]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_raise_model_auc_meets_customer_raise_rate_baseline(
    spark, larger_sample_dir, tmp_path
):
    train_pdf = pd.DataFrame(sql_rows(larger_sample_dir, EARLY_DRAFTS))
    customer_rates = train_pdf.groupby(3)[2].mean()
    overall_rate = train_pdf[2].mean()
    holdout = sql_rows(larger_sample_dir, LATER_DRAFTS)
    baseline_auc = area_under_roc(
        [d[2] for d in holdout],
        [customer_rates.get(d[3], overall_rate) for d in holdout],
    )

    predictions = collect_rows(
        order_raise_model(spark, larger_sample_dir, str(tmp_path))
    )
    model_auc = area_under_roc(
        [row[2] for row in predictions], [row[3] for row in predictions]
    )

    assert model_auc >= baseline_auc - 0.01
    report = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (report.drafts, report.area_under_roc) == (len(holdout), approx(model_auc))


def test_events_after_training_cutoff_do_not_leak_into_scores(spark, tmp_path):
    def score_drafts(later_event: str) -> dict[str, float]:
        events = [(0, "old", "UPDATED"), (1, "done", "UPDATED"), (2, "done", "RAISED")]
        events += [
            (70, "new", "UPDATED"),
            (71, "old", later_event),
            (72, "new", later_event),
        ]
        records = [
            (key, compact(eventType=event, customerId="c"), 0, day, at(day * DAY))
            for day, key, event in events
        ]
        (tmp_path / later_event).mkdir()
        write_table(tmp_path / later_event, "order_log", records)
        predictions_df = order_raise_model(spark, str(tmp_path / later_event))
        return dict(collect_rows(predictions_df.select("order_key", "probability")))

    assert score_drafts("RAISED") == score_drafts("UPDATED") == {"new": approx(0.5)}


def assert_good_clusters(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for user, hour in sql_rows(data_dir, "SELECT user_id, hour(ts) FROM logins"):
        hourly_counts[user][hour] += 1
    result = collect_rows(login_habit_clusters(spark, data_dir))
    eligible_user_totals = {
        user: counts.sum()
        for user, counts in hourly_counts.items()
        if counts.sum() >= 10
    }
    assert {user: logins for user, logins, *_ in result} == eligible_user_totals
    if not result:
        return

    users, _, clusters, distances = map(np.array, zip(*result, strict=True))
    profiles = np.array(
        [hourly_counts[user] / eligible_user_totals[user] for user in users]
    )

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cluster_ids, centroid_indices = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distance_matrix[
            np.arange(len(labels)), centroid_indices
        ], distance_matrix.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(clusters)
    baseline_distances, _ = compute_centroid_distances(
        profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert set(clusters) == {0, 1, 2, 3}
    assert distances == approx(assigned_distances)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= 1.01 * (baseline_distances**2).sum()


def test_habit_clusters_converge_and_meet_six_hour_block_baseline(spark, data_dir):
    assert_good_clusters(spark, data_dir)


def test_clustering_separates_four_profiles_within_one_block(spark, tmp_path):
    login_times = [
        (f"u{n}", day * DAY + n % 4 * HOUR) for n in range(12) for day in range(10)
    ]
    records = [
        (user, "{}", 0, seq, at(time)) for seq, (user, time) in enumerate(login_times)
    ]
    write_table(tmp_path, "login_log", records)
    result = collect_rows(
        login_habit_clusters(spark, str(tmp_path), str(tmp_path / "work"))
    )

    assert [distance for *_, distance in result] == [0.0] * 12
    centroids = spark.read.parquet(str(tmp_path / "work" / "mean-profiles")).collect()
    assert sorted(row.profile.index(1.0) for row in centroids) == [0, 1, 2, 3]


def test_clustering_iterates_until_convergence(monkeypatch):
    reassignment_rates = [1.0] * 250 + [0.0]
    iterations = (
        (habits.Clustering(n, {0: []}), rate)
        for n, rate in enumerate(reassignment_rates)
    )
    monkeypatch.setattr(habits, "_regroup", lambda *_: next(iterations))
    for step in ("_busiest_block", "_nearest", "_with_empty_clusters_seeded"):
        monkeypatch.setattr(habits, step, MagicMock())

    assert habits.cluster_profiles(MagicMock()).cluster_no == 249


@pytest.mark.parametrize(
    ("hour", "logins", "finding"),
    [
        (9, 40, "burst"),
        (3, 1, "off_hours"),
        (3, 40, "off_hours_burst"),
        (9, 4, None),
        (11, 1, None),
    ],
)
def test_only_injected_anomaly_is_detected(spark, hour, logins, finding):
    def generate_daily_logins(
        user: str, hours: range, logins_per_hour: int
    ) -> list[tuple]:
        times = (day * DAY + h * HOUR for day in range(30) for h in hours)
        return [(user, at(time)) for time in times for _ in range(logins_per_hour)]

    anomaly_ts = at(40 * DAY + hour * HOUR)
    events = generate_daily_logins("clerk", range(9, 11), 2) + generate_daily_logins(
        "robot", range(24), 12
    )
    events += [("newcomer", at(0))] * 3 + [("clerk", anomaly_ts)] * logins
    anomalies_df = detect_anomalous_hours(
        create_df(spark, events, "user_id string, ts timestamp")
    )

    expected = [("clerk", anomaly_ts, logins, finding)] if finding else []
    assert (
        collect_rows(anomalies_df.select("user_id", "hour_start", "logins", "finding"))
        == expected
    )
    assert all(2 <= row.usual_logins < 2.5 for row in anomalies_df.collect())


def test_burst_on_low_activity_or_new_account_is_flagged(spark, sample_dir):
    injected_events = [("quiet", at(day * DAY)) for day in range(3)]
    injected_events += [("quiet", at(9 * DAY))] * 50 + [("new", at(0))] * 50
    events_df = read_logins(spark, sample_dir).select("user_id", "ts")
    events_df = events_df.union(
        create_df(spark, injected_events, "user_id string, ts timestamp")
    )

    def collect_anomalies(**thresholds) -> set[tuple]:
        anomalies_df = detect_anomalous_hours(events_df, **thresholds).where(
            "user_id IN ('quiet', 'new')"
        )
        return set(collect_rows(anomalies_df.select("user_id", "logins", "finding")))

    assert collect_anomalies() == {("quiet", 50, "burst"), ("new", 50, "burst")}
    assert collect_anomalies(min_burst_logins=51) == set()


def test_anomalies_are_a_small_subset_of_active_hours(spark, data_dir):
    hourly_counts_sql = (
        "SELECT user_id, date_trunc('hour', ts), count(*) FROM logins GROUP BY ALL"
    )
    active_hours = set(sql_rows(data_dir, hourly_counts_sql))
    flagged_hours = {row[:3] for row in collect_rows(login_anomalies(spark, data_dir))}
    assert flagged_hours <= active_hours
    assert len(flagged_hours) <= 0.02 * len(active_hours)

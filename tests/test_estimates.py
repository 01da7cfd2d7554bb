"""Tests that compare approximate job results with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

from pytest import approx

from tests.awkward import write_table, write_tables
from tests.compare import collect_rows, sql_rows
from tests.records import at
from tidelog.plans.logins.activity import (
    DAILY_SKETCH_SCHEMA,
    estimate_active_users,
    approx_active_users,
)
from tidelog.plans.logs.shards import approx_hot_keys, approx_lateness_quantiles
from tidelog.sources.folder_log import FolderLog


def test_active_users_are_within_five_percent(spark, data_dir):
    logins = sql_rows(data_dir, "SELECT utc_day, user_id FROM logins")
    logins_per_day = Counter(day for day, _ in logins)

    def expected_user_count(end_date: date, window_days: int) -> object:
        distinct_users = {
            user for day, user in logins if 0 <= (end_date - day).days < window_days
        }
        return approx(len(distinct_users), rel=0.05, abs=2)

    expected = [
        (
            day,
            count,
            expected_user_count(day, 1),
            expected_user_count(day, 7),
            expected_user_count(day, 10**6),
        )
        for day, count in sorted(logins_per_day.items())
    ]
    assert sorted(collect_rows(approx_active_users(spark, data_dir))) == expected


def test_estimates_are_independent_of_duplicates_and_row_order(spark, tmp_path):
    logins = [(f"u{i}", i % 3 * 86_400) for i in range(90_000)]
    estimates = []
    for name, variant in (("once", logins), ("repeated", logins[::-7] + logins[::-1])):
        (tmp_path / name).mkdir()
        records = [
            (user, "{}", 0, seq, at(time)) for seq, (user, time) in enumerate(variant)
        ]
        write_table(tmp_path / name, "login_log", records)
        result_df = approx_active_users(spark, str(tmp_path / name))
        estimates.append(sorted(collect_rows(result_df.drop("logins"))))

    assert estimates[0] == estimates[1]
    assert estimates[0][-1][1:] == approx((30_000, 90_000, 90_000), rel=0.05)


def test_stored_sketches_support_arbitrary_date_ranges(
    spark, larger_sample_dir, folder
):
    approx_active_users(spark, larger_sample_dir, folder.path)
    sketches_df = FolderLog(folder / "daily-user-sketches", DAILY_SKETCH_SCHEMA).read()
    february_users_sql = (
        "SELECT count(DISTINCT user_id) FROM logins WHERE month(utc_day) = 2"
    )
    [(exact_count,)] = sql_rows(larger_sample_dir, february_users_sql)

    estimate = estimate_active_users(sketches_df, date(2025, 2, 1), date(2025, 2, 28))
    assert estimate == approx(exact_count, rel=0.05)
    assert estimate_active_users(sketches_df, date(2030, 1, 1), date(2030, 1, 2)) == 0


def assert_hot_keys_found(spark, data_dir):
    counts_by_flow = defaultdict(Counter)
    for flow, key in sql_rows(
        data_dir,
        "SELECT 'logins', user_id FROM logins UNION ALL SELECT 'changes', customer_id FROM changes "
        "UNION ALL SELECT 'raised_orders', customer_id FROM raised_orders",
    ):
        counts_by_flow[flow][key] += 1
    reported = collect_rows(approx_hot_keys(spark, data_dir))

    for flow, key, estimate, total in reported:
        assert total == counts_by_flow[flow].total()
        assert counts_by_flow[flow][key] >= 0.005 * total
        assert abs(estimate - counts_by_flow[flow][key]) <= 0.0025 * total
    for flow, counts in counts_by_flow.items():
        threshold = 0.01 * counts.total()
        hot_keys = {(flow, key) for key, count in counts.items() if count >= threshold}
        assert hot_keys <= {row[:2] for row in reported}


def test_hot_keys_are_found(spark, data_dir):
    assert_hot_keys_found(spark, data_dir)


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    write_tables(tmp_path, rows=0)
    users = [""] * 600 + ["lukewarm"] * 299 + [f"u{i}" for i in range(59_101)]
    logins = [(user, "{}", 0, seq, at(0)) for seq, user in enumerate(users)]
    write_table(tmp_path, "login_log", logins)
    assert_hot_keys_found(spark, str(tmp_path))


def test_lateness_quantiles_are_within_rank_tolerance(spark, data_dir):
    lateness_by_topic = defaultdict(list)
    lateness_sql = "SELECT topic, lateness_us FROM lateness WHERE lateness_us > 0"
    for topic, micros in sorted(sql_rows(data_dir, lateness_sql)):
        lateness_by_topic[topic].append(micros)
    estimates = collect_rows(approx_lateness_quantiles(spark, data_dir))

    assert sorted(row[:2] for row in estimates) == [
        (t, p) for t in lateness_by_topic for p in (50, 90, 99)
    ]
    for topic, pct, count, micros in estimates:
        values = lateness_by_topic[topic]
        min_rank = bisect_left(values, micros) + 1
        max_rank = bisect_right(values, micros)
        tolerance = 0.005 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance

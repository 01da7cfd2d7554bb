"""Tests for user-defined stateful steps and folds in batch and streaming mode."""

import functools

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, sql_rows
from tests.records import LogProducer, at, create_df
from tidelog.operators.column_fold import ColumnFold
from tidelog.operators.fold import Fold, fold_by_key, fold_steps
from tidelog.operators.running import total
from tidelog.operators.stepping import KeyedStep, apply_step_by_key
from tidelog.plans.job_logs import JobLogs
from tidelog.plans.logins.counts import USER_KEY, read_logins
from tidelog.plans.logins.stateful import COUNT_STEP, start_custom_step_login_counts
from tidelog.session import session_settings
from tidelog.sources.folder_log import FolderLog
from tidelog.streaming.runner import StreamSettings, drain_and_stop
from tidelog.streaming.steps import start_keyed_step
from tidelog.topics import LOGIN_COUNTS, LOGINS

SCHEMA = "key string, seq bigint, shard int, ts timestamp, digit int"
ROWS = [
    ("hot" if n % 3 else f"k{n % 5}", n // 2, n % 2, at(n), n * n % 10)
    for n in range(150)
]


def basket_step() -> KeyedStep:
    """Build a step that buffers digits and, on a 0, flushes them with their first timestamp."""

    def buffer_digits(state, record):
        if record.digit == 0:
            return None, state and ("".join(map(str, state["digits"])), state["since"])
        state = state or {"digits": [], "since": record.ts}
        state["digits"].append(record.digit)
        return state, None

    state_type = "struct<digits: array<int>, since: timestamp>"
    return KeyedStep(
        buffer_digits, state_type, "digits string, since timestamp", ["digit", "ts"]
    )


def expected_baskets() -> list[tuple]:
    emitted, buffers = [], {}
    for row in ROWS:
        if row[4]:
            buffers.setdefault(row[0], []).append(row)
        elif buffer := buffers.pop(row[0], None):
            emitted.append(
                (*row, "".join(str(item[4]) for item in buffer), buffer[0][3])
            )
    return emitted


def remainder_fold(fold_cls: type, domain) -> Fold | ColumnFold:
    """Build an order-sensitive fold: a key's digits read as one decimal number, modulo 7."""
    return fold_cls(
        0, lambda acc, row: (acc * 10 + row.digit) % 7, "int", ["digit"], domain
    )


def test_step_preserves_state_across_arrow_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = apply_step_by_key(
            create_df(spark, ROWS[::-1], SCHEMA), ["key"], basket_step()
        )
        assert_same_rows(result.emitted, expected_baskets())
        assert result.closing.count() == 6


def test_streaming_step_matches_batch_across_restarts(spark, folder):
    input_log = FolderLog(folder / "in", SCHEMA)
    output = FolderLog(folder / "out", f"{SCHEMA}, digits string, since timestamp")

    def publish(batch, emitted_df):
        batch.append(output, emitted_df)

    for start, end in ((0, 41), (41, 45), (45, 150)):
        input_log.append(create_df(spark, ROWS[start:end], SCHEMA), f"from-{start}")
        settings = StreamSettings(folder / "state")
        drain_and_stop(
            start_keyed_step(
                input_log.stream(), ["key"], basket_step(), publish, settings
            )
        )
    assert_same_rows(output.read(), expected_baskets())


def test_batch_count_step_matches_login_job(spark, sample_dir):
    counts_df = apply_step_by_key(
        read_logins(spark, sample_dir), USER_KEY, COUNT_STEP
    ).emitted
    expected = sql_rows(
        sample_dir, "SELECT shard, seq, ts, user_id, login_count FROM logins"
    )
    assert_same_rows(counts_df, expected)


@pytest.mark.usefixtures("either_plan")
def test_step_with_state_aggregate_supports_segments_and_multiple_outputs(spark):
    def emit_units(state, record):
        return (state or 0) + record.digit, [
            ((state or 0) + n,) for n in range(record.digit)
        ]

    step = KeyedStep(
        emit_units, "bigint", "unit bigint", ["digit"], lambda: total("digit")
    )
    sums, expected = {"hot": 1000, "k1": 50}, []
    initial_df = create_df(
        spark, [*sums.items(), ("absent", 7)], "key string, value bigint"
    )
    for row in ROWS:
        expected += [(*row, sums.get(row[0], 0) + n) for n in range(row[4])]
        sums[row[0]] = sums.get(row[0], 0) + row[4]

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = apply_step_by_key(
            create_df(spark, ROWS[::-1], SCHEMA), ["key"], step, opening=initial_df
        )
        assert_same_rows(result.emitted, expected)
        assert_same_rows(result.closing, list(sums.items()))


def test_custom_step_login_stream_applies_malformed_record_policy(folder):
    producer = LogProducer(folder, LOGINS)
    logs = JobLogs.under(folder, LOGIN_COUNTS)
    # The payload is intentionally malformed JSON.
    producer.send((1, "u1", "{"))
    stream = producer.log.stream()
    settings = StreamSettings(folder / "state")
    with pytest.raises(StreamingQueryException, match="shard 0, seq 1"):
        drain_and_stop(
            start_custom_step_login_counts(stream, logs, settings, on_malformed="fail")
        )


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize(
    ("kind", "domain"), [(Fold, ()), (Fold, range(7)), (ColumnFold, range(7))]
)
def test_fold_follows_log_order(spark, kind, domain):
    keys = {row[0] for row in ROWS}
    digits_by_key = {
        key: "".join(str(row[4]) for row in ROWS if row[0] == key) for key in keys
    }
    folded_df = fold_by_key(
        create_df(spark, ROWS[::-1], SCHEMA), ["key"], remainder_fold(kind, domain)
    )
    assert_same_rows(
        folded_df, [(key, int(digits) % 7) for key, digits in digits_by_key.items()]
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("kind", [Fold, ColumnFold])
def test_fold_resumes_from_initial_state(spark, kind):
    initial_state = {"hot": 3, "k1": 5, "absent": 2}

    def compute_state(key: str, rows: list[tuple]) -> int:
        digits = (row[4] for row in rows if row[0] == key)
        return (
            functools.reduce(
                lambda acc, x: acc * 10 + x, digits, initial_state.get(key, 0)
            )
            % 7
        )

    result = fold_steps(
        create_df(spark, ROWS, SCHEMA),
        ["key"],
        remainder_fold(kind, range(7)),
        opening=create_df(spark, initial_state.items(), "key string, value int"),
    )
    expected = [
        (
            *row,
            compute_state(row[0], ROWS[:index]),
            compute_state(row[0], ROWS[: index + 1]),
        )
        for index, row in enumerate(ROWS)
    ]
    assert_same_rows(result.emitted, expected)
    keys = {row[0] for row in ROWS}
    assert_same_rows(result.closing, [(key, compute_state(key, ROWS)) for key in keys])

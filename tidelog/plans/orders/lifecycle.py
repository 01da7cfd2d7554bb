"""Order lifecycle state machine, with the phases none, draft, raised and amended."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import decode, encode
from tidelog.operators.column_fold import ColumnFold
from tidelog.operators.fold import fold_by_key
from tidelog.plans.orders.current import extract_order_changes
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import read_log
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.streaming.steps import start_fold
from tidelog.topics import ORDERS, ORIGIN_COLUMNS, RAISED, UPDATED, Field, Topic

ORDER_PHASES = Topic(
    "order-phase-events-v1",
    (
        Field("orderKey", "order_key"),
        Field("oldPhase", "old_phase"),
        Field("newPhase", "new_phase"),
    ),
)


def next_phase(phase: Column, change: Column) -> Column:
    """Return an order's phase after applying `change`."""
    is_update = change["event_type"] == UPDATED
    return (
        F.when(~change["live"], "none")
        .when(change["event_type"] == RAISED, "raised")
        .when(is_update & (phase == "none"), "draft")
        .when(is_update & (phase == "raised"), "amended")
        .otherwise(phase)
    )


LIFECYCLE = ColumnFold(
    initial="none",
    step=next_phase,
    value_type="string",
    reads=("live", "event_type"),
    domain=("none", "draft", "raised", "amended"),
)


def order_lifecycle_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's final phase, number of transitions to raised, and record count."""
    changes = extract_order_changes(read_log(spark, data_dir, ORDERS)).drop(
        "customer_id", "ts"
    )
    return fold_by_key(
        materialize(changes),
        ["order_key"],
        LIFECYCLE,
        submissions=lambda before, after: (before != "raised") & (after == "raised"),
        records=lambda before, after: F.lit(True),
    ).withColumnRenamed("value", "phase")


def start_order_phases(
    order_stream: DataFrame, output: FolderLog, settings: StreamSettings
) -> StreamingQuery:
    """Publish a record, keyed by order, for every phase transition."""

    def publish(batch: MicroBatch, steps: DataFrame) -> None:
        transitions = steps.filter(
            F.col("before") != F.col("after")
        ).withColumnsRenamed({"before": "old_phase", "after": "new_phase"})
        batch.append(output, encode(transitions, ORDER_PHASES, "order_key"))

    changes = extract_order_changes(order_stream).drop("customer_id")
    return start_fold(changes, ["order_key"], LIFECYCLE, publish, settings)


@guard_work_dir("order_log")
def order_lifecycle_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the order log through the lifecycle fold and return the published transitions."""
    work_folder = get_work_folder(spark, work_dir)
    output = FolderLog(work_folder / ORDER_PHASES.name)
    replay = Replay(work_folder)
    replay.queue(orders=read_log(spark, data_dir, ORDERS))
    drain_and_stop(start_order_phases(replay.stream("orders"), output, replay.settings))
    return decode(output.read(), ORDER_PHASES).select(
        *ORIGIN_COLUMNS, *ORDER_PHASES.columns
    )

"""Predict the probability that a new draft order will be raised.

The model is beta-binomial: each customer has their own raise rate, and these rates are distributed
around a prior mean. A customer's estimate is their observed rate shrunk towards that mean.
Shrinkage is stronger when the customer has fewer drafts and when rates vary less across customers.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.running import with_running_aggregates, total
from tidelog.plans.orders.current import extract_order_changes
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import read_log
from tidelog.topics import LOG_ORDER, ORDERS, RAISED, UPDATED

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
EVALUATION_SCHEMA = (
    "drafts bigint, raised bigint, area_under_roc double, brier_score double"
)

# Bounds on the prior weight, expressed as a pseudo-count of drafts per customer.
_MIN_PRIOR_DRAFTS = 1.0
_MAX_PRIOR_DRAFTS = 50.0


@dataclass(frozen=True)
class RaiseModel:
    """A model persisted in `folder`, with one row for the prior and one per known customer."""

    folder: Folder

    @property
    def prior(self) -> FolderLog:
        return FolderLog(self.folder / "prior", "mean double, weight double")

    @property
    def customers(self) -> FolderLog:
        return FolderLog(
            self.folder / "customers", "customer_id string, probability double"
        )

    def fit(self, drafts: DataFrame) -> None:
        """Fit the model on `drafts`, which must have `customer_id` and the `raised` label."""
        counts = materialize(
            drafts.groupBy("customer_id").agg(
                F.count("*").alias("drafts"), F.count_if("raised").alias("raised")
            )
        )
        self.prior.append(_estimate_prior(counts), FULL_LOAD)
        mean, weight = self.prior.read().first()
        probability = (F.col("raised") + mean * weight) / (F.col("drafts") + weight)
        known_customers = counts.dropna(subset="customer_id")
        self.customers.append(
            known_customers.withColumn("probability", probability), FULL_LOAD
        )

    def score(self, drafts: DataFrame) -> DataFrame:
        """Add `probability` to `drafts`. Unknown customers fall back to the prior mean."""
        mean, _ = self.prior.read().first()
        estimates = build_version_table(
            self.customers.read(), "customer_id", ["probability"]
        )
        return (
            as_of_join(drafts, "customer_id", order=["order_key"], estimate=estimates)
            .withColumn("probability", F.coalesce("estimate.probability", F.lit(mean)))
            .drop("estimate")
        )


def extract_labeled_drafts(orders: DataFrame) -> DataFrame:
    """Return orders whose first record is an update, labeled by whether they were ever raised."""
    first_record = F.min_by(
        F.struct("event_type", "customer_id", "ts"), F.struct(*LOG_ORDER)
    )
    was_raised = F.bool_or(F.col("event_type").eqNullSafe(RAISED))
    return (
        orders.groupBy("order_key")
        .agg(first_record.alias("first"), was_raised.alias("raised"))
        .filter(F.col("first.event_type") == UPDATED)
        .select(
            "order_key",
            F.col("first.ts").alias("opened_at"),
            "first.customer_id",
            "raised",
        )
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute one `EVALUATION_SCHEMA` row of metrics from labeled drafts with a `probability`."""
    positives = F.col("hits")
    negatives = F.col("misses")
    probability = F.col("probability")
    counts_by_score = scored.groupBy(F.lit("all").alias("drafts"), "probability").agg(
        F.count_if("raised").cast("double").alias("hits"),
        F.count_if(~F.col("raised")).cast("double").alias("misses"),
    )
    ranked = with_running_aggregates(
        materialize(counts_by_score),
        ["drafts"],
        ["probability"],
        misses_so_far=total(negatives),
    )
    concordant_pairs = F.sum(positives * (F.col("misses_so_far") - negatives / 2))
    squared_error = F.sum(
        positives * (1 - probability) ** 2 + negatives * probability**2
    )
    return ranked.select(
        F.zeroifnull(F.sum(positives + negatives)).cast("bigint").alias("drafts"),
        F.zeroifnull(F.sum(positives)).cast("bigint").alias("raised"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        F.try_divide(squared_error, F.sum(positives + negatives)).alias("brier_score"),
    )


@guard_work_dir("order_log")
def order_raise_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learn_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders before `learn_until`, and score drafts opened at or after that cutoff.

    The model and its evaluation metrics on the scored drafts are saved in the work folder.
    """
    work_folder = get_work_folder(spark, work_dir)
    orders = extract_order_changes(read_log(spark, data_dir, ORDERS)).filter("live")
    model = RaiseModel(work_folder / "model")
    model.fit(extract_labeled_drafts(orders.filter(F.col("ts") < F.lit(learn_until))))

    new_drafts = materialize(
        extract_labeled_drafts(orders).filter(F.col("opened_at") >= F.lit(learn_until))
    )
    scored = materialize(model.score(new_drafts).drop("customer_id"))
    metrics_log = FolderLog(work_folder / "quality", EVALUATION_SCHEMA)
    metrics_log.append(evaluate_predictions(scored), FULL_LOAD)
    logger.info("raise model: %s", metrics_log.read().first().asDict())
    return scored


def _estimate_prior(counts: DataFrame) -> DataFrame:
    """Estimate the prior mean and weight (a pseudo-count of drafts) by the method of moments.

    The weight is derived from the correlation between drafts of the same customer. Customers are
    weighted equally in that correlation, so a high-volume customer cannot dominate it.
    """
    drafts, raised = F.col("drafts"), F.col("raised")
    mean = (F.zeroifnull(F.sum(raised)) + 1) / (F.zeroifnull(F.sum(drafts)) + 2)
    has_pairs = F.isnotnull("customer_id") & (drafts > 1)
    first_moment = F.avg(F.when(has_pairs, raised / drafts))
    second_moment = F.avg(
        F.when(has_pairs, raised / drafts * (raised - 1) / (drafts - 1))
    )
    correlation = F.try_divide(
        second_moment - first_moment**2, first_moment * (1 - first_moment)
    )
    # Round to two decimals so that floating-point summation order does not affect the scores.
    weight = F.round(
        1 / F.greatest(correlation, F.lit(1 / (_MAX_PRIOR_DRAFTS + 1))) - 1, 2
    )
    return counts.select(
        mean.alias("mean"), F.greatest(weight, F.lit(_MIN_PRIOR_DRAFTS)).alias("weight")
    )

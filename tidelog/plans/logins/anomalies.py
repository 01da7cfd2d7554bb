"""Detect hours that deviate from a user's login baseline, a sign of possible account takeover."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.plans.logins.counts import read_logins
from tidelog.scratch import materialize

MIN_BURST_LOGINS = 10
MIN_BURST_SCORE = 6.0
MAX_OFF_HOUR_SHARE = 0.005
PRIOR_HOURS = 2.0

# Standard deviations between the median and the 99th percentile of a normal distribution.
_P99_Z_SCORE = 2.326


class _PopulationStats(NamedTuple):
    """Baseline statistics for active hours across all users."""

    logins: float
    variance: float
    hour_shares: list[float]


def detect_anomalous_hours(
    events: DataFrame,
    min_burst_logins: int = MIN_BURST_LOGINS,
    min_burst_score: float = MIN_BURST_SCORE,
    max_off_hour_share: float = MAX_OFF_HOUR_SHARE,
    prior_hours: float = PRIOR_HOURS,
) -> DataFrame:
    """Return each user's anomalous hours, labelled 'burst', 'off_hours' or 'off_hours_burst'.

    A burst has at least `min_burst_logins` logins and is at least `min_burst_score` standard
    deviations above the user's mean. An hour is off-hours if at most `max_off_hour_share` of the
    user's active hours fall in the same or an adjacent hour of day.

    Each hour is scored against the user's other active hours (leave-one-out), so an outlier cannot
    inflate its own baseline. The baseline is shrunk toward a population prior with a weight of
    `prior_hours`, which dominates for users with little history and is negligible for those with a
    lot. Logins are pre-aggregated by hour, so the time range bounds each user's window partition.
    """
    if prior_hours <= 0:
        raise ValueError(
            "prior_hours must be above 0, or a user's first hour has no norm"
        )
    hourly_counts = materialize(
        events.groupBy(
            "user_id", utc.interval_start("ts", utc.HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("logins"))
        .withColumn("hour", utc.hour_of_day("hour_start"))
    )
    user_window = Window.partitionBy("user_id")
    logins = F.col("logins").cast("double")
    hour_histogram_sql = ", ".join(
        f"count_if(hour = {hour}) OVER (PARTITION BY user_id)" for hour in range(24)
    )
    with_history = hourly_counts.withColumns(
        {
            "other_hours": F.count("*").over(user_window) - 1,
            "other_logins": F.sum(logins).over(user_window) - logins,
            "other_squares": F.sum(logins * logins).over(user_window) - logins * logins,
            "by_time_of_day": F.expr(f"array({hour_histogram_sql})"),
        }
    )

    def shrink_to_prior(user_sum: Column, prior: Column | float) -> Column:
        return (user_sum + prior * prior_hours) / (F.col("other_hours") + prior_hours)

    def sum_nearby_hours(by_hour: Column) -> Column:
        return sum(
            F.get(by_hour, (F.col("hour") + offset) % 24) for offset in (23, 0, 1)
        )

    population = _compute_population_stats(hourly_counts)
    other_logins = F.col("other_logins")
    mean = shrink_to_prior(other_logins, population.logins)
    sum_sq_dev = F.col("other_squares") - other_logins * other_logins / F.greatest(
        "other_hours", F.lit(1)
    )
    # Floor the variance at the mean (Poisson variance), even for a perfectly regular history.
    stddev = F.sqrt(F.greatest(shrink_to_prior(sum_sq_dev, population.variance), mean))
    hour_share = shrink_to_prior(
        sum_nearby_hours(F.col("by_time_of_day")) - 1,
        sum_nearby_hours(F.lit(population.hour_shares)),
    )
    scored = with_history.select(
        "user_id",
        "hour_start",
        "logins",
        mean.alias("usual_logins"),
        ((logins - mean) / stddev).alias("burst_score"),
        hour_share.alias("hour_share"),
    )

    is_burst = (logins >= min_burst_logins) & (F.col("burst_score") >= min_burst_score)
    is_off_hour = F.col("hour_share") <= max_off_hour_share
    finding = (
        F.when(is_burst & is_off_hour, "off_hours_burst")
        .when(is_burst, "burst")
        .when(is_off_hour, "off_hours")
    )
    return scored.withColumn("finding", finding).dropna(subset="finding")


def login_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_burst_logins: int = MIN_BURST_LOGINS,
    min_burst_score: float = MIN_BURST_SCORE,
    max_off_hour_share: float = MAX_OFF_HOUR_SHARE,
    prior_hours: float = PRIOR_HOURS,
) -> DataFrame:
    """Flag the hours in which a user logs in far more than usual, or at an unusual time of day."""
    thresholds = min_burst_logins, min_burst_score, max_off_hour_share
    return detect_anomalous_hours(
        read_logins(spark, data_dir), *thresholds, prior_hours
    )


def _compute_population_stats(hourly_counts: DataFrame) -> _PopulationStats:
    """Compute the prior, estimating mean and variance from quantiles to resist outlier accounts."""
    (median, p99), hour_histogram = hourly_counts.select(
        F.coalesce(F.percentile("logins", [0.5, 0.99]), F.lit([1.0, 1.0])),
        F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24))),
    ).first()
    shares = [(count + 1) / (sum(hour_histogram) + 24) for count in hour_histogram]
    return _PopulationStats(median, ((p99 - median) / _P99_Z_SCORE) ** 2, shares)

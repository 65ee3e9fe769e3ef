"""Predict a shipment's temperature breach probability and delay at dispatch time.

Both are linear models over the route, planned trip duration and date. Shipments with identical features
are pre-aggregated into weighted rows, so the optimizer never iterates over individual deliveries.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lit,
    log,
    median,
    month,
    percentile,
    sin,
    when,
)

from cratewise.functions.numbers import clamp
from cratewise.functions.times import (
    MICROS_PER_HOUR,
    delay_hours,
    micros_between,
    utc_date,
)
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.prediction import linear
from cratewise.prediction.linear import LinearModel
from cratewise.sources.scratch import materialize

MAX_TRIP_HOURS = 48
MAX_DELAY_HOURS = 240

_DECIMAL_PLACES = 6
_PROBABILITY_EPSILON = 10.0**-_DECIMAL_PLACES

_WEEKDAY_FEATURES = tuple(f"weekday_{number}" for number in range(7))
_BREACH_FEATURES = ("trip", "season_sin", "season_cos")
_DELAY_FEATURES = ("trip", *_WEEKDAY_FEATURES)


def split(
    deliveries: DataFrame, cutoff: dt.datetime, max_trip_hours: float = MAX_TRIP_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Add features and delays to planned shipments and split them by dispatch time into training and test sets.

    Training delays not yet known at `cutoff` are set to null to prevent leakage. Trip duration is capped at
    `max_trip_hours` so that a mistyped ETA cannot distort a model.
    """
    dispatch_date = utc_date("dispatched_at")
    month_angle = month(dispatch_date) * (2 * math.pi / 12)
    trip_hours = F.round(
        micros_between("dispatched_at", "planned_eta") / MICROS_PER_HOUR
    )
    shipments = deliveries.dropna(subset=["dispatched_at", "planned_eta"]).withColumns(
        {
            "trip": clamp(trip_hours, 0, max_trip_hours) / 12,
            "season_sin": sin(month_angle),
            "season_cos": cos(month_angle),
            "delay_hours": delay_hours(),
            **{
                name: (F.weekday(dispatch_date) == weekday).cast("double")
                for weekday, name in enumerate(_WEEKDAY_FEATURES)
            },
        }
    )
    is_before_cutoff = col("dispatched_at") < cutoff
    known_delay = when(col("delivered_at") < cutoff, col("delay_hours"))
    return shipments.filter(is_before_cutoff).withColumn(
        "delay_hours", known_delay
    ), shipments.filter(~is_before_cutoff)


def fit_breach_model(training_df: DataFrame) -> LinearModel:
    """Fit a logistic regression for `temp_excursion`. With no training data, the model predicts 0.5."""
    label = col("temp_excursion").cast("double").alias("label")
    weighted_df = training_df.groupBy("route", *_BREACH_FEATURES, label).agg(
        count("*").alias("weight")
    )
    return linear.fit(
        materialize(weighted_df, "training"),
        _BREACH_FEATURES,
        logistic=True,
        penalty=1.0,
    )


def score_breaches(model: LinearModel, shipments: DataFrame) -> DataFrame:
    """Predict each shipment's `breach_probability`, strictly between 0 and 1."""
    probability = clamp(
        F.round("prediction", _DECIMAL_PLACES),
        _PROBABILITY_EPSILON,
        1 - _PROBABILITY_EPSILON,
    ).alias("breach_probability")
    return model.predict(shipments).select(
        "delivery_id", "route", "temp_excursion", probability
    )


def compute_breach_log_loss(scores: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean log loss of the predictions and of a baseline using each route's smoothed historical breach rate."""

    def log_loss(probability: Column) -> Column:
        return avg(
            -log(when(col("temp_excursion"), probability).otherwise(1 - probability))
        )

    route_rates = training_df.groupBy("route").agg(
        ((count_if("temp_excursion") + 1) / (count("*") + 10)).alias("rate")
    )
    return scores.join(prepare_for_skew_join(route_rates), "route", "left").agg(
        count("*").alias("rows"),
        log_loss(col("breach_probability")).alias("model_error"),
        log_loss(coalesce("rate", lit(1 / 10))).alias("baseline_error"),
    )


def fit_delay_model(
    training_df: DataFrame, max_delay_hours: float = MAX_DELAY_HOURS
) -> LinearModel:
    """Fit a linear regression on median delays for robustness to outliers. With no known delays, the model predicts 0.

    Delays are clamped to +/- `max_delay_hours`, which bounds the distinct values an exact median holds in memory.
    """
    delay = clamp(col("delay_hours").cast("double"), -max_delay_hours, max_delay_hours)
    delivered_df = training_df.filter(col("delay_hours").isNotNull())
    percentile_bounds = delivered_df.agg(percentile(delay, [0.02, 0.98])).first()[
        0
    ] or (0, 0)
    weighted_df = delivered_df.groupBy("route", *_DELAY_FEATURES).agg(
        clamp(median(delay), *percentile_bounds).alias("label"),
        count("*").alias("weight"),
    )
    return linear.fit(
        materialize(weighted_df, "training"),
        _DELAY_FEATURES,
        logistic=False,
        penalty=5.0,
    )


def score_delays(model: LinearModel, shipments: DataFrame) -> DataFrame:
    """Predict each shipment's delay as `predicted_hours`."""
    predicted_hours = F.round("prediction", _DECIMAL_PLACES).alias("predicted_hours")
    return model.predict(shipments).select(
        "delivery_id", "route", "delay_hours", predicted_hours
    )


def compute_delay_mae(scores: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a baseline using each route's mean historical delay."""
    route_means = training_df.groupBy("route").agg(avg("delay_hours").alias("mean"))
    baseline = coalesce("mean", training_df.agg(avg("delay_hours")).scalar()).cast(
        "double"
    )
    return (
        scores.join(prepare_for_skew_join(route_means), "route", "left")
        .withColumn("baseline", baseline)
        .agg(
            count("delay_hours").alias("rows"),
            avg(F.abs(col("predicted_hours") - col("delay_hours"))).alias(
                "model_error"
            ),
            avg(F.abs(col("baseline") - col("delay_hours"))).alias("baseline_error"),
        )
    )

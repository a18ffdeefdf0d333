"""Delay prediction models: next-stop delay, late-finish probability and daily route forecasts.

Each function trains on the days before ``test_from`` and is evaluated on the rest.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    sequence,
    size,
    substring,
    zeroifnull,
)

from timepoint.functions.clock import is_weekend
from timepoint.models.effects import (
    EffectSpec,
    Evaluation,
    MedianEffects,
    evaluate_predictions,
)
from timepoint.plans.service import build_segment_traversals
from timepoint.plans.trends import LATE_THRESHOLD_S
from timepoint.schemas import ARRIVAL_KEY, ROUTE_KEY, TRIP_KEY
from timepoint.workspace import materialize

# Effects for the change in delay between consecutive observed stops.
SEGMENT_GAIN = (
    EffectSpec("segment", [*ROUTE_KEY, "from_stop_id", "stop_id"], prior_rows=1),
    EffectSpec("time_of_week", ["weekend", "scheduled_hour"], prior_rows=20),
    EffectSpec("lateness", ["minutes_late"], prior_rows=20),
)

# Effects for the change in delay between a run's first and last observed stops.
RUN_GAIN = (
    EffectSpec("day_type", ["weekend"], prior_rows=0),
    EffectSpec("route", ROUTE_KEY, prior_rows=2),
    EffectSpec("route_day_type", [*ROUTE_KEY, "weekend"], prior_rows=6),
    EffectSpec("trip_day_type", [*TRIP_KEY, "weekend"], prior_rows=6),
)

ROUTE_DAY_MEAN = (
    EffectSpec("agency", ["agency"], prior_rows=0),
    EffectSpec("day_type", ["weekend"], prior_rows=5),
    EffectSpec("route", ROUTE_KEY, prior_rows=0.5),
    EffectSpec("route_day_type", [*ROUTE_KEY, "weekend"], prior_rows=3),
)

_RESIDUAL_STEPS = 100
_HOLDOUT_FRACTION = 0.3


def build_segment_examples(
    arrivals: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build one example per segment traversal, with the ``SEGMENT_GAIN`` features and the target ``gain``.

    The only attributes of the next stop used as features are its id and scheduled time.
    """
    return build_segment_traversals(
        arrivals, carry=["route_id", "day"], tasks=num_partitions
    ).select(
        *ARRIVAL_KEY,
        "previous.route_id",
        col("previous.stop_id").alias("from_stop_id"),
        is_weekend(col("previous.day")).alias("weekend"),
        substring("arrival_time", 1, 2).alias("scheduled_hour"),
        floor(col("previous.delay_seconds") / 60).alias("minutes_late"),
        col("previous.delay_seconds").alias("previous_delay"),
        col("delay_seconds").alias("actual_delay"),
        expr("delay_seconds - previous.delay_seconds AS gain"),
    )


def predict_next_stop(
    arrivals: DataFrame,
    test_from: date,
    model_path: str,
    num_partitions: int | None = None,
) -> Evaluation:
    """Predict the delay at a run's next observed stop. The baseline assumes the delay is unchanged.

    The loss is the absolute error. ``num_partitions`` is passed to ``build_segment_traversals``.
    """
    examples = materialize(build_segment_examples(arrivals, num_partitions))
    model = MedianEffects(model_path, SEGMENT_GAIN)
    model.fit(examples.filter(col("day") < test_from), "gain")
    predictions = model.predict(
        examples.filter(col("day") >= test_from), "expected_gain"
    )
    return evaluate_predictions(
        "next stop delay, mean absolute error",
        predictions.withColumn(
            "predicted_delay", expr("previous_delay + expected_gain")
        ),
        [*ARRIVAL_KEY, "previous_delay", "actual_delay", "predicted_delay"],
        model_loss=expr("abs(predicted_delay - actual_delay)"),
        baseline_loss=F.abs("gain"),
    )


def predict_late_finish(
    runs: DataFrame, test_from: date, model_path: str, min_arrivals: int = 3
) -> Evaluation:
    """Predict the probability that a run finishes late, given its first arrival.

    The probability is the fraction of residuals that would push the expected final delay over the threshold.
    Residuals come from a preliminary model scored on a holdout set of the last training days. The holdout
    set also determines how much to shrink the probability towards the base rate, which is the baseline.
    The loss is the Brier score (the squared error of the probability).
    """
    examples = materialize(
        runs.filter(col("arrivals") >= min_arrivals).withColumns(
            {
                "weekend": is_weekend(col("day")),
                "gain": expr("last_delay - first_delay"),
                "finished_late": col("last_delay") > LATE_THRESHOLD_S,
            }
        )
    )
    train_examples = examples.filter(col("day") < test_from)
    label = col("finished_late").cast("double")
    holdout_start, base_rate = train_examples.agg(
        percentile_approx("day", 1 - _HOLDOUT_FRACTION), coalesce(avg(label), lit(0.5))
    ).first()
    is_holdout = col("day") >= holdout_start
    model = MedianEffects(model_path, RUN_GAIN)
    model.fit(train_examples.filter(~is_holdout), "gain")
    holdout_predictions = materialize(
        model.predict(train_examples.filter(is_holdout), "expected_gain")
    )
    late_probability = _calibrated_probability(holdout_predictions, base_rate)

    model.fit(train_examples, "gain")
    predictions = model.predict(
        examples.filter(col("day") >= test_from), "expected_gain"
    )
    return evaluate_predictions(
        "late finish, Brier score",
        predictions.withColumn("late_probability", late_probability),
        [*TRIP_KEY, "run_start", "first_delay", "finished_late", "late_probability"],
        model_loss=(col("late_probability") - label) ** 2,
        baseline_loss=(lit(base_rate) - label) ** 2,
    )


def forecast_routes(
    route_days: DataFrame, test_from: date, model_path: str, days_ahead: int = 7
) -> Evaluation:
    """Forecast each route's daily mean delay. The baseline is the agency's historical mean.

    The loss is the absolute error on the days for which the actual mean is known.
    """
    daily_means = materialize(
        route_days.filter("mean_delay IS NOT NULL").select(
            *ROUTE_KEY, "date", "mean_delay"
        )
    )
    weekend = is_weekend(col("date"))
    history = daily_means.filter(col("date") < test_from).withColumn("weekend", weekend)
    model = MedianEffects(model_path, ROUTE_DAY_MEAN)
    model.fit(history, "mean_delay")

    forecast_dates = sequence(
        lit(test_from), lit(test_from + timedelta(days_ahead - 1))
    )
    forecast_inputs = (
        history.groupBy(ROUTE_KEY)
        .agg(count("*").cast("int").alias("history_days"))
        .withColumn("date", explode(forecast_dates))
        .withColumn("weekend", weekend)
        .join(
            daily_means.withColumnRenamed("mean_delay", "actual_delay"),
            [*ROUTE_KEY, "date"],
            "left",
        )
        .join(
            history.groupBy("agency").agg(avg("mean_delay").alias("agency_mean")),
            "agency",
        )
    )
    return evaluate_predictions(
        "route forecast, mean absolute error",
        model.predict(forecast_inputs, "forecast_delay"),
        [*ROUTE_KEY, "date", "history_days", "actual_delay", "forecast_delay"],
        model_loss=expr("abs(forecast_delay - actual_delay)"),
        baseline_loss=expr("abs(agency_mean - actual_delay)"),
    )


def _calibrated_probability(holdout: DataFrame, base_rate: float) -> Column:
    """Return the late-finish probability, shrunk towards the base rate by a weight fitted on ``holdout``."""
    quantiles = [(step + 0.5) / _RESIDUAL_STEPS for step in range(_RESIDUAL_STEPS)]
    residuals = lit(
        holdout.agg(percentile_approx(expr("gain - expected_gain"), quantiles)).first()[
            0
        ]
        or [0.0]
    )
    margin = LATE_THRESHOLD_S - expr("first_delay + expected_gain")
    centered_prob = (
        size(F.filter(residuals, lambda residual: residual > margin)) + 0.5
    ) / (size(residuals) + 1) - base_rate
    centered_label = col("finished_late").cast("double") - base_rate
    # Ridge regression: the penalty keeps the weight small when there are few holdout runs.
    (weight,) = holdout.agg(
        zeroifnull(
            F.sum(centered_prob * centered_label)
            / (F.sum(centered_prob * centered_prob) + 1)
        )
    ).first()
    return base_rate + min(max(weight, 0.0), 1.0) * centered_prob

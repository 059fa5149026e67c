"""Forecast models trained on all symbols before a cutoff date and evaluated from that date on.

To avoid look-ahead bias, features use no future data, and an example is used for training only if its label is also
known before the cutoff.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    tanh,
    try_divide,
)

from closebook.functions.series import (
    TRADING_DAYS,
    date_asc_window,
    cumulative_window,
    trailing_window,
    rolling_sum,
    volatility,
)
from closebook.operators.metrics import VOLATILITY_BARS
from closebook.operators.returns import get_inlier_returns
from closebook.schemas import KEY
from closebook.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

MOVE_HORIZONS = {"week": 5, "month": 21, "quarter": 63}
# Added before taking logarithms or dividing, because a halted symbol has zero volatility.
_VOLATILITY_FLOOR = 0.02
_RIDGE_PENALTY = 1e-4
_PROBABILITY_STEPS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Forecast:
    """The scored examples from the cutoff on, the model, and its evaluation metrics on those examples.

    `quality` also reports the number of `training_examples` and whether a model could be `fitted` to them.
    """

    scored: DataFrame
    model: LinearModel
    quality: dict[str, float | None]


def forecast_volatility(raw: DataFrame, cutoff: date) -> Forecast:
    """Forecast the volatility of the next 21 returns from mean absolute returns over four horizons (after Corsi, 2009).

    The regression is in log space, so it estimates the median, which minimises absolute error. `quality` holds the
    mean absolute error of the model and of two baselines: the training mean and recent volatility. With no training
    examples, the forecast falls back to the volatility implied by the last month's mean absolute return.
    """
    window = date_asc_window()
    cumulative_abs_return = col("moves_so_far")
    return_count = col("return_no")

    def to_log_volatility(annual_volatility: Column) -> Column:
        return F.log(annual_volatility + _VOLATILITY_FLOOR)

    mean_abs_returns = {
        name: rolling_sum(cumulative_abs_return, window, n)
        / least(return_count, lit(n))
        for name, n in MOVE_HORIZONS.items()
    }
    mean_abs_returns["ever"] = cumulative_abs_return / return_count
    examples = checkpoint_dataframe(
        get_inlier_returns(raw)
        .select(
            *KEY,
            row_number().over(window).alias("return_no"),
            F.sum(F.abs("daily_return"))
            .over(cumulative_window(window))
            .alias("moves_so_far"),
            volatility("daily_return", trailing_window(window, VOLATILITY_BARS)).alias(
                "recent"
            ),
        )
        .withColumns(
            {
                "actual": lead("recent", VOLATILITY_BARS).over(window),
                "known_on": lead("date", VOLATILITY_BARS).over(window),
                **{
                    name: to_log_volatility(
                        mean * math.sqrt(TRADING_DAYS * math.pi / 2)
                    )
                    for name, mean in mean_abs_returns.items()
                },
            }
        )
        .filter((return_count >= VOLATILITY_BARS) & col("known_on").isNotNull())
        .select(*KEY, "known_on", "recent", "actual", *mean_abs_returns)
    )

    training = examples.filter(col("known_on") < cutoff)
    training_count, mean_actual = training.agg(count("*"), avg("actual")).first()
    model = LinearModel(0.0, {"month": 1.0})
    if training_count:
        ridge = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY + 1 / training_count
        )
        model = _fit(
            ridge, training, list(mean_abs_returns), to_log_volatility(col("actual"))
        )

    predicted = greatest(exp(model.score()) - _VOLATILITY_FLOOR, lit(0.0))
    scored = examples.filter(col("date") >= cutoff).select(
        *KEY, "recent", "actual", predicted.alias("predicted")
    )
    predictions = {
        "model_error": col("predicted"),
        "mean_error": lit(mean_actual),
        "recent_error": col("recent"),
    }
    errors = scored.agg(
        *(
            avg(F.abs(prediction - col("actual"))).alias(name)
            for name, prediction in predictions.items()
        )
    )
    forecast = Forecast(
        scored,
        model,
        errors.first().asDict()
        | {"training_examples": training_count, "fitted": training_count > 0},
    )
    log.info("volatility forecast from %s on: %s", cutoff, forecast.quality)
    return forecast


def forecast_direction(raw: DataFrame, cutoff: date) -> Forecast:
    """Estimate the probability that a symbol's next inlier return is positive, using logistic regression.

    The features are the latest returns and their moving averages, scaled by recent volatility, plus indicators of a
    trading halt. `quality` holds the area under the ROC curve. Unless the training set contains both classes, every
    prediction is the Laplace-smoothed positive rate.
    """
    window = date_asc_window()
    daily_return = col("daily_return")
    month_window = trailing_window(window, VOLATILITY_BARS)
    is_unchanged = (daily_return == 0).cast("double")
    return_features = {
        "today": daily_return,
        "yesterday": lag(daily_return).over(window),
        "week": avg(daily_return).over(trailing_window(window, MOVE_HORIZONS["week"])),
        "month": avg(daily_return).over(month_window),
    }
    halt_features = {
        "unchanged_today": is_unchanged,
        "unchanged_share": avg(is_unchanged).over(month_window),
    }
    examples = checkpoint_dataframe(
        get_inlier_returns(raw)
        .withColumns(
            {
                "return_no": row_number().over(window),
                "went_up": lead(daily_return).over(window) > 0,
                "known_on": lead("date").over(window),
                "usual_move": (
                    volatility(daily_return, month_window) + _VOLATILITY_FLOOR
                )
                / math.sqrt(TRADING_DAYS),
                **return_features,
                **halt_features,
            }
        )
        .filter((col("return_no") >= VOLATILITY_BARS) & col("known_on").isNotNull())
        .withColumns(
            {name: tanh(col(name) / col("usual_move") / 2) for name in return_features}
        )
        .select(*KEY, "known_on", "went_up", *return_features, *halt_features)
    )

    training = examples.filter(col("known_on") < cutoff)
    positives, negatives = training.agg(
        count_if("went_up"), count_if(~col("went_up"))
    ).first()
    model = LinearModel(math.log((positives + 1) / (negatives + 1)), {})
    if fitted := min(positives, negatives) > 0:
        ridge = LogisticRegression(
            regParam=_RIDGE_PENALTY + 1 / (positives + negatives)
        )
        model = _fit(
            ridge,
            training,
            [*return_features, *halt_features],
            col("went_up").cast("double"),
        )

    probability = 1 / (1 + exp(-model.score()))
    scored = examples.filter(col("date") >= cutoff).select(
        *KEY, "went_up", probability.alias("probability")
    )
    auc = area_under_roc(scored, "went_up", "probability")
    forecast = Forecast(
        scored,
        model,
        {
            "area_under_roc": auc,
            "training_examples": positives + negatives,
            "fitted": fitted,
        },
    )
    log.info("direction forecast from %s on: %s", cutoff, forecast.quality)
    return forecast


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute ROC AUC from a fine-grained histogram, counting ties as half. Return None if either class is missing."""
    positives = col("positives")
    negatives = col("negatives")
    return (
        scored.groupBy(floor(col(probability_col) * _PROBABILITY_STEPS).alias("step"))
        .agg(
            count_if(label_col).cast("double").alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn(
            "outranked",
            F.sum(negatives).over(cumulative_window(Window.orderBy("step")))
            - negatives / 2,
        )
        .agg(
            try_divide(
                F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
            )
        )
        .first()[0]
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
) -> LinearModel:
    """Fit the estimator and round the weights so that forecasts do not depend on task completion order."""
    fitted = estimator.fit(
        examples.select(
            array_to_vector(array(*features)).alias("features"), label.alias("label")
        )
    )
    weights = {
        name: round(float(weight), 5)
        for name, weight in zip(features, fitted.coefficients.toArray())
    }
    return LinearModel(round(fitted.intercept, 5), weights)

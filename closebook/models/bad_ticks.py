"""Score how likely each stored bar is to be a data error rather than a real price move.

Magnitude alone does not separate the two: a crash or a split is large, but it persists and its OHLC prices are
consistent. Bars are therefore scored on features that real moves lack, scaled by the symbol's typical daily move:

- `spike`: how far the close lies beyond both the previous and the next close;
- `stray`: how far the prices fall outside the bar's own low-high range;
- `span`: the distance between the bar's minimum and maximum price.

The model describes each feature's upper tail across the whole market. It is fitted on quantiles to be robust to
the errors in the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
)

from closebook.functions.series import date_asc_window, whole
from closebook.schemas import KEY, PRICES

FEATURES = ("spike", "stray", "span")
# A feature value reached by one in 10**5 normal bars scores 0.5.
_EVEN_ODDS_DIGITS = 5
_MIN_TYPICAL_MOVE = 0.001
_MIN_DECADE_WIDTH = 0.01


@dataclass(frozen=True)
class TailModel:
    """The p90 and p99 of each log-transformed feature. Each further step of p99 - p90 is ten times rarer."""

    percentiles: dict[str, tuple[float, float]]

    def rarity(self, feature: str) -> Column:
        """Return -log10 of the probability that a normal bar is at least this extreme."""
        p90, p99 = self.percentiles[feature]
        return 1 + (log1p(feature) - p90) / max(p99 - p90, _MIN_DECADE_WIDTH)


def score_bad_ticks(raw: DataFrame, model: TailModel | None = None) -> DataFrame:
    """Return every bar with a `score` from 0 to 1, a `suspect` flag and, if flagged, its rarest feature as `cause`.

    A bar with a non-positive price, a negative volume or a low above its high is `impossible` and scores 1.
    """
    features = compute_bar_features(raw)
    model = model or fit_tail_model(features)
    rarities = [
        struct(model.rarity(feature).alias("rarity"), lit(feature).alias("trait"))
        for feature in FEATURES
    ]
    is_impossible = col("impossible")
    is_suspect = col("score") > 0.5
    score = when(is_impossible, 1.0).otherwise(
        1 / (1 + F.pow(10.0, _EVEN_ODDS_DIGITS - col("rarest.rarity")))
    )
    cause = when(is_impossible, "impossible").when(is_suspect, col("rarest.trait"))
    return (
        features.withColumn("rarest", greatest(*rarities))
        .withColumn("score", score)
        .select(
            *KEY, "close", "score", is_suspect.alias("suspect"), cause.alias("cause")
        )
    )


def compute_bar_features(raw: DataFrame) -> DataFrame:
    """Compute `FEATURES` for every bar. `spike` is null for a symbol's first and last bar."""
    window = date_asc_window()
    log_prices = {name: log(col(name).cast("double")) for name in PRICES}
    rise, fall = col("rise"), col("fall")
    highest = greatest(*log_prices.values())
    lowest = least(*log_prices.values())
    unscaled_features = {
        "spike": when(rise * fall > 0, least(F.abs(rise), F.abs(fall))).when(
            rise * fall <= 0, 0.0
        ),
        "stray": (highest - log_prices["high"]) + (log_prices["low"] - lowest),
        "span": highest - lowest,
    }
    median_move = percentile_approx(when(rise != 0, F.abs(rise)), 0.5, 100).over(
        whole(window)
    )
    is_impossible = (
        (least(*PRICES) <= 0) | (col("volume") < 0) | (col("low") > col("high"))
    )
    return (
        raw.withColumns(
            {
                "rise": log_prices["close"] - lag(log_prices["close"]).over(window),
                "fall": log_prices["close"] - lead(log_prices["close"]).over(window),
            }
        )
        .withColumn("usual_move", greatest(median_move, lit(_MIN_TYPICAL_MOVE)))
        .select(
            *KEY,
            "close",
            is_impossible.alias("impossible"),
            *(
                (value / col("usual_move")).alias(feature)
                for feature, value in unscaled_features.items()
            ),
        )
    )


def fit_tail_model(features: DataFrame) -> TailModel:
    """Fit the tail model to the output of `compute_bar_features` in one pass."""
    percentile_exprs = [
        percentile_approx(log1p(feature), [0.9, 0.99]).alias(feature)
        for feature in FEATURES
    ]
    percentiles = features.filter(~col("impossible")).agg(*percentile_exprs).first()
    return TailModel(
        {feature: tuple(percentiles[feature] or (0.0, 0.0)) for feature in FEATURES}
    )

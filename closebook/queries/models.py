"""Queries that fit models to the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.models import bad_ticks, clusters, factor, forecasts, garch, regimes
from closebook.queries.setting import read_stored_bars

CUTOFF = date(2024, 4, 1)


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor."""
    return factor.compute_market_factor(read_stored_bars(spark, folder))


def volatility_forecast(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast the volatility of the next 21 returns, training before the cutoff and scoring on or after it."""
    return forecasts.forecast_volatility(read_stored_bars(spark, folder), cutoff).scored


def next_day_direction(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a positive next return, training before the cutoff and scoring on or after it."""
    return forecasts.forecast_direction(read_stored_bars(spark, folder), cutoff).scored


def symbol_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into five clusters by return, volatility and traded value."""
    return clusters.cluster_symbols(read_stored_bars(spark, folder)).symbols


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day volatility."""
    return garch.forecast_garch_volatility(read_stored_bars(spark, folder))


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each bar's volatility regime as calm or turbulent."""
    return regimes.label_volatility_regimes(read_stored_bars(spark, folder))


def bad_tick_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each bar is to be a data error."""
    return bad_ticks.score_bad_ticks(read_stored_bars(spark, folder))

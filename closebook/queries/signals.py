"""Queries that compute trend and risk signals from each symbol's price history."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import resampling, risk, trends
from closebook.queries.setting import read_stored_bars
from closebook.sources.inputs import Inputs


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars with period returns."""
    return resampling.resample_bars(read_stored_bars(spark, folder))


def calendar_filled_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align each symbol to the trading calendar and forward-fill missing closes."""
    read = Inputs(spark, folder).read
    return resampling.forward_fill_closes(read("daily_prices"), read("market_days"))


def ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates on which a fast moving average crosses a slow one."""
    return trends.find_crossovers(read_stored_bars(spark, folder))


def ma_signal_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the moving-average strategy's return with buy-and-hold for each symbol."""
    return trends.compute_signal_returns(read_stored_bars(spark, folder))


def drawdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's drawdowns from its running peak close."""
    return trends.find_drawdowns(read_stored_bars(spark, folder))


def yearly_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find closes that set a 52-week high or low."""
    return trends.find_breakouts(read_stored_bars(spark, folder))


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages and the MACD indicator for each bar."""
    return trends.ema_macd(read_stored_bars(spark, folder))


def smoothed_rsi_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return trends.rsi_atr(read_stored_bars(spark, folder))


def unusual_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars whose return or volume is anomalous relative to the symbol's recent history."""
    return risk.find_anomalous_bars(read_stored_bars(spark, folder))


def risk_return_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's return, volatility and Sharpe ratio by calendar year."""
    return risk.compute_yearly_summary(read_stored_bars(spark, folder))


def value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling one-day 95% value at risk and expected shortfall, and flag breaches."""
    return risk.compute_value_at_risk(read_stored_bars(spark, folder))


def clipped_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's volatility, clipping outliers such as bad ticks and splits."""
    return risk.compute_clipped_volatility(read_stored_bars(spark, folder))

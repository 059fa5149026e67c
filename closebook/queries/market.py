"""Cross-sectional market queries."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import comovement, market, peers, portfolios, sketches
from closebook.queries.setting import read_stored_bars
from closebook.sources.inputs import Inputs

BENCHMARK = "ZQXI"


def latest_metrics_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each symbol's latest metrics with its trend and market-wide ranks."""
    return market.build_latest_screen(read_stored_bars(spark, input_dir))


def top_movers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return market.find_top_movers(read_stored_bars(spark, input_dir))


def market_breadth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each day's advancers, decliners and symbols above their 50-bar moving average."""
    return market.compute_market_breadth(read_stored_bars(spark, input_dir))


def equal_weight_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an equal-weight index and its volatility from all symbols' daily returns."""
    return market.compute_equal_weight_index(read_stored_bars(spark, input_dir))


def rolling_beta(
    spark: SparkSession, input_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's beta and correlation against a benchmark over a trailing quarter."""
    return market.compute_rolling_beta(read_stored_bars(spark, input_dir), benchmark)


def momentum_quintiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute next-month returns for each momentum quintile."""
    return market.compute_momentum_quintiles(read_stored_bars(spark, input_dir))


def approx_return_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each month's daily returns."""
    return sketches.estimate_return_quantiles(read_stored_bars(spark, input_dir))


def list_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the returns of each symbol list as an equal-weight portfolio."""
    read_table = Inputs(spark, input_dir).read
    return portfolios.compute_portfolio_returns(
        read_table("tracked_symbols"), read_table("daily_prices")
    )


def risk_parity_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weights that give each symbol in a list an equal risk contribution."""
    read_table = Inputs(spark, input_dir).read
    return portfolios.compute_risk_parity_weights(
        read_table("tracked_symbols"), read_table("daily_prices")
    )


def correlated_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all pairs of symbols whose returns are strongly correlated."""
    return comovement.find_correlated_pairs(read_stored_bars(spark, input_dir))


def comovement_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components in the graph of strongly correlated symbols."""
    return comovement.find_comovement_groups(read_stored_bars(spark, input_dir))


def similar_symbols(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbors by return history."""
    return peers.find_nearest_peers(read_stored_bars(spark, input_dir))

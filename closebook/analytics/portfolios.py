"""Portfolio analytics for symbol lists."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_from_unix_date,
    inline,
    product,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.functions.series import TRADING_DAYS, date_asc_window, cumulative_window
from closebook.operators.matrices import build_return_matrix
from closebook.operators.returns import get_inlier_returns, collect_return_series
from closebook.operators.sizing import repartition_by_symbol, estimate_num_partitions
from closebook.operators.skew import SaltedRows, salted_join
from closebook.operators.universe import get_list_members
from closebook.sources.scratch import checkpoint_dataframe

# Membership rows are small, but each one is joined to a full return series.
_MEMBERS_PER_TASK = 500
_WEIGHT_SCHEMA = pa.schema(
    {
        "list_id": pa.int64(),
        "symbol": pa.string(),
        "shared_days": pa.int32(),
        "weight": pa.float64(),
        "list_volatility": pa.float64(),
    }
)


def compute_portfolio_returns(lists: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute equal-weight portfolio returns per list, rebalanced daily across members with an inlier return.

    Return series are shuffled as arrays by list (salted for large lists), and only then exploded and aggregated.
    """
    members = SaltedRows(
        get_list_members(lists), ["list_id"], ["symbol"], _MEMBERS_PER_TASK
    )
    salted_members = members.salted().withColumnRenamed("salt", "share")
    max_partial_sums = (
        salted_members.select("list_id", "share").distinct().count()
        * raw.select("date").distinct().count()
    )
    num_partitions = estimate_num_partitions(raw.sparkSession, max_partial_sums)
    member_count = F.sum("members")
    return (
        _join_series(
            salted_members,
            collect_return_series(get_inlier_returns(repartition_by_symbol(raw))),
        )
        .repartition(num_partitions, "list_id", "share")
        .select("list_id", "share", inline(arrays_zip("days", "returns")))
        .groupBy("list_id", "share", "days")
        .agg(count("*").alias("members"), F.sum("returns").alias("total"))
        .repartition(num_partitions, "list_id")
        .groupBy("list_id", date_from_unix_date("days").alias("date"))
        .agg(
            member_count.cast("int").alias("members"),
            (F.sum("total") / member_count).alias("mean_return"),
        )
        .withColumn(
            "growth",
            product(1 + col("mean_return")).over(
                cumulative_window(date_asc_window("list_id"))
            ),
        )
    )


def compute_risk_parity_weights(
    lists: DataFrame,
    raw: DataFrame,
    min_returns: int = TRADING_DAYS,
    min_shared_days: int = 120,
) -> DataFrame:
    """Compute equal risk contribution weights for each list's members that have at least `min_returns` returns.

    A covariance matrix is singular unless there are more dates than members. Lists with too many members are filtered
    out by count before their series are collected, so the number of dates bounds each task's input size.
    """
    series = checkpoint_dataframe(
        collect_return_series(get_inlier_returns(raw)).where(
            size("returns") >= min_returns
        )
    )
    members = checkpoint_dataframe(
        _join_series(
            get_list_members(lists),
            series.select("symbol", size("days").alias("length")),
        )
    )
    solvable_lists = (
        members.groupBy("list_id")
        .agg(count("*").between(2, F.min("length") - 1).alias("solvable"))
        .where("solvable")
    )
    candidates = salted_join(
        members, solvable_lists, ["list_id"], "left_semi", spread_by=["symbol"]
    )

    def compute_weights(portfolio: pa.Table) -> pa.Table:
        returns, has_return = build_return_matrix(portfolio)
        shared_returns = returns[:, has_return.all(axis=0)]
        num_members, num_days = shared_returns.shape
        if num_days < min_shared_days or not _has_full_rank(shared_returns):
            return _WEIGHT_SCHEMA.empty_table()
        covariance = np.cov(shared_returns)
        weights = _solve_equal_risk_weights(covariance)
        volatility = math.sqrt(TRADING_DAYS * weights @ covariance @ weights)
        columns = [
            portfolio["list_id"],
            portfolio["symbol"],
            [num_days] * num_members,
            weights,
            [volatility] * num_members,
        ]
        return pa.table(columns, schema=_WEIGHT_SCHEMA)

    return (
        _join_series(candidates, series)
        .groupBy("list_id")
        .applyInArrow(compute_weights, from_arrow_schema(_WEIGHT_SCHEMA))
    )


def _join_series(members: DataFrame, series: DataFrame) -> DataFrame:
    return salted_join(
        members,
        series,
        ["symbol"],
        "inner",
        spread_by=["list_id"],
        rows_per_task=_MEMBERS_PER_TASK,
    )


def _has_full_rank(returns: np.ndarray) -> bool:
    if (np.ptp(returns, axis=1) == 0).any():
        return False
    return np.linalg.matrix_rank(
        np.corrcoef(returns), tol=1e-12, hermitian=True
    ) == len(returns)


def _solve_equal_risk_weights(covariance: np.ndarray) -> np.ndarray:
    """Solve for risk parity weights by minimising `x'Cx / 2 - sum(log x)` with damped Newton steps (Spinu, 2013)."""
    std_devs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(std_devs, std_devs)
    x = np.full(len(correlation), math.sqrt(len(correlation) / correlation.sum()))
    for _ in range(1_000):
        gradient = correlation @ x - 1 / x
        step = np.linalg.solve(correlation + np.diag(x**-2), gradient)
        decrement = math.sqrt(max(gradient @ step, 0))
        x -= step / (1 + decrement)
        if decrement < 1e-7:
            return x / std_devs / (x / std_devs).sum()
    raise ArithmeticError(f"the weights of a list of {len(x)} symbols did not settle")

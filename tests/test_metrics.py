"""Test the six price metrics against values calculated by hand or with pandas."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    inline,
    lag,
    lit,
    rand,
    struct,
    when,
)

from closebook.functions.numbers import fits_decimal
from closebook.functions.series import (
    date_asc_window,
    relative_change,
    trailing_window,
    volatility,
)
from closebook.operators.metrics import WindowSetting, price_metrics, window_metrics
from closebook.schemas import ANALYTICS, KEY, METRICS, PRICE, RATIO
from tests.compare import assert_same_rows
from tests.made_up import bars, closes_from_returns, make_dataframe, price

SERIES = {
    "RAMP": list(range(100, 220)),
    "WALK": closes_from_returns(np.random.default_rng(1).normal(0, 0.02, 79)),
    "FLAT": [50] * 4,
    "ONE": [10],
    "TIE": ["1.0000", "1.0001"],
    "MINUS": ["-1.0000", "-1.0001"],
    "ZERO": [10, 0, 5, 6],
    "FITS": ["0.0001", 100],
    "OVER": [1, "0.0001", "100.0001"],
    "WILD": [10, "0.0001", 10],
}


@pytest.fixture(scope="module")
def computed(spark) -> dict[str, pd.DataFrame]:
    metrics = (
        price_metrics(bars(spark, **SERIES)).toArrow().to_pandas().sort_values("date")
    )
    return {
        symbol: series.reset_index(drop=True)
        for symbol, series in metrics.groupby("symbol")
    }


@pytest.mark.parametrize(
    ("symbol", "bar_no", "expected"),
    [
        ("RAMP", 21, "117 110 110 0.007881 0.008403 0.2"),
        ("RAMP", 50, "146 139 124.5 0.005194 0.006757 0.49"),
        ("RAMP", 51, "147 140 125.5 0.005119 0.006711 0.5"),
        ("RAMP", 120, "216 209 194.5 0.002281 0.004587 1.19"),
        ("FLAT", 3, "50 50 50 0 0 0"),
        ("ONE", 1, "10 10 10 - - -"),
        ("TIE", 2, "1.0001 1.0001 1.0001 - 0.0001 0.0001"),
        ("MINUS", 2, "-1.0001 -1.0001 -1.0001 - 0.0001 0.0001"),
        ("ZERO", 2, "5 5 5 - -1 -1"),
        ("ZERO", 3, "5 5 5 - - -0.5"),
        ("ZERO", 4, "5.25 5.25 5.25 13.469967 0.2 -0.4"),
        ("FITS", 2, "50.0001 50.0001 50.0001 - 999999 999999"),
    ],
)
def test_known_values(computed, symbol, bar_no, expected):
    actual = computed[symbol].loc[bar_no - 1, list(METRICS)].tolist()
    assert actual == [
        None if value == "-" else Decimal(value) for value in expected.split()
    ]


def test_random_walk_metrics_match_numpy_reference(computed):
    closes = np.array([float(price(close)) for close in SERIES["WALK"]])
    returns = closes[1:] / closes[:-1] - 1
    for i, row in computed["WALK"][list(METRICS)].astype(float).iloc[2:].iterrows():
        for length in (7, 21, 50):
            assert row[f"ma_{length}"] == pytest.approx(
                closes[: i + 1][-length:].mean(), abs=5.1e-5
            )
        assert row.daily_return == pytest.approx(returns[i - 1], abs=5.1e-7)
        assert row.cumulative_return == pytest.approx(
            np.prod(1 + returns[:i]) - 1, abs=5.1e-7
        )
        assert row.volatility_21 == pytest.approx(
            returns[:i][-21:].std(ddof=1) * np.sqrt(252), abs=5.1e-7
        )


def test_outputs_one_row_per_bar_except_for_symbols_with_overflow(computed):
    expected = {
        symbol: len(closes)
        for symbol, closes in SERIES.items()
        if symbol not in ("OVER", "WILD")
    }
    assert {symbol: len(series) for symbol, series in computed.items()} == expected


def test_cumulative_return_is_monotonic_for_rising_closes(computed):
    assert computed["RAMP"].cumulative_return.dropna().is_monotonic_increasing


def test_output_schema_matches_analytics_layer(spark):
    columns = [
        (field.name, field.dataType)
        for field in price_metrics(bars(spark, ONE=[1])).schema
    ]
    assert columns == [(field.name, field.dataType) for field in ANALYTICS.fields[:-1]]


def test_metrics_are_independent_of_row_order_partitioning_and_close_type(spark):
    ordered_df = bars(spark, **SERIES)
    shuffled_df = (
        ordered_df.withColumn("close", col("close").cast("double"))
        .orderBy(rand(3))
        .repartition(7)
    )
    assert_same_rows(price_metrics(shuffled_df), price_metrics(ordered_df))


def test_window_metrics_are_null_below_min_periods(spark):
    rows = (
        window_metrics(bars(spark, A=[1, 2, 4, 4]), [WindowSetting(3, 3)], periods=1)
        .orderBy("date")
        .collect()
    )
    assert [row.moving_average for row in rows] == [
        None,
        None,
        pytest.approx(7 / 3),
        pytest.approx(10 / 3),
    ]
    assert [row.volatility for row in rows] == [
        None,
        None,
        None,
        pytest.approx(np.std([1, 1, 0], ddof=1)),
    ]


def test_long_windows_match_full_frames_on_edge_case_series(spark):
    walk = closes_from_returns(np.random.default_rng(2).normal(0, 0.02, 260))
    steady = closes_from_returns(np.full(260, 0.01), start=10_000)
    raw_df = bars(
        spark,
        **SERIES,
        SPIKE=["0.0001", 9e7, *walk],
        STEADY=steady,
        HALT=[*walk[:30], *[0] * 70, *[5] * 90],
    )
    null_symbol_df = bars(spark, A=walk).withColumn("symbol", lit(None).cast("string"))
    null_close_df = bars(spark, HOLES=walk).withColumn(
        "close", when(dayofmonth("date") > 9, col("close"))
    )
    raw_df = (
        raw_df.union(null_symbol_df)
        .union(null_close_df)
        .union(bars(spark, WALK=SERIES["WALK"]))
    )
    settings = [
        WindowSetting(1),
        WindowSetting(10),
        WindowSetting(63, 21),
        WindowSetting(200, 200),
    ]

    date_window = date_asc_window()
    returns_df = raw_df.withColumn(
        "change", relative_change(col("close"), lag("close").over(date_window))
    )
    full_frame_cols = []
    for length, min_periods in settings:
        window = trailing_window(date_window, length)
        volatility_col = when(
            count("change").over(window) >= min_periods, volatility("change", window)
        )
        full_frame_cols.append(
            struct(lit(length).alias("window_bars"), volatility_col.alias("volatility"))
        )
    expected_df = returns_df.withColumn("windows", array(*full_frame_cols)).select(
        *KEY, inline("windows")
    )
    assert_same_rows(
        window_metrics(raw_df, settings).drop("moving_average"), expected_df
    )
    assert window_metrics(bars(spark), settings).isEmpty()


@pytest.mark.parametrize(
    "settings", [[], [WindowSetting(0)], [WindowSetting(5, 6)], [WindowSetting(5, 0)]]
)
def test_rejects_invalid_window_settings(spark, settings):
    with pytest.raises(ValueError):
        window_metrics(bars(spark, A=[1]), settings)


@pytest.mark.parametrize(
    ("column", "edge"), [(PRICE, 99_999_999.99995), (RATIO, 999_999.9999995)]
)
def test_fits_decimal_matches_try_cast(spark, column, edge):
    values = [
        sign * (edge + steps * np.spacing(edge))
        for sign in (1, -1)
        for steps in range(-3, 4)
    ]
    value_col = col("value")
    df = make_dataframe(
        spark,
        [(float(number),) for number in [*values, np.nan, np.inf]],
        "value double",
    )
    assert df.where(
        fits_decimal(value_col, column) != value_col.try_cast(column).isNotNull()
    ).isEmpty()

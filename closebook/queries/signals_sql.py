"""DuckDB SQL equivalents of the queries in `closebook.queries.signals`."""

from closebook.queries.loads_sql import PRICE_METRICS
from closebook.queries.setting_sql import (
    ALL_RETURNS,
    BARS_WITH_RETURN,
    BY_DATE,
    TRADING_SESSIONS,
    preceding_window,
)

_NUMBERED_METRICS = (
    f"SELECT *, row_number() OVER ({BY_DATE}) AS number FROM ({PRICE_METRICS})"
)

PERIOD_BARS = """
SELECT *, close::DOUBLE / nullif(lag(close) OVER (PARTITION BY symbol, grain ORDER BY period_start), 0)::DOUBLE - 1
          AS period_return
FROM (
    SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, date) AS close, sum(volume)::DECIMAL(38,0) AS volume,
           count(*)::INTEGER AS bars
    FROM daily_prices, unnest(['week', 'month', 'year']) grains(grain) GROUP BY ALL)"""

CALENDAR_FILLED_CLOSES = f"""
SELECT due.symbol, due.date, bar.date AS source_date, close,
       CASE WHEN bar.date < due.date THEN 0 ELSE volume END AS volume, bar.date < due.date AS filled
FROM (SELECT symbol, date
      FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_prices GROUP BY symbol)
      JOIN ({TRADING_SESSIONS}) ON date BETWEEN first_date AND last_date) due
ASOF JOIN daily_prices bar ON bar.symbol = due.symbol AND bar.date <= due.date"""

MA_CROSSOVERS = f"WITH metrics AS ({_NUMBERED_METRICS})" + " UNION ALL ".join(
    f"""
    SELECT symbol, '{fast}_{slow}' AS pair, date,
           CASE WHEN ma_{fast} > ma_{slow} THEN 'up' ELSE 'down' END AS direction,
           close, ma_{fast} AS fast_ma, ma_{slow} AS slow_ma
    FROM metrics WHERE number >= {slow} AND ma_{fast} <> ma_{slow}
    QUALIFY direction <> lag(direction) OVER ({BY_DATE})"""
    for fast, slow in ((7, 21), (21, 50))
)

MA_SIGNAL_RETURNS = f"""
WITH signals AS (
    SELECT *, lag(ma_7 > ma_21) OVER w AS held, close::DOUBLE / (lag(close) OVER w)::DOUBLE AS growth
    FROM ({_NUMBERED_METRICS}) WHERE symbol NOT IN (SELECT symbol FROM daily_prices WHERE close <= 0)
    WINDOW w AS ({BY_DATE}))
SELECT symbol, count(*)::INTEGER AS scored_bars, (count(*) FILTER (held))::INTEGER AS held_bars,
       (count(*) FILTER (held AND NOT held_before))::INTEGER AS entries,
       coalesce(product(growth) FILTER (held), 1) AS signal_growth, product(growth) AS hold_growth
FROM (SELECT *, lag(held, 1, false) OVER ({BY_DATE}) AS held_before FROM signals WHERE number >= 22)
GROUP BY symbol"""

DRAWDOWN_EPISODES = f"""
WITH bars AS (
    SELECT symbol, date, close, row_number() OVER w AS number, close < max(close) OVER w AS under_water,
           lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close, lead(date) OVER w AS next_date
    FROM daily_prices WHERE close > 0 WINDOW w AS ({BY_DATE}))
SELECT symbol, min(previous_date) AS peak_date, arg_min(previous_close, date) AS peak_close,
       first(date ORDER BY close, date) AS trough_date, min(close) AS trough_close,
       1 - trough_close::DOUBLE / peak_close::DOUBLE AS depth, count(*)::INTEGER AS bars,
       last(next_date ORDER BY date) AS recovery_date
FROM (SELECT *, number - row_number() OVER ({BY_DATE}) AS run FROM bars WHERE under_water)
GROUP BY symbol, run"""

YEARLY_BREAKOUTS = " UNION ALL ".join(
    f"""
    SELECT symbol, date, '{side}' AS side, close, ({sign} * extreme.close)::DECIMAL(12,4) AS prior_extreme,
           extreme.date AS prior_date
    FROM (SELECT *, max(struct_pack(close := {sign} * close, date)) OVER {preceding_window(252)} AS extreme,
                 count(*) OVER {preceding_window(252)} AS earlier
          FROM daily_prices)
    WHERE earlier = 252 AND {sign} * close > extreme.close"""
    for side, sign in (("high", 1), ("low", -1))
)

UNUSUAL_BARS = f"""
SELECT symbol, date, z_score, volume, median_volume, coalesce(abs(z_score) > 4, false) AS unusual_return,
       median_volume > 0 AND volume > 5 * median_volume::HUGEINT AS unusual_volume
FROM (
    SELECT *, count(*) OVER w AS earlier, quantile_disc(volume, 0.5) OVER w AS median_volume,
           CASE WHEN min(change) OVER w < max(change) OVER w
                THEN (change - avg(change) OVER w) / stddev_samp(change) OVER w END AS z_score
    FROM ({BARS_WITH_RETURN}) WINDOW w AS {preceding_window(21)})
WHERE earlier = 21 AND (unusual_return OR unusual_volume)"""

RISK_RETURN_SUMMARY = f"""
SELECT symbol, year(date)::INTEGER AS year, count(*)::INTEGER AS return_count, avg(change) * 252 AS annual_return,
       stddev_samp(change) * sqrt(252) AS annual_volatility,
       annual_return / nullif(annual_volatility, 0) AS sharpe_ratio, max(change) AS best_return,
       min(change) AS worst_return, (count(*) FILTER (change > 0))::INTEGER AS up_days
FROM ({ALL_RETURNS}) GROUP BY 1, 2"""

VALUE_AT_RISK = f"""
SELECT symbol, date, change AS daily_return, tail[13] AS var_95, list_avg(tail) AS shortfall_95,
       change < tail[13] AS breached
FROM (SELECT *, list_sort(list(change) OVER w)[1:13] AS tail, count(*) OVER w AS earlier
      FROM ({ALL_RETURNS}) WINDOW w AS {preceding_window(252)})
WHERE earlier = 252"""

"""DuckDB SQL equivalents of the queries in `closebook.queries.market`."""

from closebook.queries.loads_sql import PRICE_METRICS
from closebook.queries.setting_sql import (
    ALL_RETURNS,
    BY_DATE,
    INLIER_RETURNS,
    last,
    round_to_decimal,
)

LATEST_METRICS_SCREEN = f"""
SELECT *, CASE WHEN close > ma_7 AND ma_7 > ma_21 AND ma_21 > ma_50 THEN 'up'
               WHEN close < ma_7 AND ma_7 < ma_21 AND ma_21 < ma_50 THEN 'down' ELSE 'mixed' END AS trend,
       CASE WHEN volatility_21 IS NOT NULL
            THEN rank() OVER (ORDER BY volatility_21 DESC NULLS LAST) END AS volatility_rank,
       CASE WHEN cumulative_return IS NOT NULL
            THEN rank() OVER (ORDER BY cumulative_return DESC NULLS LAST) END AS return_rank
FROM (SELECT * FROM ({PRICE_METRICS}) QUALIFY date = max(date) OVER (PARTITION BY symbol))"""

TOP_MOVERS = f"""
SELECT date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, symbol))::INTEGER AS position,
       symbol, close, daily_return
FROM (SELECT *, {round_to_decimal("change", 6, 20)} AS daily_return FROM ({ALL_RETURNS}))
WHERE daily_return <> 0 QUALIFY position <= 10"""

MARKET_BREADTH = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM (
    SELECT date, count(*) AS symbols, count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners, count(*) FILTER (close = previous) AS unchanged,
           count(*) FILTER (bars = 50) AS seasoned, count(*) FILTER (bars = 50 AND 50 * close > total) AS above_ma_50
    FROM (SELECT *, lag(close) OVER ({BY_DATE}) AS previous, count(*) OVER w AS bars, sum(close) OVER w AS total
          FROM daily_prices WINDOW w AS {last(50)})
    GROUP BY date)"""

EQUAL_WEIGHT_INDEX = f"""
SELECT *, 100 * product(1 + mean_return) OVER (ORDER BY date) AS level,
       stddev_samp(mean_return) OVER (ORDER BY date ROWS 20 PRECEDING) * sqrt(252) AS volatility_21
FROM (SELECT date, count(*) AS members, avg(change) AS mean_return, median(change) AS median_return
      FROM ({INLIER_RETURNS}) GROUP BY date)"""

ROLLING_BETA = f"""
WITH counted AS ({INLIER_RETURNS})
SELECT symbol, date,
       CASE WHEN min(market) OVER w < max(market) OVER w THEN regr_slope(change, market) OVER w END AS beta,
       CASE WHEN beta IS NOT NULL AND min(change) OVER w < max(change) OVER w
            THEN corr(change, market) OVER w END AS correlation
FROM counted JOIN (SELECT date, change AS market FROM counted WHERE symbol = 'ZQXI') USING (date)
WINDOW w AS {last(63)} QUALIFY count(*) OVER w = 63"""

MOMENTUM_QUINTILES = """
WITH months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(close, date)::DOUBLE AS close
    FROM daily_prices WHERE close > 0 GROUP BY ALL),
growth AS (
    SELECT now.symbol, now.month_start, now.close / earlier.close AS past, later.close / now.close AS coming
    FROM months now
    JOIN months earlier ON earlier.symbol = now.symbol AND earlier.month_start = now.month_start - INTERVAL 6 MONTH
    JOIN months later ON later.symbol = now.symbol AND later.month_start = now.month_start + INTERVAL 1 MONTH)
SELECT month_start, (5 * place // size + 1)::INTEGER AS quintile, count(*) AS symbols,
       median(past) AS median_past_growth, median(coming) AS median_next_growth
FROM (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY past, symbol) - 1 AS place,
             count(*) OVER (PARTITION BY month_start) AS size
      FROM growth)
GROUP BY ALL"""

LIST_RETURNS = f"""
SELECT *, product(1 + mean_return) OVER (PARTITION BY list_id ORDER BY date) AS growth
FROM (
    SELECT list_id, date, count(*)::INTEGER AS members, avg(change) AS mean_return
    FROM (SELECT DISTINCT list_id, upper(symbol) AS symbol FROM tracked_symbols)
    JOIN ({INLIER_RETURNS}) USING (symbol) GROUP BY ALL)"""

CORRELATED_PAIRS = f"""
WITH counted AS ({INLIER_RETURNS})
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INTEGER AS shared_days,
       corr(a.change, b.change) AS correlation
FROM counted a JOIN counted b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING shared_days >= 120 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change) AND correlation >= 0.7"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE pairs AS ({CORRELATED_PAIRS}),
linked AS (SELECT symbol_a AS symbol, symbol_b AS other FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM daily_prices
    UNION
    SELECT reached.symbol, linked.other FROM reached JOIN linked ON linked.symbol = reached.other)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.symbol = reached.symbol) AS links
FROM reached GROUP BY symbol"""

EXACT_PEERS = f"""
WITH counted AS ({INLIER_RETURNS}),
scaled AS (
    SELECT symbol, date, change / sqrt(sum(change * change) OVER s) AS share
    FROM counted WINDOW s AS (PARTITION BY symbol) QUALIFY count(*) OVER s >= 60 AND max(abs(change)) OVER s > 0)
SELECT symbol, peer, (row_number() OVER (PARTITION BY symbol ORDER BY similarity DESC, peer))::INTEGER AS position,
       similarity
FROM (SELECT a.symbol, b.symbol AS peer, round(sum(a.share * b.share), 12) AS similarity
      FROM scaled a JOIN scaled b ON a.date = b.date AND a.symbol <> b.symbol GROUP BY 1, 2)
WHERE similarity >= 0.5 QUALIFY position <= 5"""

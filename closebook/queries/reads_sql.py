"""DuckDB SQL equivalents of the queries in `closebook.queries.reads`."""

from closebook.queries.loads_sql import DAILY_LOAD, INGEST_PRICES, PRICE_METRICS
from closebook.queries.setting_sql import BAR_COLUMNS, BY_DATE, TRACKED_SYMBOLS, last
from closebook.schemas import METRIC_VALUES, PRICES

_PUBLIC_BAR = ", ".join(f"{name}::DOUBLE AS {name}" for name in PRICES) + ", volume"
_PUBLIC_METRICS = ", ".join(f"{name}::DOUBLE AS {name}" for name in METRIC_VALUES)

_REQUESTS = """
SELECT DISTINCT request_id, requested_at, endpoint, upper(symbol) AS wanted, start_date, end_date,
       coalesce(page_limit, 100)::BIGINT AS page_limit, coalesce(page_offset, 0)::BIGINT AS page_offset
FROM read_requests"""

_REQUEST_JOIN_CONDITION = "symbol = wanted AND date >= coalesce(start_date, date) AND date <= coalesce(end_date, date)"


def _pages_sql(endpoint: str, table: str, value_columns: str) -> str:
    return f"""
    SELECT request_id, place::INTEGER AS position, symbol, date, {value_columns}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY date DESC) - page_offset AS place
        FROM ({_REQUESTS}) JOIN {table} ON {_REQUEST_JOIN_CONDITION}
        WHERE endpoint = '{endpoint}' AND page_limit BETWEEN 0 AND 500 AND page_offset >= 0)
    WHERE place BETWEEN 1 AND page_limit"""


GET_RAW_PRICES = f"""
SELECT (row_number() OVER (ORDER BY date DESC) - 20)::INTEGER AS position, symbol, date, {_PUBLIC_BAR}
FROM daily_prices WHERE symbol = 'ZQXI' AND date BETWEEN '2023-03-01' AND '2024-10-31'
ORDER BY date DESC LIMIT 100 OFFSET 20"""

GET_METRICS = f"""
SELECT (row_number() OVER (ORDER BY date DESC) - 5)::INTEGER AS position, symbol, date, {_PUBLIC_METRICS}
FROM stored_metrics WHERE symbol = 'ZQXI' AND date >= '2024-01-01'
ORDER BY date DESC LIMIT 500 OFFSET 5"""

LIST_SYMBOLS = "SELECT symbol, row_number() OVER (ORDER BY symbol) AS position FROM daily_prices GROUP BY symbol"

LOAD_THEN_READ = f"""
WITH loaded AS ({INGEST_PRICES})
(SELECT 'symbols' AS endpoint, row_number() OVER (ORDER BY symbol) AS position, symbol FROM loaded GROUP BY symbol)
UNION ALL BY NAME
(SELECT 'raw' AS endpoint, row_number() OVER (ORDER BY date DESC) AS position, symbol, date, {_PUBLIC_BAR}
 FROM loaded WHERE symbol = 'ZQXI' ORDER BY date DESC LIMIT 10)
UNION ALL BY NAME
(SELECT 'metrics' AS endpoint, row_number() OVER (ORDER BY date DESC) AS position, symbol, date, {_PUBLIC_METRICS}
 FROM ({DAILY_LOAD}) WHERE symbol = 'ZQXI' AND date >= '2024-01-01' ORDER BY date DESC LIMIT 100)"""

MISSING_SYMBOLS = """
SELECT symbol, symbol NOT IN (SELECT symbol FROM daily_prices) AS missing_raw,
       symbol NOT IN (SELECT symbol FROM stored_metrics) AS missing_metrics, count(DISTINCT list_id) AS lists
FROM (SELECT list_id, upper(symbol) AS symbol FROM tracked_symbols WHERE symbol IS NOT NULL)
GROUP BY ALL HAVING missing_raw OR missing_metrics"""

COMPACT_WINDOW = f"""
SELECT symbol, date, {BAR_COLUMNS}, (row_number() OVER ({BY_DATE} DESC))::INTEGER AS recency
FROM daily_prices QUALIFY recency <= 100"""

CUSTOM_WINDOW_METRICS = " UNION ALL ".join(
    f"""
    SELECT symbol, date, {size} AS window_bars,
           CASE WHEN count(*) OVER {last(size)} >= {min_bars} THEN avg(close) OVER {last(size)} END AS moving_average,
           CASE WHEN count(change) OVER {last(size)} >= {min_bars}
                THEN stddev_samp(change) OVER {last(size)} * sqrt(252) END AS volatility
    FROM (SELECT *, close::DOUBLE / nullif(lag(close) OVER ({BY_DATE}), 0)::DOUBLE - 1 AS change FROM daily_prices)"""
    for size, min_bars in ((10, 1), (63, 21), (200, 200))
)

RAW_PAGES_BULK = _pages_sql("raw", "daily_prices", _PUBLIC_BAR)

METRIC_PAGES_BULK = _pages_sql("metrics", f"({PRICE_METRICS})", _PUBLIC_METRICS)

READ_REQUEST_OUTCOMES = f"""
WITH layers AS (
    SELECT 'raw' AS layer, symbol, date FROM daily_prices UNION ALL SELECT 'metrics', symbol, date FROM stored_metrics),
sized AS (
    SELECT request_id, endpoint, wanted, page_limit, page_offset, count(date) AS matches
    FROM ({_REQUESTS}) LEFT JOIN layers ON layer = endpoint AND {_REQUEST_JOIN_CONDITION} GROUP BY ALL),
judged AS (
    SELECT *, least(matches - page_offset, page_limit) AS size,
           CASE WHEN endpoint = 'symbols' THEN 200
                WHEN wanted IS NULL OR endpoint NOT IN ('raw', 'metrics') THEN 404
                WHEN page_limit > 500 OR page_offset < 0 THEN 422
                WHEN page_limit < 0 THEN 500
                WHEN size <= 0 THEN 404 ELSE 200 END AS status
    FROM sized)
SELECT request_id, status,
       CASE WHEN endpoint = 'symbols' THEN (SELECT count(DISTINCT symbol) FROM daily_prices)
            WHEN status = 200 THEN size ELSE 0 END AS row_count
FROM judged"""

QUOTE_AS_OF_REQUEST = f"""
SELECT request_id, wanted AS symbol, max(date) AS date, arg_max(close, date) AS close,
       (requested_at::DATE - max(date))::INTEGER AS age_days, count(date) AS visible_bars
FROM ({_REQUESTS}) LEFT JOIN daily_prices ON symbol = wanted AND ingested_at <= requested_at
WHERE wanted IS NOT NULL GROUP BY request_id, wanted, requested_at"""

RAW_RECORDS_EXPORT = f"SELECT symbol, date, {_PUBLIC_BAR} FROM daily_prices"

METRIC_RECORD_MEMBERS = (
    f"SELECT symbol, date, {_PUBLIC_METRICS}, 9 AS member_count FROM stored_metrics"
)

HISTORY_EXPORT = f"""
SELECT symbol, date, {BAR_COLUMNS}, (row_number() OVER ({BY_DATE}))::INTEGER AS position
FROM daily_prices WHERE symbol IN ({TRACKED_SYMBOLS})"""

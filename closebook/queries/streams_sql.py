"""DuckDB SQL that reproduces the final output of the streaming queries in `closebook.queries.streams`."""

from closebook.queries.loads_sql import (
    ACCEPTED_SYMBOL_HISTORIES,
    LANDED_BARS_WITH_METRICS,
)
from closebook.queries.payloads_sql import PAYLOAD_STATUS
from closebook.queries.setting_sql import (
    BAR_COLUMNS,
    BY_DATE,
    is_nan,
    last,
    metrics_sql,
    round_to_decimal,
)

_VALID_LINES = f"""
SELECT * REPLACE (upper(symbol) AS symbol) FROM incoming_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(close) AND NOT {is_nan("close")}"""

_FETCH_ATTEMPTS = f"""
SELECT *, status NOT IN ('ok', 'empty') AS failed
FROM ({PAYLOAD_STATUS}) JOIN (SELECT * EXCLUDE (symbol) FROM price_payloads) USING (payload_id)"""

INCREMENTAL_LOAD_STREAM = metrics_sql(f"({ACCEPTED_SYMBOL_HISTORIES})")

LANDED_LOAD_STREAM = LANDED_BARS_WITH_METRICS

STREAM_FIRST_BARS = f"""
SELECT symbol, date, {BAR_COLUMNS}, batch_id, received_at FROM ({_VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at, batch_id, line_no) = 1"""

STREAM_LATEST_QUOTE = f"""
SELECT symbol, date, close, received_at, lag(close) OVER ({BY_DATE}) AS previous_close,
       avg(close) OVER {last(7)} AS ma_7
FROM (SELECT * FROM ({_VALID_LINES})
      QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1)
QUALIFY date = max(date) OVER (PARTITION BY symbol)"""

STREAM_CORRECTION_ALERTS = f"""
SELECT DISTINCT symbol, date, sent_close, close AS stored_close, sent_close - close AS difference
FROM (SELECT symbol, date, {round_to_decimal("close", 4)} AS sent_close FROM ({_VALID_LINES}))
JOIN daily_prices USING (symbol, date) WHERE sent_close <> close"""

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, status, count(*) AS payloads,
       count(*) FILTER (outputsize = 'full') AS full_requests, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM ({_FETCH_ATTEMPTS}) GROUP BY ALL"""

STREAM_FAILURE_BURSTS = f"""
WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) + INTERVAL 5 MINUTE AS opens
    FROM ({_FETCH_ATTEMPTS}) WHERE failed AND symbol IS NOT NULL)
SELECT symbol, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
       count(*) FILTER (status IN ('rate_limit', 'api_limit')) AS quota_failures, count(*) >= 3 AS exhausted
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY fetched_at) AS burst FROM failures)
GROUP BY symbol, burst"""

STREAM_RETRY_OUTCOMES = f"""
WITH attempts AS ({_FETCH_ATTEMPTS})
SELECT failure.payload_id, failure.symbol, failure.status, mend.payload_id AS mended_by, mend.fetched_at AS mended_at
FROM attempts failure
LEFT JOIN attempts mend ON mend.symbol = failure.symbol AND mend.status = 'ok'
    AND mend.fetched_at > failure.fetched_at AND mend.fetched_at <= failure.fetched_at + INTERVAL 15 MINUTE
WHERE failure.failed AND failure.symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY failure.payload_id ORDER BY mended_at, mended_by) = 1"""

STREAM_READ_DEMAND = """
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, symbol))::INTEGER AS position,
       symbol, requests
FROM (
    SELECT (requested_at::DATE - back::INTEGER)::TIMESTAMP AS window_start, upper(symbol) AS symbol,
           count(DISTINCT request_id) AS requests
    FROM read_requests, range(7) days(back) WHERE symbol IS NOT NULL GROUP BY 1, 2)
QUALIFY position <= 10"""

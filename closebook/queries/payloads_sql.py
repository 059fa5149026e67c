"""DuckDB SQL equivalents of the queries in `closebook.queries.payloads`."""

from closebook.operators.payloads import BAR_MEMBERS
from closebook.queries.setting_sql import BAR_COLUMNS
from closebook.schemas import PRICES

_CLASSIFIED_PAYLOADS = """
SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN json_exists(document, '/Error Message') THEN 'error'
               WHEN json_exists(document, '/Note') THEN 'rate_limit'
               WHEN json_exists(document, '/Information') THEN 'api_limit'
               WHEN NOT json_exists(document, '/Time Series (Daily)') THEN 'empty'
               WHEN json_type(document, '/Time Series (Daily)') <> 'OBJECT' THEN 'malformed'
               WHEN len(json_keys(document, '/Time Series (Daily)')) = 0 THEN 'empty'
               ELSE 'ok' END AS status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM price_payloads)"""

_ENTRIES = f"""
SELECT payload_id, day, {", ".join(f"entry ->> '/{json_key}' AS {name}_text" for name, json_key in BAR_MEMBERS.items())}
FROM (
    SELECT payload_id, unnest(json_keys(series)) AS day, unnest(json_extract(series, '$.*')) AS entry,
           generate_subscripts(json_keys(series), 1) AS place
    FROM (SELECT payload_id, json_extract(document, '/Time Series (Daily)') AS series
          FROM ({_CLASSIFIED_PAYLOADS}) WHERE status = 'ok'))
QUALIFY row_number() OVER (PARTITION BY payload_id, day ORDER BY place DESC) = 1"""

_TYPED_PRICES = ", ".join(
    f"CASE WHEN NOT contains({name}_text, '_') THEN TRY_CAST({name}_text AS DECIMAL(12,4)) END AS {name}"
    for name in PRICES
)

_VALIDATED_ENTRIES = rf"""
SELECT *, CASE WHEN date IS NULL THEN 1
               WHEN open_text || high_text || low_text || close_text || volume_text IS NULL THEN 2
               WHEN open + high + low + close IS NULL THEN 3
               WHEN volume IS NULL THEN 4 END AS fault
FROM (
    SELECT *, CASE WHEN regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS date,
           {_TYPED_PRICES},
           CASE WHEN regexp_full_match(volume_text, '[+-]?\d+') THEN TRY_CAST(volume_text AS BIGINT) END AS volume
    FROM ({_ENTRIES}))"""

PAYLOAD_FILE_SCAN = """
SELECT payload_id, symbol, strlen(body) AS body_bytes, len(string_split(body, chr(10))) - 1 AS line_feeds,
       sha256(body) AS body_sha256
FROM price_payloads WHERE symbol <> '' AND body <> ''"""

PAYLOAD_STATUS = f"""
SELECT payload_id, upper(symbol) AS symbol, status,
       CASE WHEN json_type(document, member) = 'VARCHAR' THEN document ->> member END AS message
FROM (
    SELECT *, CASE status WHEN 'error' THEN '/Error Message' WHEN 'rate_limit' THEN '/Note'
                          WHEN 'api_limit' THEN '/Information' END AS member
    FROM ({_CLASSIFIED_PAYLOADS}))"""

PAYLOAD_QUARANTINE = f"""
SELECT payload_id, symbol, fetched_at,
       coalesce(refusal, ['bad_date', 'missing_field', 'bad_price', 'bad_volume'][first_fault]) AS reason,
       CASE WHEN refusal IS NULL THEN faults END::INTEGER AS bad_bars
FROM (
    SELECT *, CASE WHEN status NOT IN ('ok', 'empty') THEN status
                   WHEN symbol IS NULL OR length(upper(symbol)) > 10 THEN 'bad_symbol' END AS refusal
    FROM ({_CLASSIFIED_PAYLOADS}))
LEFT JOIN (SELECT payload_id, min(fault) AS first_fault, count(fault) AS faults FROM ({_VALIDATED_ENTRIES}) GROUP BY 1)
    USING (payload_id)
WHERE refusal IS NOT NULL OR faults > 0"""

PAYLOAD_BARS = f"""
SELECT payload_id, upper(symbol) AS symbol, date, {BAR_COLUMNS}
FROM ({_VALIDATED_ENTRIES}) JOIN price_payloads USING (payload_id)
WHERE payload_id NOT IN (SELECT payload_id FROM ({PAYLOAD_QUARANTINE}))"""

_CALL_COUNTS = """
SELECT payload_id, fetched_at,
       (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (ORDER BY fetched_at, payload_id))) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM price_payloads earlier
        WHERE earlier.fetched_at > calls.fetched_at - INTERVAL 60 SECONDS
          AND (earlier.fetched_at, earlier.payload_id) <= (calls.fetched_at, calls.payload_id)) AS minute_calls,
       row_number() OVER (PARTITION BY fetched_at::DATE ORDER BY fetched_at, payload_id) AS day_calls
FROM price_payloads calls"""

FETCH_QUOTA_AUDIT = f"""
SELECT counted.*, coalesce(gap_seconds, 12) >= 12 AND minute_calls <= 5 AND day_calls <= 25 AS within_limits,
       status IN ('rate_limit', 'api_limit') AS quota_refusal
FROM ({_CALL_COUNTS}) counted JOIN ({PAYLOAD_STATUS}) USING (payload_id)"""

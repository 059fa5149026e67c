"""DuckDB reference SQL for `closebook.queries.loads`."""

from closebook.queries.payloads_sql import PAYLOAD_BARS, PAYLOAD_QUARANTINE
from closebook.queries.setting_sql import (
    ACCEPTED_LINES,
    BAR_COLUMNS,
    VALIDATED_LINES,
    RUN_AT,
    METRIC_COLUMNS,
    TRACKED_SYMBOLS,
    inserted,
    is_nan,
    metrics_sql,
    round_to_decimal,
    upserted,
)
from closebook.schemas import ANALYTICS, METRIC_VALUES, RAW


def _fetched_bars_sql(timestamp_expr: str, payload_filter: str = "true") -> str:
    return f"""
    SELECT bars.symbol, date, {BAR_COLUMNS}, {timestamp_expr} AS ingested_at
    FROM ({PAYLOAD_BARS}) bars JOIN (FROM price_payloads WHERE {payload_filter}) USING (payload_id)
    WHERE bars.symbol IN ({TRACKED_SYMBOLS})
    QUALIFY row_number() OVER (PARTITION BY bars.symbol, date ORDER BY fetched_at, payload_id) = 1"""


_FETCHED_BARS = _fetched_bars_sql(RUN_AT)

_ACCEPTED_SYMBOLS = f"SELECT upper(symbol) FROM price_payloads ANTI JOIN ({PAYLOAD_QUARANTINE}) USING (payload_id)"

LANDED_BARS_WITH_METRICS = f"""
WITH stored AS ({inserted(_fetched_bars_sql("fetched_at", "symbol <> ''"))}),
     answered AS (FROM stored WHERE symbol <> '' AND symbol IN ({_ACCEPTED_SYMBOLS}) AND symbol IN ({TRACKED_SYMBOLS}))
SELECT symbol, date, {BAR_COLUMNS}, ingested_at, {METRIC_COLUMNS}
FROM stored LEFT JOIN (SELECT * EXCLUDE (close) FROM ({metrics_sql("answered")})) USING (symbol, date)"""


def _refresh_metrics_sql(bars_sql: str) -> str:
    return upserted(
        f"SELECT *, {RUN_AT} AS calculated_at FROM ({metrics_sql(f'({bars_sql})')})"
    )


PRICE_METRICS = metrics_sql("daily_prices")

INGEST_PRICES = inserted(_FETCHED_BARS)

ACCEPTED_SYMBOL_HISTORIES = f"SELECT * FROM ({INGEST_PRICES}) WHERE symbol IN ({_ACCEPTED_SYMBOLS}) AND symbol IN ({TRACKED_SYMBOLS})"

DAILY_LOAD = _refresh_metrics_sql(ACCEPTED_SYMBOL_HISTORIES)

REFRESH_METRICS = _refresh_metrics_sql(
    f"SELECT * FROM daily_prices WHERE symbol IN ({TRACKED_SYMBOLS})"
)

DATABASE_REFRESH = REFRESH_METRICS

SEED_LOAD = _refresh_metrics_sql(_FETCHED_BARS)

BOOTSTRAP_LOAD = f"""
WITH fetched AS ({_FETCHED_BARS})
SELECT symbol, date, {BAR_COLUMNS}, {METRIC_COLUMNS}
FROM fetched LEFT JOIN (SELECT * EXCLUDE (close) FROM ({metrics_sql("fetched")})) USING (symbol, date)"""

DAILY_LOAD_RECOVERY = f"""
SELECT symbol, coalesce(raw_rows, 0) AS raw_rows, coalesce(added, 0) AS inserted_first, 0::BIGINT AS inserted_again,
       coalesce(metric_rows, 0) AS metric_rows, coalesce(refreshed, 0) AS refreshed_rows, ma_50_sum
FROM (SELECT symbol, count(*) AS raw_rows, count(*) FILTER (ingested_at = {RUN_AT}) AS added
      FROM ({INGEST_PRICES}) GROUP BY symbol)
FULL JOIN (SELECT symbol, count(*) AS metric_rows, count(*) FILTER (calculated_at = {RUN_AT}) AS refreshed,
                  sum(ma_50)::DECIMAL(22,4) AS ma_50_sum
           FROM ({DAILY_LOAD}) GROUP BY symbol) USING (symbol)"""

LOAD_COUNTS = f"""
WITH afterwards AS ({INGEST_PRICES}), computed AS ({metrics_sql("afterwards")}),
     bars AS ({PAYLOAD_BARS}), refused AS ({PAYLOAD_QUARANTINE}),
counted AS (
    SELECT symbol,
           (SELECT count(*) FROM price_payloads WHERE upper(symbol) = t.symbol) AS payloads,
           (SELECT count(*) FROM refused WHERE upper(symbol) = t.symbol) AS rejected,
           (SELECT count(*) FROM bars WHERE symbol = t.symbol) AS fetched_bars,
           (SELECT count(*) FROM daily_prices WHERE symbol = t.symbol) AS bars_before,
           (SELECT count(*) FROM afterwards WHERE symbol = t.symbol) AS bars_after
    FROM ({TRACKED_SYMBOLS}) t),
judged AS (
    SELECT *, CASE WHEN payloads = 0 THEN 'not_fetched' WHEN rejected = payloads THEN 'failed'
                   WHEN bars_after = 0 THEN 'no_history'
                   WHEN symbol NOT IN (SELECT symbol FROM computed) THEN 'overflow' ELSE 'loaded' END AS outcome
    FROM counted)
SELECT symbol, payloads, rejected, fetched_bars, bars_after - bars_before AS inserted_bars,
       CASE WHEN outcome = 'loaded' THEN bars_after ELSE 0 END AS metric_rows, outcome
FROM judged"""

BAR_BATCH_VALIDATION = f"""
SELECT batch_id, count(*) AS line_count, count(fault) AS bad_lines, count(fault) = 0 AS accepted,
       min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
       first(fault ORDER BY line_no) FILTER (fault IS NOT NULL) AS reason
FROM ({VALIDATED_LINES}) GROUP BY batch_id"""

RAW_INSERT_IF_ABSENT = inserted(
    f"""
SELECT *, received_at AS ingested_at FROM ({ACCEPTED_LINES})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at, batch_id, line_no) = 1"""
)

_METRIC_CASTS = {
    name: round_to_decimal(f"sent.{name}", ANALYTICS[name].dataType.scale)
    for name in METRIC_VALUES
}
_OVERFLOW_CONDITION = " OR ".join(
    f"(NOT {is_nan('sent.' + name)} AND {cast_expr} IS NULL)"
    for name, cast_expr in _METRIC_CASTS.items()
)

_VALIDATED_METRIC_LINES = f"""
SELECT *, CASE WHEN symbol IS NULL OR date IS NULL OR no_close THEN 'missing_field'
               WHEN length(symbol) > 10 THEN 'bad_symbol'
               WHEN oversized THEN 'bad_number' END AS fault,
       count(*) OVER (PARTITION BY batch_id, symbol, date) > 1 AS repeated
FROM (
    SELECT batch_id, line_no, received_at AS calculated_at, upper(symbol) AS symbol, date,
           {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _METRIC_CASTS.items())},
           sent.close IS NULL OR {is_nan("sent.close")} AS no_close, {_OVERFLOW_CONDITION} AS oversized
    FROM (SELECT DISTINCT * FROM incoming_metrics) sent)"""

REFUSED_METRIC_BATCHES = f"""
SELECT batch_id, coalesce(first(fault ORDER BY line_no) FILTER (fault IS NOT NULL), 'repeated_key') AS reason
FROM ({_VALIDATED_METRIC_LINES}) WHERE fault IS NOT NULL OR repeated GROUP BY batch_id"""

METRICS_UPSERT = upserted(
    f"""
SELECT * FROM ({_VALIDATED_METRIC_LINES}) ANTI JOIN ({REFUSED_METRIC_BATCHES}) USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY calculated_at DESC, batch_id DESC) = 1"""
)

ENSURE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS column_name,
           replace(lower(typeof(min({name}))), 'timestamp', 'timestamp_ntz').replace('varchar', 'string') AS data_type,
           count(*) AS table_rows, count({name}) AS filled_rows
    FROM {table}"""
    for layer, table, schema in (
        ("raw", "daily_prices", RAW),
        ("analytics", "stored_metrics", ANALYTICS),
    )
    for name in schema.names
)

RAW_TABLE_COMPACTION = """
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       sum(close)::DECIMAL(22,4) AS close_sum, sum(volume)::DECIMAL(38,0) AS volume_sum,
       max(ingested_at) AS last_ingested_at
FROM daily_prices GROUP BY symbol"""

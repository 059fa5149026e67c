"""DuckDB reference SQL for `closebook.queries.audits`."""

from closebook.queries.loads_sql import PRICE_METRICS, RAW_INSERT_IF_ABSENT
from closebook.queries.reads_sql import COMPACT_WINDOW
from closebook.queries.setting_sql import (
    ACCEPTED_LINES,
    BAR_COLUMNS,
    BY_DATE,
    TRADING_SESSIONS,
    TRACKED_SYMBOLS,
    exact_mean,
    metrics_sql,
    round_to_decimal,
)
from closebook.schemas import BAR_VALUES, METRICS

IGNORED_CORRECTIONS = f"""
SELECT symbol, date, count(*) OVER bar AS deliveries, count(*) FILTER (differs) OVER bar AS contradictions,
       stored_close, stored_volume, close AS latest_close, volume AS latest_volume,
       received_at AS latest_received_at, differs AS still_differs
FROM (
    SELECT line.*, kept.close AS stored_close, kept.volume AS stored_volume,
           {" OR ".join(f"line.{name} <> kept.{name}" for name in BAR_VALUES)} AS differs
    FROM ({ACCEPTED_LINES}) line JOIN daily_prices kept USING (symbol, date))
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY contradictions > 0
    AND row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1"""

BAR_VERSION_HISTORY = f"""
WITH changes AS (
    SELECT *, row_number() OVER arrival AS place, ({BAR_COLUMNS}) IS DISTINCT FROM lag(({BAR_COLUMNS})) OVER arrival AS changed
    FROM ({ACCEPTED_LINES}) WINDOW arrival AS (PARTITION BY symbol, date ORDER BY received_at, batch_id, line_no)),
versions AS (
    SELECT symbol, date, version, {BAR_COLUMNS}, count(*) AS deliveries, min(received_at) AS valid_from
    FROM (SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY symbol, date ORDER BY place))::INTEGER AS version
          FROM changes)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY version) AS valid_to FROM versions"""

LATE_BAR_IMPACT = f"""
WITH merged AS ({RAW_INSERT_IF_ABSENT}),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_prices GROUP BY symbol),
late AS (
    SELECT symbol, count(*) AS late_bars, min(date) AS first_late_date, min(date) < min(first_date) AS rebased
    FROM merged ANTI JOIN daily_prices USING (symbol, date) JOIN spans USING (symbol)
    WHERE date < last_date GROUP BY symbol),
compared AS (
    SELECT symbol, date, {" OR ".join(f"was.{name} IS DISTINCT FROM now.{name}" for name in METRICS)} AS changed
    FROM ({PRICE_METRICS}) was JOIN ({metrics_sql("merged")}) now USING (symbol, date))
SELECT symbol, late_bars, first_late_date, count(*) FILTER (changed) AS changed_rows,
       max(date) FILTER (changed) AS last_changed_date, rebased
FROM late JOIN compared USING (symbol) GROUP BY ALL"""

ANALYTICS_STALENESS = """
SELECT symbol, date,
       CASE WHEN metric.id IS NULL THEN 'missing' WHEN bar.id IS NULL THEN 'orphan'
            WHEN bar.close <> metric.close THEN 'close_differs'
            WHEN EXISTS (SELECT 1 FROM daily_prices other WHERE other.symbol = metric.symbol
                         AND other.date <= metric.date AND other.ingested_at > metric.calculated_at)
                THEN 'outdated' END AS finding,
       bar.close AS raw_close, metric.close AS stored_close
FROM daily_prices bar FULL JOIN stored_metrics metric USING (symbol, date)
WHERE finding IS NOT NULL"""

SEED_DRIFT = (
    f"WITH whole AS ({PRICE_METRICS}), seeded AS ({metrics_sql(f'({COMPACT_WINDOW})')})"
    + " UNION ALL ".join(
        f"""
    SELECT symbol, '{name}' AS metric,
           (count(*) FILTER (whole.{name} IS DISTINCT FROM seeded.{name}))::INTEGER AS differing_rows,
           (count(whole.{name}) FILTER (seeded.{name} IS NULL))::INTEGER AS lost_rows,
           max(abs(whole.{name} - seeded.{name}))::DECIMAL(16,6) AS max_gap
    FROM whole JOIN seeded USING (symbol, date)
    WHERE symbol IN (SELECT symbol FROM daily_prices GROUP BY symbol HAVING count(*) > 100) GROUP BY symbol"""
        for name in METRICS
    )
)

_AS_OF_MOVING_AVERAGES = ", ".join(
    exact_mean(f"list_sum(closes[1:{n}])", f"len(closes[1:{n}])") + f" AS ma_{n}"
    for n in (7, 21, 50)
)

METRICS_AS_KNOWN = f"""
WITH known AS (
    SELECT bar.symbol, bar.date, bar.close, list(seen.close ORDER BY seen.date DESC) AS closes
    FROM daily_prices bar JOIN daily_prices seen
        ON seen.symbol = bar.symbol AND seen.date <= bar.date AND seen.ingested_at <= bar.ingested_at
    GROUP BY ALL),
changes AS (
    SELECT *, [closes[i]::DOUBLE / nullif(closes[i + 1], 0)::DOUBLE - 1 FOR i IN range(1, 22)] AS changes,
           CASE WHEN len(closes) > 1 THEN close::DOUBLE / nullif(closes[-1], 0)::DOUBLE - 1 END AS growth
    FROM known)
SELECT symbol, date, close, {_AS_OF_MOVING_AVERAGES}, {round_to_decimal("list_stddev_samp(changes) * sqrt(252)", 6)} AS volatility_21,
       {round_to_decimal("changes[1]", 6)} AS daily_return, {round_to_decimal("growth", 6)} AS cumulative_return,
       len(closes)::INTEGER AS known_bars
FROM changes"""

TRADING_GAPS = f"""
WITH sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM ({TRADING_SESSIONS})),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_prices GROUP BY symbol),
missing AS (
    SELECT symbol, date, number - row_number() OVER ({BY_DATE}) AS run
    FROM (SELECT * FROM spans JOIN sessions ON date BETWEEN first_date AND last_date)
    ANTI JOIN daily_prices USING (symbol, date)),
gaps AS (
    SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS sessions
    FROM missing GROUP BY symbol, run)
SELECT *, CASE WHEN (SELECT count(*) FROM sessions
                     WHERE date BETWEEN gap_start AND (SELECT max(last_date) FROM spans)) <= 100
               THEN 'compact' ELSE 'full' END AS outputsize
FROM gaps"""

_SANITY_RULES = {
    "non_positive_price": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "negative_volume": "volume < 0",
    "low_above_high": "low > high",
    "outside_range": "low <= high AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)",
    "closed_day": f"date NOT IN ({TRADING_SESSIONS})",
    "repeats_previous": "repeats",
}

BAR_SANITY_FLAGS = f"""
WITH bars AS (SELECT *, ({BAR_COLUMNS}) = lag(({BAR_COLUMNS})) OVER ({BY_DATE}) AS repeats FROM daily_prices)
""" + " UNION ALL ".join(
    f"SELECT symbol, date, '{rule}' AS rule, id FROM bars WHERE {_SANITY_RULES[rule]}"
    for rule in _SANITY_RULES
)

SYMBOL_FRESHNESS = f"""
WITH spans AS (
    SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
           max(ingested_at) AS last_ingested_at, count(*) FILTER (date IN ({TRADING_SESSIONS})) AS on_sessions,
           count(*) FILTER (next_ingested_at < ingested_at) AS late_bars
    FROM (SELECT *, min(ingested_at) OVER ({BY_DATE} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                    AS next_ingested_at
          FROM daily_prices)
    GROUP BY symbol)
SELECT symbol, bars, first_date, last_date, last_ingested_at,
       on_sessions / nullif((SELECT count(*) FROM ({TRADING_SESSIONS}) WHERE date BETWEEN first_date AND last_date), 0)
           AS coverage,
       (SELECT count(*) FROM ({TRADING_SESSIONS}) WHERE date > last_date AND date <= (SELECT max(date) FROM daily_prices))
           ::INTEGER AS sessions_behind,
       late_bars
FROM spans"""

REFETCH_PLAN = f"""
WITH gaps AS ({TRADING_GAPS}), needs AS (
    SELECT symbol, sessions_behind,
           (SELECT coalesce(sum(sessions), 0) FROM gaps WHERE gaps.symbol = t.symbol)::BIGINT AS gap_sessions,
           (SELECT count(DISTINCT request_id) FROM read_requests r WHERE upper(r.symbol) = t.symbol) AS requests
    FROM ({TRACKED_SYMBOLS}) t LEFT JOIN ({SYMBOL_FRESHNESS}) USING (symbol)), reasoned AS (
    SELECT *, CASE WHEN sessions_behind > 0 THEN 'behind'
                   WHEN gap_sessions > 0 THEN 'gaps'
                   WHEN length(symbol) BETWEEN 1 AND 10 AND symbol = trim(symbol, E' \\t\\r\\n') THEN 'never_stored'
                   ELSE 'list_error' END AS reason
    FROM needs WHERE sessions_behind IS DISTINCT FROM 0 OR gap_sessions > 0)
SELECT symbol, reason,
       CASE WHEN reason <> 'list_error'
            THEN row_number() OVER (ORDER BY reason = 'list_error', requests DESC, symbol) END AS priority,
       CASE WHEN sessions_behind <= 100 AND symbol NOT IN (SELECT symbol FROM gaps WHERE outputsize = 'full')
            THEN 'compact' WHEN reason <> 'list_error' THEN 'full' END AS outputsize,
       sessions_behind, gap_sessions, requests
FROM reasoned"""


def _ratios_within_tolerance(larger: tuple[str, str], smaller: tuple[str, str]) -> str:
    return " AND ".join(
        f"{a} BETWEEN 0.9 * factor * {b} AND 1.1 * factor * {b}"
        for a in larger
        for b in smaller
    )


SUSPECTED_SPLITS = f"""
SELECT symbol, date,
       CASE WHEN {_ratios_within_tolerance(("older", "previous_close"), ("close", "newer"))} THEN 'forward'
            WHEN {_ratios_within_tolerance(("close", "newer"), ("older", "previous_close"))} THEN 'reverse' END AS direction,
       factor, previous_close, close
FROM (SELECT *, lag(close, 2) OVER w AS older, lag(close) OVER w AS previous_close, lead(close) OVER w AS newer
      FROM daily_prices WINDOW w AS ({BY_DATE})),
     unnest([2, 3, 4, 5, 10]) factors(factor)
WHERE older > 0 AND previous_close > 0 AND close > 0 AND newer > 0 AND direction IS NOT NULL"""

SPLIT_ADJUSTED_BARS = f"""
WITH splits AS ({SUSPECTED_SPLITS})
SELECT symbol, date, open / shares_now AS open, high / shares_now AS high, low / shares_now AS low,
       close / shares_now AS close,
       if(shares_now = 1, volume, TRY_CAST(round(volume * shares_now) AS BIGINT)) AS volume, shares_now
FROM (SELECT *, (SELECT coalesce(product(CASE direction WHEN 'forward' THEN factor ELSE 1 / factor END), 1)
                 FROM splits WHERE splits.symbol = bar.symbol AND splits.date > bar.date) AS shares_now
      FROM daily_prices bar)"""

EXACT_DISTINCT_BARS = """
WITH keyed AS (
    SELECT received_at::DATE AS received_on, (upper(symbol), date) AS bar
    FROM incoming_bars WHERE symbol IS NOT NULL AND date IS NOT NULL)
SELECT received_on, count(*) AS delivered_rows, count(DISTINCT bar) AS distinct_bars,
       (SELECT count(DISTINCT bar) FROM keyed WHERE received_on <= today.received_on) AS distinct_bars_to_date
FROM keyed today GROUP BY received_on"""

HEAVY_SYMBOLS = """
SELECT upper(symbol) AS symbol, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM incoming_bars WHERE symbol IS NOT NULL GROUP BY 1 QUALIFY 100 * estimated_rows > total_rows"""

"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from closebook.queries.setting import RUN_TIME
from closebook.schemas import BAR_VALUES, METRIC_VALUES, METRICS, PRICES

RUN_AT = f"TIMESTAMP '{RUN_TIME}'"
BAR_COLUMNS = ", ".join(BAR_VALUES)
METRIC_COLUMNS = ", ".join(METRICS)
METRIC_ROW_COLUMNS = "symbol, date, " + ", ".join(METRIC_VALUES)
BY_DATE = "PARTITION BY symbol ORDER BY date"
TRACKED_SYMBOLS = "SELECT DISTINCT upper(symbol) AS symbol FROM tracked_symbols WHERE symbol IS NOT NULL"
TRADING_SESSIONS = "SELECT date FROM market_days WHERE is_open"


def round_to_decimal(value: str, scale: int, precision: int = 12) -> str:
    """Build SQL that rounds a double from its shortest decimal representation, returning null on overflow."""
    cast_expr = f"TRY_CAST(({value})::VARCHAR AS DECIMAL({precision},{scale}))"
    return f"CASE WHEN abs({value}) < 1e-{scale + 1} THEN 0 ELSE {cast_expr} END::DECIMAL({precision},{scale})"


def is_nan(value: str) -> str:
    """Build a NaN predicate without `isnan`, which DuckDB may evaluate from Parquet statistics that exclude NaN."""
    return f"({value}::VARCHAR LIKE '%nan')"


def last(size: int) -> str:
    """Build a per-symbol window spec over the trailing `size` rows, including the current row."""
    return f"({BY_DATE} ROWS {size - 1} PRECEDING)"


def preceding_window(size: int) -> str:
    """Build a per-symbol window spec over the preceding `size` rows, excluding the current row."""
    return f"({BY_DATE} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"


def exact_mean(total: str, count: str) -> str:
    """Build SQL for the mean price `total / count`, rounded to four decimals with ties away from zero."""
    ticks = f"(2 * (abs({total}) * 10000)::HUGEINT + {count}) // (2 * {count})"
    return f"((sign({total}) * ({ticks}))::BIGINT * 0.0001)::DECIMAL(12,4)"


def metrics_sql(bars_table: str) -> str:
    """Build a query that computes rounded metrics from `bars_table`, excluding symbols whose metrics overflow."""
    means = (
        exact_mean(f"sum(close) OVER {last(n)}", f"count(*) OVER {last(n)}")
        + f" AS ma_{n}"
        for n in (7, 21, 50)
    )
    return f"""
    WITH changes AS (
        SELECT symbol, date, close, close::DOUBLE / nullif(lag(close) OVER w, 0)::DOUBLE - 1 AS change,
               CASE WHEN row_number() OVER w > 1
                    THEN close::DOUBLE / nullif(first_value(close) OVER w, 0)::DOUBLE - 1 END AS growth
        FROM {bars_table} WINDOW w AS ({BY_DATE})),
    measured AS MATERIALIZED (
        SELECT *, {round_to_decimal("spread", 6)} AS volatility_21, {round_to_decimal("change", 6)} AS daily_return,
               {round_to_decimal("growth", 6)} AS cumulative_return
        FROM (SELECT *, {", ".join(means)}, stddev_samp(change) OVER {last(21)} * sqrt(252) AS spread FROM changes))
    SELECT {METRIC_ROW_COLUMNS} FROM measured
    WHERE symbol IN (
        SELECT symbol FROM measured GROUP BY symbol
        HAVING count(spread) = count(volatility_21) AND count(change) = count(daily_return)
           AND count(growth) = count(cumulative_return))"""


def upserted(source_sql: str) -> str:
    """Build a query that returns the stored metrics after upserting the rows from `source_sql`."""
    return f"""
    WITH fresh AS ({source_sql})
    SELECT {METRIC_ROW_COLUMNS}, calculated_at FROM fresh
    UNION ALL
    SELECT {METRIC_ROW_COLUMNS}, calculated_at FROM stored_metrics ANTI JOIN fresh USING (symbol, date)"""


def inserted(source_sql: str) -> str:
    """Build a query that returns the stored bars after inserting the rows from `source_sql` that have new keys."""
    return f"""
    SELECT symbol, date, {BAR_COLUMNS}, ingested_at FROM daily_prices
    UNION ALL
    SELECT symbol, date, {BAR_COLUMNS}, ingested_at FROM ({source_sql}) ANTI JOIN daily_prices USING (symbol, date)"""


BARS_WITH_RETURN = f"""
SELECT *, CASE WHEN previous > 0 THEN close::DOUBLE / previous::DOUBLE - 1 END AS change
FROM (SELECT *, lag(close) OVER ({BY_DATE}) AS previous FROM daily_prices)"""

ALL_RETURNS = f"SELECT * FROM ({BARS_WITH_RETURN}) WHERE change IS NOT NULL"

INLIER_RETURNS = f"{ALL_RETURNS} AND abs(close - previous) < 0.4 * previous"

VALIDATED_LINES = f"""
SELECT batch_id, line_no, received_at, upper(symbol) AS symbol, date,
       {", ".join(f"{round_to_decimal('sent.' + name, 4)} AS {name}" for name in PRICES)}, volume,
       CASE WHEN {" OR ".join(f"sent.{name} IS NULL" for name in ("symbol", "date", *BAR_VALUES))} THEN 'missing_field'
            WHEN length(upper(symbol)) > 10 THEN 'bad_symbol'
            WHEN {" OR ".join(f"{round_to_decimal('sent.' + name, 4)} IS NULL" for name in PRICES)} THEN 'bad_price' END AS fault
FROM (SELECT DISTINCT * FROM incoming_bars) sent"""

ACCEPTED_LINES = f"SELECT * FROM ({VALIDATED_LINES}) QUALIFY count(fault) OVER (PARTITION BY batch_id) = 0"

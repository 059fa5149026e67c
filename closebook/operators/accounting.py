"""Per-symbol row counts and outcomes for a load, derived from the rows that its steps read and wrote."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from closebook.functions.symbols import canonical_symbol

COUNT_COLUMNS = ("payloads", "rejected", "fetched_bars", "inserted_bars", "metric_rows")
OUTCOMES = ("not_fetched", "failed", "no_history", "overflow", "loaded")
_ALL_COUNT_COLUMNS = (*COUNT_COLUMNS, "history_bars")


class IngestResult(NamedTuple):
    """The parsed payloads and newly inserted bars of an ingest step."""

    parsed: DataFrame
    inserted: DataFrame


class RefreshResult(NamedTuple):
    """The bars read by a metrics step and the metric rows computed from them."""

    history: DataFrame
    metrics: DataFrame


def summarise_outcomes(
    tracked: DataFrame | None = None,
    ingested: IngestResult | None = None,
    refreshed: RefreshResult | None = None,
) -> DataFrame:
    """Return `COUNT_COLUMNS` and the first matching entry of `OUTCOMES` for each tracked or processed symbol.

    A symbol is `not_fetched` if it has no payloads, `failed` if all were rejected, `no_history` if it has no bars to
    compute metrics from, `overflow` if its metrics do not fit their columns, and otherwise `loaded`.
    """
    one, zero = lit(1), lit(0)
    count_dfs = [] if tracked is None else [_select_counts(tracked)]
    failure_conditions: dict[str, Column] = {}
    if ingested is not None:
        is_rejected = col("reason").isNotNull()
        fetched_count = when(~is_rejected, array_size("bars"))
        payloads = ingested.parsed.withColumn("symbol", canonical_symbol())
        count_dfs += [
            _select_counts(
                payloads,
                payloads=one,
                rejected=is_rejected.cast("int"),
                fetched_bars=fetched_count,
            ),
            _select_counts(ingested.inserted, inserted_bars=one),
        ]
        failure_conditions |= {
            "not_fetched": col("payloads") == 0,
            "failed": col("rejected") == col("payloads"),
        }
    if refreshed is not None:
        count_dfs += [
            _select_counts(refreshed.history, history_bars=one),
            _select_counts(refreshed.metrics, metric_rows=one),
        ]
        failure_conditions |= {
            "no_history": col("history_bars") == 0,
            "overflow": col("metric_rows") == 0,
        }

    outcome = coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items()),
        lit("loaded")
    )
    counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = [
        (coalesce(F.sum(name), zero) if name in counts.columns else zero).alias(name)
        for name in _ALL_COUNT_COLUMNS
    ]
    return (
        counts.groupBy("symbol")
        .agg(*totals)
        .select("symbol", *COUNT_COLUMNS, outcome.alias("outcome"))
    )


def _select_counts(df: DataFrame, **counts: Column) -> DataFrame:
    return df.select("symbol", *(count.alias(name) for name, count in counts.items()))

"""Find pairs and groups of symbols with strongly correlated returns.

Each pair is evaluated on exactly its shared dates and no pair may be missed, which rules out hashing or sampling.
The computation is therefore quadratic in the number of symbols, but it is distributed evenly across tiles and only
qualifying pairs are materialized as rows. Symbols are assigned to blocks by date range, and block pairs with too
little overlap are pruned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, lit, size

from closebook.operators.components import (
    find_component_roots,
    merge_components_locally,
)
from closebook.operators.correlation import find_correlated_pairs_in_tile
from closebook.operators.matrices import collect_distinct_days
from closebook.operators.returns import (
    get_inlier_returns,
    has_nonzero_return,
    collect_return_series,
)
from closebook.operators.skew import salted_join
from closebook.operators.tiles import Tile, block_size, compare_in_tiles, assign_blocks
from closebook.sources.scratch import checkpoint_dataframe

MIN_CORRELATION = 0.7
MIN_SHARED_DAYS = 120


def find_correlated_pairs(
    raw: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_symbols: int | None = None,
) -> DataFrame:
    """Return all symbol pairs whose inlier returns reach `min_correlation` over at least `min_shared_days` dates."""

    def emit_pairs(tile: Tile) -> Iterator[pa.Table]:
        for src, dst, shared_days, correlation in find_correlated_pairs_in_tile(
            tile, min_correlation, min_shared_days
        ):
            yield pa.table(
                {
                    "symbol_a": tile.symbols.take(np.minimum(src, dst)),
                    "symbol_b": tile.symbols.take(np.maximum(src, dst)),
                    "shared_days": shared_days,
                    "correlation": correlation,
                }
            )

    schema = "symbol_a string, symbol_b string, shared_days int, correlation double"
    return _compare_all(raw, min_shared_days, block_symbols, emit_pairs, schema)


def find_comovement_groups(
    raw: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_symbols: int | None = None,
) -> DataFrame:
    """Return each symbol's connected component and degree (`links`) in the graph of correlated pairs.

    Each tile emits at most one row per symbol, holding its tile-local component root, so even a large, fully
    connected group is never expanded into one row per pair.
    """

    def emit_local_components(tile: Tile) -> Iterator[pa.Table]:
        num_symbols = len(tile.symbols)
        roots = np.arange(num_symbols)
        degrees = np.zeros(num_symbols, dtype=np.int64)
        for src, dst, _, _ in find_correlated_pairs_in_tile(
            tile, min_correlation, min_shared_days
        ):
            degrees += np.bincount(src, minlength=num_symbols) + np.bincount(
                dst, minlength=num_symbols
            )
            merge_components_locally(roots, src, dst)
        yield pa.table(
            {"symbol": tile.symbols, "root": tile.symbols.take(roots), "links": degrees}
        ).filter(degrees > 0)

    schema = "symbol string, root string, links bigint"
    local_roots = checkpoint_dataframe(
        _compare_all(raw, min_shared_days, block_symbols, emit_local_components, schema)
    )
    global_roots = find_component_roots(local_roots.select("symbol", "root")).toDF(
        "symbol", "root"
    )
    singletons = raw.select("symbol").distinct().withColumn("root", col("symbol"))
    members = checkpoint_dataframe(
        local_roots.unionByName(
            global_roots.unionByName(singletons).withColumn("links", lit(0))
        )
        .groupBy("symbol")
        .agg(F.min("root").alias("group_symbol"), F.sum("links").alias("links"))
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    members_with_size = salted_join(
        members, group_sizes, ["group_symbol"], "inner", spread_by=["symbol"]
    )
    return members_with_size.select("symbol", "group_symbol", "group_size", "links")


def find_overlapping_spans(
    first_days: np.ndarray, last_days: np.ndarray, days: np.ndarray, least: int
) -> list[np.ndarray]:
    """For each date range, return the indexes of ranges that share `least` or more of the sorted `days` with it."""
    starts = np.searchsorted(days, first_days)
    ends = np.searchsorted(days, last_days, "right")
    overlaps = (
        np.minimum(ends, end) - np.maximum(starts, start)
        for start, end in zip(starts, ends)
    )
    return [np.flatnonzero(overlap >= least) for overlap in overlaps]


def _compare_all(
    raw: DataFrame,
    min_returns: int,
    block_symbols: int | None,
    compare: Callable[[Tile], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    series = checkpoint_dataframe(
        collect_return_series(get_inlier_returns(raw)).filter(
            (size("returns") >= min_returns) & has_nonzero_return()
        )
    )
    days = collect_distinct_days(series)
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    block_symbols = block_symbols or block_size(series.count(), len(days), parallelism)
    first_day = array_min("days")
    last_day = array_max("days")
    blocked_series = assign_blocks(
        series, [first_day + last_day, "symbol"], block_symbols
    )
    spans = blocked_series.groupBy("block").agg(
        F.min(first_day).alias("first"), F.max(last_day).alias("last")
    )
    spans = spans.toArrow().sort_by("block")
    overlapping_blocks = find_overlapping_spans(
        np.asarray(spans["first"]), np.asarray(spans["last"]), days, min_returns
    )
    return compare_in_tiles(
        blocked_series,
        len(spans),
        days,
        lambda rows: overlapping_blocks[rows["block"][0].as_py()],
        compare,
        schema,
    )

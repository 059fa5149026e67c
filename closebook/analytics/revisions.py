"""Audit revisions to stored data: corrections, version history, late-arriving bars and partial histories."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    reverse,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from closebook.analytics.quality import arrived_late
from closebook.functions.arrays import collect_sorted
from closebook.functions.series import date_asc_window, cumulative_window, whole
from closebook.functions.symbols import canonical_symbol
from closebook.functions.times import time_literal
from closebook.operators.deliveries import (
    get_accepted_bar_lines,
    get_first_delivered_bars,
)
from closebook.operators.metrics import AVERAGE_BARS, with_metrics
from closebook.operators.reads import COMPACT_SNAPSHOT_BARS
from closebook.operators.sizing import estimate_num_partitions
from closebook.operators.skew import SaltedRows
from closebook.schemas import ARRIVAL_ORDER, BAR_VALUES, KEY, METRIC_VALUES, METRICS
from closebook.sources.scratch import checkpoint_dataframe


def find_ignored_corrections(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Find stored bars that conflict with accepted deliveries, which the insert-only raw layer silently ignores.

    Delivery lines and stored bars are unioned and grouped by value, so matching lines fall into the stored bar's
    group. This takes one shuffle and keeps task size bounded. Skewed symbols are salted, with their stored bars
    replicated to each salt bucket, and the partial aggregates are merged afterwards.
    """
    normalised_lines = lines.withColumn("symbol", canonical_symbol())
    deliveries = SaltedRows(
        normalised_lines, ["symbol"], ["batch_id", "line_no"]
    ).transform(lambda _: get_accepted_bar_lines(lines))
    stored_bars = deliveries.copied(
        raw.select(*KEY, *BAR_VALUES, lit(True).alias("stored"))
    )
    is_stored = col("stored")
    arrival = when(~col("stored"), struct(*ARRIVAL_ORDER))
    delivery_struct = struct(
        "arrival", "close", "volume", (~is_stored).alias("differs")
    )
    return (
        deliveries.salted()
        .withColumn("stored", lit(False))
        .unionByName(stored_bars, allowMissingColumns=True)
        .repartition(
            estimate_num_partitions(raw.sparkSession, lines.count() + raw.count()),
            "symbol",
            "salt",
        )
        .distinct()
        .groupBy(*KEY, "salt", *BAR_VALUES)
        .agg(
            F.max(is_stored).alias("stored"),
            count("line_no").alias("lines"),
            F.max(arrival).alias("arrival"),
        )
        .groupBy(*KEY, "salt")
        .agg(
            F.sum("lines").alias("deliveries"),
            F.sum(when(~is_stored, col("lines"))).alias("contradictions"),
            F.max(when(is_stored, col("close"))).alias("stored_close"),
            F.max(when(is_stored, col("volume"))).alias("stored_volume"),
            max_by(delivery_struct, "arrival").alias("latest"),
        )
        .filter(col("stored_close").isNotNull() & col("latest").isNotNull())
        .groupBy(*KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("deliveries", "contradictions")),
            *(F.max(name).alias(name) for name in ("stored_close", "stored_volume")),
            F.max("latest")["close"].alias("latest_close"),
            F.max("latest")["volume"].alias("latest_volume"),
            F.max("latest")["arrival"]["received_at"].alias("latest_received_at"),
            F.max("latest")["differs"].alias("still_differs"),
        )
        .filter(col("contradictions") > 0)
    )


def build_version_history(lines: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history, with one version per run of accepted deliveries with equal values.

    Deliveries per key are unbounded, so they are never windowed by key alone. Lines are range-partitioned evenly, runs
    are found within each partition, and one summary row per key and partition continues numbering across boundaries.
    """
    runs = checkpoint_dataframe(
        _find_runs_within_partitions(get_accepted_bar_lines(lines).distinct())
    )
    return (
        runs.join(broadcast(_find_boundary_keys(runs)), [*KEY, "slice"], "left")
        .groupBy(
            *KEY,
            (col("run") + coalesce("offset", lit(0))).cast("int").alias("version"),
            *BAR_VALUES,
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_starts_at"), "slice").alias("valid_to"),
        )
    )


def compute_late_bar_impact(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """For each symbol with late-arriving bars, count the stored dates whose metrics a backfill would change."""
    stored_bars = raw.select(*KEY, "close")
    new_bars = (
        get_first_delivered_bars(lines)
        .select(stored_bars.columns)
        .join(stored_bars, list(KEY), "left_anti")
    )
    is_stored = col("stored")
    date = col("date")
    symbol_window = whole(date_asc_window())
    stored_date = when(is_stored, date)
    affected_bars = (
        stored_bars.withColumn("stored", lit(True))
        .unionByName(new_bars.withColumn("stored", lit(False)))
        .withColumn(
            "late", ~is_stored & (date < F.max(stored_date).over(symbol_window))
        )
        .withColumn("affected", F.max("late").over(symbol_window))
        .filter("affected")
    )
    is_changed = is_stored & (col("from_all") != col("from_part"))
    first_late_date = F.min(when(col("late"), date))
    return (
        _compare_with_subset(affected_bars, is_stored)
        .groupBy("symbol")
        .agg(
            count_if("late").alias("late_bars"),
            first_late_date.alias("first_late_date"),
            count_if(is_changed).alias("changed_rows"),
            F.max(when(is_changed, date)).alias("last_changed_date"),
            (first_late_date < F.min(stored_date)).alias("rebased"),
            F.max("overflow").alias("overflow"),
        )
        .filter(~col("overflow"))
        .drop("overflow")
    )


def compute_snapshot_drift(
    raw: DataFrame, snapshot_bars: int = COMPACT_SNAPSHOT_BARS
) -> DataFrame:
    """Measure drift per symbol and metric between values computed from the latest snapshot and from full history."""
    window = date_asc_window()
    long_histories = (
        raw.select(*KEY, "close")
        .withColumn("older_bars", count("*").over(whole(window)) - snapshot_bars)
        .withColumn("in_snapshot", row_number().over(window) > col("older_bars"))
        .filter(col("older_bars") > 0)
    )

    def aggregate_drift(metric: str) -> Column:
        full_value = col("from_all")[metric]
        snapshot_value = col("from_part")[metric]
        return struct(
            lit(metric).alias("metric"),
            count_if(~full_value.eqNullSafe(snapshot_value))
            .cast("int")
            .alias("differing_rows"),
            count_if(full_value.isNotNull() & snapshot_value.isNull())
            .cast("int")
            .alias("lost_rows"),
            F.max(F.abs(full_value - snapshot_value))
            .cast("decimal(16,6)")
            .alias("max_gap"),
        )

    return (
        _compare_with_subset(long_histories, col("in_snapshot"))
        .filter(col("in_snapshot") & ~col("overflow"))
        .groupBy("symbol")
        .agg(array(*map(aggregate_drift, METRICS)).alias("drifts"))
        .select("symbol", inline("drifts"))
    )


def compute_point_in_time_metrics(raw: DataFrame) -> DataFrame:
    """Compute each bar's metrics as of its ingestion time, excluding bars ingested later.

    A bar's *vintage* is the first time after its ingestion that an earlier-dated bar was backfilled. Most bars have
    none and use `datetime.max`. Bars with the same vintage see the same series (everything ingested before that time),
    so each vintage is computed once, over the first bar of that series and the lookback range its own bars need.
    Values that overflow their column type are null.
    """
    ingested_at = col("ingested_at")
    vintage = col("vintage")
    max_timestamp = time_literal(datetime.max)
    late_arrivals = collect_set(when(col("late"), ingested_at)).over(
        cumulative_window(date_asc_window())
    )
    next_arrival = array_min(
        F.filter("late_arrivals", lambda arrival: arrival > ingested_at)
    )
    vintage_start_pos = array_position("known.own_vintage", vintage).cast("int")
    num_skipped = greatest(vintage_start_pos - max(AVERAGE_BARS.values()) - 1, lit(0))
    vintage_end_pos = (
        size("known")
        + 1
        - array_position(reverse("known.own_vintage"), vintage).cast("int")
    )
    required_bars = concat(
        F.slice("known", 1, 1),
        F.slice("known", num_skipped + 2, vintage_end_pos - num_skipped - 1),
    )
    vintage_bars = (
        raw.withColumn("late", arrived_late())
        .withColumn("late_arrivals", late_arrivals)
        .withColumn("own_vintage", coalesce(next_arrival, max_timestamp))
        .groupBy("symbol")
        .agg(
            collect_sorted("date", "close", "ingested_at", "own_vintage").alias(
                "history"
            )
        )
        .withColumn("vintage", explode(array_distinct("history.own_vintage")))
        .select(
            "symbol",
            vintage,
            F.filter("history", lambda bar: bar["ingested_at"] < vintage).alias(
                "known"
            ),
        )
        .select(
            "symbol",
            vintage,
            num_skipped.alias("skipped"),
            required_bars.alias("needed"),
        )
        .select(
            "symbol",
            vintage,
            "skipped",
            posexplode_outer("needed").alias("index", "bar"),
        )
        .select(
            "symbol",
            vintage,
            "bar.*",
            (col("skipped") + col("index") + 1).alias("known_bars"),
        )
    )
    bars_with_metrics = with_metrics(vintage_bars, ["symbol", "vintage"])
    return bars_with_metrics.filter(col("own_vintage") == vintage).select(
        *KEY, *METRIC_VALUES, "known_bars"
    )


def _find_runs_within_partitions(lines: DataFrame) -> DataFrame:
    """Return one row per run of equal-valued lines, numbered within its key and partition (`slice`).

    Partition boundaries are non-deterministic across evaluations.
    """
    values = struct(*BAR_VALUES)
    partitioned_lines = lines.repartitionByRange(*KEY, *ARRIVAL_ORDER)
    arrival_window = Window.partitionBy(*KEY, "slice").orderBy(*ARRIVAL_ORDER)
    return (
        partitioned_lines.withColumn("slice", spark_partition_id())
        .withColumns(
            {
                "opens_run": ~values.eqNullSafe(lag(values).over(arrival_window)),
                "place": row_number().over(arrival_window),
                "end": count("*").over(whole(arrival_window)) + 1,
            }
        )
        .filter("opens_run")
        .select(
            *KEY,
            "slice",
            *BAR_VALUES,
            row_number().over(arrival_window).alias("run"),
            (coalesce(lead("place").over(arrival_window), "end") - col("place")).alias(
                "deliveries"
            ),
            col("received_at").alias("valid_from"),
            lead("received_at").over(arrival_window).alias("valid_to"),
        )
    )


def _find_boundary_keys(runs: DataFrame) -> DataFrame:
    """For keys that span partitions, return each partition's version offset and the next partition's start time.

    Only a partition's first and last keys can cross a boundary, so there are at most two rows per partition.
    """
    values = struct(*BAR_VALUES)
    key_window = Window.partitionBy(*KEY).orderBy("slice")
    continues_previous_run = (
        col("first_values").eqNullSafe(lag("last_values").over(key_window)).cast("int")
    )
    return (
        runs.groupBy(*KEY, "slice")
        .agg(
            F.max("run").alias("runs"),
            F.min("valid_from").alias("starts_at"),
            min_by(values, "run").alias("first_values"),
            max_by(values, "run").alias("last_values"),
        )
        .withColumn("new_versions", col("runs") - continues_previous_run)
        .select(
            *KEY,
            "slice",
            (
                F.sum("new_versions").over(cumulative_window(key_window)) - col("runs")
            ).alias("offset"),
            lead("starts_at").over(key_window).alias("next_starts_at"),
        )
        .filter((col("offset") > 0) | col("next_starts_at").isNotNull())
    )


def _compare_with_subset(bars: DataFrame, in_subset: Column) -> DataFrame:
    """Add metrics computed over all bars (`from_all`) and a subset (`from_part`), flagging `overflow` in either.

    Bars that are already partitioned by symbol are not shuffled again.
    """
    subset_flags = when(in_subset, array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    bars_with_metrics = with_metrics(
        bars.withColumn("part", explode(subset_flags)), ["symbol", "part"]
    )
    metrics = struct(*METRICS)
    is_subset_row = col("part")
    return bars_with_metrics.groupBy(bars.columns).agg(
        F.max(when(~is_subset_row, metrics)).alias("from_all"),
        F.max(when(is_subset_row, metrics)).alias("from_part"),
        F.max("overflow").alias("overflow"),
    )

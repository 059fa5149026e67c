"""Per-symbol trend signals. Each requires a single shuffle on symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    product,
    row_number,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from closebook.functions.numbers import TICKS_PER_UNIT, from_ticks, to_ticks
from closebook.functions.series import (
    TRADING_DAYS,
    date_asc_window,
    cumulative_window,
    whole,
)
from closebook.operators.metrics import AVERAGE_BARS, with_metrics
from closebook.operators.rolling import (
    ExponentialSmoothing,
    with_preceding_maxima,
    with_exponential_smoothing,
)
from closebook.operators.sizing import repartition_by_symbol
from closebook.schemas import KEY

MOVING_AVERAGE_PAIRS = (("ma_7", "ma_21"), ("ma_21", "ma_50"))
WILDER_BARS = 14


def find_crossovers(raw: DataFrame) -> DataFrame:
    """Find bars where a fast moving average crosses a slow one, once the slow average has a full window."""

    def build_ma_pair(fast_col: str, slow_col: str) -> Column:
        label = lit(f"{AVERAGE_BARS[fast_col]}_{AVERAGE_BARS[slow_col]}").alias("pair")
        ma_pair = struct(
            label, col(fast_col).alias("fast_ma"), col(slow_col).alias("slow_ma")
        )
        return when(col("bar_no") >= AVERAGE_BARS[slow_col], ma_pair)

    direction = col("direction")
    return (
        _compute_published_metrics(raw)
        .select(
            *KEY,
            "close",
            inline(array(*(build_ma_pair(*pair) for pair in MOVING_AVERAGE_PAIRS))),
        )
        .filter(col("fast_ma") != col("slow_ma"))
        .withColumn(
            "direction", when(col("fast_ma") > col("slow_ma"), "up").otherwise("down")
        )
        .withColumn(
            "crossed",
            direction != lag(direction).over(date_asc_window("symbol", "pair")),
        )
        .filter("crossed")
        .select("symbol", "pair", "date", "direction", "close", "fast_ma", "slow_ma")
    )


def compute_signal_returns(raw: DataFrame) -> DataFrame:
    """Compare each symbol's buy-and-hold growth with holding only when `ma_7` exceeded `ma_21` on the previous bar."""
    window, is_held = date_asc_window(), col("held")
    close = col("close").cast("double")
    signal = (col("bar_no") >= AVERAGE_BARS["ma_21"]) & (col("ma_7") > col("ma_21"))
    return (
        _compute_published_metrics(raw)
        .withColumns(
            {
                "held": lag(signal).over(window),
                "held_before": lag(signal, 2).over(window),
                "growth": try_divide(close, lag(close).over(window)),
                "lowest": F.min(close).over(whole(window)),
            }
        )
        .filter((col("bar_no") > AVERAGE_BARS["ma_21"]) & (col("lowest") > 0))
        .groupBy("symbol")
        .agg(
            count("*").cast("int").alias("scored_bars"),
            count_if(is_held).cast("int").alias("held_bars"),
            count_if(is_held & ~col("held_before")).cast("int").alias("entries"),
            product(when(is_held, col("growth")).otherwise(1.0)).alias("signal_growth"),
            product("growth").alias("hold_growth"),
        )
    )


def find_drawdowns(raw: DataFrame) -> DataFrame:
    """Find every drawdown from a symbol's running peak close, with its trough and recovery date."""
    window = date_asc_window()
    return (
        raw.filter(col("close") > 0)
        .select(
            *KEY,
            "close",
            F.max("close").over(cumulative_window(window)).alias("peak_close"),
            lead("date").over(window).alias("next_date"),
        )
        .withColumn("at_peak", col("close") == col("peak_close"))
        .withColumn(
            "peak_date",
            F.max(when(col("at_peak"), col("date"))).over(cumulative_window(window)),
        )
        .filter(~col("at_peak"))
        .groupBy("symbol", "peak_date", "peak_close")
        .agg(
            F.min(struct("close", "date"))["date"].alias("trough_date"),
            F.min("close").alias("trough_close"),
            (
                1 - F.min("close").cast("double") / col("peak_close").cast("double")
            ).alias("depth"),
            count("*").cast("int").alias("bars"),
            max_by("next_date", "date").alias("recovery_date"),
        )
    )


def find_breakouts(raw: DataFrame, look_back: int = TRADING_DAYS) -> DataFrame:
    """Find closes strictly above or below all of the preceding `look_back` closes, with the prior high or low."""
    window, ticks = date_asc_window(), col("ticks")
    # Pack the close and date into one integer so that a single max finds both the extreme and its latest date.
    day_bits = 22
    epoch = lit("0001-01-01").cast("date")

    def pack_with_date(signed_ticks: Column) -> Column:
        return shiftleft(signed_ticks, day_bits) + datediff("date", epoch)

    def detect_breakout(side: str, sign: int) -> Column:
        prior_ticks = shiftright(side, day_bits)
        prior_date = date_add(epoch, pmod(side, lit(1 << day_bits)).cast("int"))
        breakout = struct(
            lit(side).alias("side"),
            "close",
            from_ticks(sign * prior_ticks).alias("prior_extreme"),
            prior_date.alias("prior_date"),
        )
        return when(sign * ticks > prior_ticks, breakout)

    closes = raw.select(*KEY, "close", to_ticks(col("close")).alias("ticks"))
    return (
        with_preceding_maxima(
            closes,
            {"high": pack_with_date(ticks), "low": pack_with_date(-ticks)},
            look_back,
        )
        .withColumn("bar_no", row_number().over(window))
        .filter(col("bar_no") > look_back)
        .select(
            *KEY,
            coalesce(detect_breakout("high", 1), detect_breakout("low", -1)).alias(
                "breakout"
            ),
        )
        .filter(col("breakout").isNotNull())
        .select(*KEY, "breakout.*")
    )


def ema_macd(raw: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages, their difference (MACD) and its 9-bar signal line."""

    def build_ema(name: str, span: int) -> ExponentialSmoothing:
        return ExponentialSmoothing(col(name), 2 / (span + 1))

    closes = repartition_by_symbol(raw).select(*KEY, col("close").cast("double"))
    emas = with_exponential_smoothing(
        closes, {"ema_12": build_ema("close", 12), "ema_26": build_ema("close", 26)}
    )
    macd = emas.withColumn("macd", col("ema_12") - col("ema_26")).drop("close")
    return with_exponential_smoothing(macd, {"macd_signal": build_ema("macd", 9)})


def rsi_atr(raw: DataFrame) -> DataFrame:
    """Compute Wilder's relative strength index and average true range, starting at each symbol's 15th bar."""
    window = date_asc_window()
    high, low, close = (to_ticks(col(name)) for name in ("high", "low", "close"))
    prev_close = col("previous")
    moves = {
        "gain": greatest(close - prev_close, lit(0)),
        "loss": greatest(prev_close - close, lit(0)),
        "true_range": greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
    }
    move_no = row_number().over(window)

    def seed_with_mean(move: Column) -> Column:
        return when(
            move_no == WILDER_BARS,
            F.sum(move).over(cumulative_window(window)) / WILDER_BARS,
        ).otherwise(move)

    seeded = (
        repartition_by_symbol(raw)
        .withColumn("previous", lag(close).over(window))
        .filter(prev_close.isNotNull())
        .select(
            *KEY,
            move_no.alias("move_no"),
            *(seed_with_mean(move).alias(name) for name, move in moves.items()),
        )
        .filter(col("move_no") >= WILDER_BARS)
    )
    smoothed = with_exponential_smoothing(
        seeded,
        {
            f"mean_{name}": ExponentialSmoothing(col(name), 1 / WILDER_BARS)
            for name in moves
        },
    )
    return smoothed.select(
        *KEY,
        (100 * try_divide("mean_gain", col("mean_gain") + col("mean_loss"))).alias(
            "rsi_14"
        ),
        (col("mean_true_range") / TICKS_PER_UNIT).alias("atr_14"),
    )


def _compute_published_metrics(raw: DataFrame) -> DataFrame:
    return with_metrics(raw.select(*KEY, "close")).filter(~col("overflow"))

"""Queries on the stored layers: paginated reads for one symbol, full histories and compact snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, nanvl, row_number

from closebook.functions.series import date_asc_window, date_desc_window
from closebook.functions.symbols import canonical_symbol
from closebook.schemas import BAR_VALUES, KEY, METRIC_VALUES

DEFAULT_PAGE_ROWS = 100
MAX_PAGE_ROWS = 500
COMPACT_SNAPSHOT_BARS = 100


class NotFoundError(LookupError):
    """Raised when a read that requires rows returns none."""


@dataclass(frozen=True)
class PageRequest:
    """A request for one symbol's rows, newest first, within optional inclusive date bounds."""

    symbol: str
    start: date | None = None
    end: date | None = None
    limit: int = DEFAULT_PAGE_ROWS
    offset: int = 0

    def __post_init__(self):
        if not 0 <= self.limit <= MAX_PAGE_ROWS:
            raise ValueError(
                f"limit must be from 0 to {MAX_PAGE_ROWS}, not {self.limit}"
            )
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, but is {self.offset}")

    @property
    def stored_symbol(self) -> Column:
        """The requested symbol in the canonical form used by the tables."""
        return canonical_symbol(lit(self.symbol))


def to_public_columns(names: Sequence[str]) -> list[Column]:
    """Cast stored columns to their public types: prices and metrics to double, with volume unchanged."""
    return [
        col(name) if name == "volume" else col(name).cast("double") for name in names
    ]


def raw_records(raw_df: DataFrame) -> DataFrame:
    """Return bars without the internal columns."""
    return raw_df.select(*KEY, *to_public_columns(BAR_VALUES))


def metric_records(analytics_df: DataFrame) -> DataFrame:
    """Return metrics without the internal columns. A missing metric is null, never NaN."""
    return analytics_df.select(
        *KEY,
        *(
            nanvl(col(name).cast("double"), lit(None)).alias(name)
            for name in METRIC_VALUES
        ),
    )


def get_raw_page(
    raw_df: DataFrame, page: PageRequest, require_rows: bool = False
) -> DataFrame:
    """Return one page of bars. With `require_rows`, an empty page raises `NotFoundError`."""
    return _paginate(raw_records(raw_df), page, require_rows)


def get_metrics_page(
    analytics_df: DataFrame, page: PageRequest, require_rows: bool = False
) -> DataFrame:
    """Return one page of stored metrics. With `require_rows`, an empty page raises `NotFoundError`."""
    return _paginate(metric_records(analytics_df), page, require_rows)


def histories(raw_df: DataFrame) -> DataFrame:
    """Return every bar with its `position` in its symbol's history, counting from the oldest."""
    return raw_df.select(
        *KEY, *BAR_VALUES, row_number().over(date_asc_window()).alias("position")
    )


def get_compact_snapshots(
    raw_df: DataFrame, max_bars: int = COMPACT_SNAPSHOT_BARS
) -> DataFrame:
    """Return each symbol's latest bars, ranked newest first by `recency`. Older bars are pruned before the shuffle."""
    return raw_df.select(*KEY, *BAR_VALUES, recency().alias("recency")).filter(
        col("recency") <= max_bars
    )


def recency() -> Column:
    """Return the row number within each symbol, starting at 1 for the newest row."""
    return row_number().over(date_desc_window())


def _paginate(records: DataFrame, page: PageRequest, require_rows: bool) -> DataFrame:
    filtered_df = records.filter(col("symbol") == page.stored_symbol)
    if page.start is not None:
        filtered_df = filtered_df.filter(col("date") >= page.start)
    if page.end is not None:
        filtered_df = filtered_df.filter(col("date") <= page.end)
    # Cap the offset, as limit + offset overflows in Spark near 2**31. No symbol has more rows than there are dates.
    offset = min(page.offset, date.max.toordinal())
    page_df = filtered_df.orderBy(desc("date")).offset(offset).limit(page.limit)
    if require_rows and page_df.isEmpty():
        raise NotFoundError(f"no rows for {page}")
    return page_df.select(recency().alias("position"), *records.columns)

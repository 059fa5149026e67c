"""Column names and schemas for the input tables and the two storage layers.

A *bar* is one symbol's open, high, low, close and volume (OHLCV) on one date. The *raw* layer holds bars as first
received and the *analytics* layer holds the metrics derived from them. Both have one row per symbol and date,
so the row count per symbol is bounded by the number of dates, regardless of total table size.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
RATIO = DecimalType(12, 6)
MAX_SYMBOL_LENGTH = 10

KEY = ("symbol", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
METRIC_TYPES = {
    "ma_7": PRICE,
    "ma_21": PRICE,
    "ma_50": PRICE,
    "volatility_21": RATIO,
    "daily_return": RATIO,
    "cumulative_return": RATIO,
}
METRICS = tuple(METRIC_TYPES)
METRIC_VALUES = ("close", *METRICS)
ARRIVAL_ORDER = ("received_at", "batch_id", "line_no")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY_FIELDS = build_schema(symbol=StringType(), date=DateType())
DELIVERY_FIELDS = build_schema(
    batch_id=LongType(), line_no=IntegerType(), received_at=TimestampNTZType()
)

BARS = build_schema(KEY_FIELDS, **dict.fromkeys(PRICES, PRICE), volume=LongType())
RAW = build_schema(BARS, ingested_at=TimestampNTZType())
ANALYTICS = build_schema(
    KEY_FIELDS, close=PRICE, **METRIC_TYPES, calculated_at=TimestampNTZType()
)

PAYLOADS = build_schema(
    payload_id=LongType(),
    symbol=StringType(),
    fetched_at=TimestampNTZType(),
    outputsize=StringType(),
    body=StringType(),
)
INCOMING_BARS = build_schema(
    DELIVERY_FIELDS,
    KEY_FIELDS,
    **dict.fromkeys(PRICES, DoubleType()),
    volume=LongType()
)
INCOMING_METRICS = build_schema(
    DELIVERY_FIELDS, KEY_FIELDS, **dict.fromkeys(METRIC_VALUES, DoubleType())
)
SYMBOL_LISTS = build_schema(list_id=LongType(), symbol=StringType())
READ_REQUESTS = build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    endpoint=StringType(),
    symbol=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    page_limit=IntegerType(),
    page_offset=IntegerType(),
)
MARKET_DAYS = build_schema(date=DateType(), is_open=BooleanType())

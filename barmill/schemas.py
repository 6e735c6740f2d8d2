"""Column names and explicit schemas. No reader in the library uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = ("date", "ticker")
PRICES = ("open", "high", "low", "close", "adj_close")
VALUES = (*PRICES, "volume")
BAR_COLUMNS = (*KEY, *VALUES)
METRICS = ("ma7", "ma30", "rsi14", "daily_return", "volatility")
METRIC_COLUMNS = (*KEY, "close", *METRICS)

# Sorting and grouping by ticker first is faster, since tickers tie far less often than dates.
SORT_KEY = ("ticker", "date")

# Downloads can arrive out of order, so fetch time takes precedence over arrival order.
DELIVERY_ORDER = ("fetched_at", "bar_id")

# Column length and precision limits of the raw and mart tables.
MAX_TICKER_LENGTH = 20
STORED_PRICE = DecimalType(12, 4)
STORED_RATIO = DecimalType(8, 4)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_KEY_TYPES = {"date": DateType(), "ticker": StringType()}
_BAR_TYPES = {**_KEY_TYPES, **dict.fromkeys(PRICES, DoubleType()), "volume": LongType()}

BARS = struct_of(**_BAR_TYPES)
METRIC_RECORDS = struct_of(
    **_KEY_TYPES, **dict.fromkeys(("close", *METRICS), DoubleType())
)

STOCK_PRICES = struct_of(
    id=LongType(),
    **_KEY_TYPES,
    **dict.fromkeys(PRICES, STORED_PRICE),
    volume=LongType(),
    ingested_at=TimestampNTZType(),
)
STOCK_METRICS = struct_of(
    id=LongType(),
    **_KEY_TYPES,
    close=STORED_PRICE,
    ma7=STORED_PRICE,
    ma30=STORED_PRICE,
    rsi14=STORED_RATIO,
    daily_return=STORED_RATIO,
    volatility=STORED_RATIO,
    processed_at=TimestampNTZType(),
)

BAR_FEED = struct_of(
    bar_id=LongType(), run_id=LongType(), fetched_at=TimestampNTZType(), **_BAR_TYPES
)
RUN_REQUESTS = struct_of(
    run_id=LongType(),
    triggered_at=TimestampNTZType(),
    ds=StringType(),
    start_date=StringType(),
    end_date=StringType(),
    tickers=ArrayType(StringType()),
)
VENDOR_FILES = struct_of(
    file_id=LongType(),
    ticker=StringType(),
    fetched_at=TimestampNTZType(),
    failure=StringType(),
    body=StringType(),
)
RECORD_BATCHES = struct_of(
    batch_id=LongType(), sent_at=TimestampNTZType(), payload=StringType()
)
LISTINGS = struct_of(
    ticker=StringType(),
    company=StringType(),
    market=StringType(),
    sector=StringType(),
    shares=LongType(),
    listed_on=DateType(),
    delisted_on=DateType(),
)
TRADING_DAYS = struct_of(market=StringType(), date=DateType())
CORPORATE_ACTIONS = struct_of(
    action_id=LongType(),
    ticker=StringType(),
    ex_date=DateType(),
    kind=StringType(),
    amount=DoubleType(),
    announced_at=TimestampNTZType(),
)
TICKER_CHANGES = struct_of(
    change_id=LongType(),
    old_ticker=StringType(),
    new_ticker=StringType(),
    changed_on=DateType(),
)

INPUT_TABLES = {
    "bar_feed": BAR_FEED,
    "corporate_actions": CORPORATE_ACTIONS,
    "listings": LISTINGS,
    "record_batches": RECORD_BATCHES,
    "run_requests": RUN_REQUESTS,
    "stock_prices": STOCK_PRICES,
    "ticker_changes": TICKER_CHANGES,
    "trading_days": TRADING_DAYS,
    "vendor_files": VENDOR_FILES,
}

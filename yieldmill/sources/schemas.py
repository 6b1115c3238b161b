"""Schemas of all input tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()

BAR_MEASURES = ("open", "high", "low", "close", "volume")

# Maps numeric snapshot columns to the vendor's JSON keys.
SNAPSHOT_MEASURES = {
    "market_cap": "marketCap",
    "trailing_pe": "trailingPE",
    "forward_pe": "forwardPE",
    "price_to_book": "priceToBook",
    "enterprise_value": "enterpriseValue",
    "ebitda": "ebitda",
    "enterprise_to_ebitda": "enterpriseToEbitda",
    "payout_ratio": "payoutRatio",
    "dividend_yield": "dividendYield",
    "dividend_rate": "dividendRate",
    "trailing_eps": "trailingEps",
    "book_value": "bookValue",
    "fifty_two_week_high": "fiftyTwoWeekHigh",
    "fifty_two_week_low": "fiftyTwoWeekLow",
}


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared column or stores it with an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BAR_FIELDS = {
    "ticker": _STRING,
    "date": _TIMESTAMP_NTZ,
    **dict.fromkeys(BAR_MEASURES, _DOUBLE),
}
_PAYMENT_FIELDS = {"ticker": _STRING, "date": _TIMESTAMP_NTZ, "amount": _DOUBLE}
_UPDATE_METADATA_FIELDS = {"withdrawn": BooleanType(), "fetched_at": _TIMESTAMP_NTZ}
_SNAPSHOT_SCHEMA = _build_schema(
    ticker=_STRING,
    long_name=_STRING,
    sector=_STRING,
    industry=_STRING,
    consecutive_years=_INT,
    **dict.fromkeys(SNAPSHOT_MEASURES, _DOUBLE),
    currency=_STRING,
    extracted_at=_TIMESTAMP_NTZ,
)

SCHEMAS = {
    "companies": _build_schema(
        ticker=_STRING, company_name=_STRING, sector=_STRING, consecutive_years=_INT
    ),
    "company_list_lines": _build_schema(line_no=_BIGINT, line_text=_STRING),
    "raw_prices": _build_schema(**_BAR_FIELDS),
    "raw_dividends": _build_schema(**_PAYMENT_FIELDS),
    "raw_fundamentals": _SNAPSHOT_SCHEMA,
    "fundamentals_history": _SNAPSHOT_SCHEMA,
    "price_updates": _build_schema(
        update_id=_BIGINT, **_BAR_FIELDS, **_UPDATE_METADATA_FIELDS
    ),
    "dividend_updates": _build_schema(
        update_id=_BIGINT, **_PAYMENT_FIELDS, **_UPDATE_METADATA_FIELDS
    ),
    "stock_splits": _build_schema(
        update_id=_BIGINT,
        ticker=_STRING,
        date=_TIMESTAMP_NTZ,
        ratio=_DOUBLE,
        **_UPDATE_METADATA_FIELDS,
    ),
    "vendor_responses": _build_schema(
        response_id=_BIGINT,
        ticker=_STRING,
        feed=_STRING,
        fetched_at=_TIMESTAMP_NTZ,
        failure=_STRING,
        body=_STRING,
    ),
}

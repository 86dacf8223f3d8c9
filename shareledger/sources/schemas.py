"""Schema definitions for the ledger tables and the request queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shareledger.functions.decimals import MONEY, RATE, SHARES

# The two values of shareholder.type.
DIRECT_HOLDER = "Direct_Holder"
COMPANY = "Company"

REPORTING_CURRENCY_ID = 1

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEDGER_SCHEMAS = {
    "trade": _table(
        trade_id=_ID,
        stock_id=_ID,
        transaction_time=_TIME,
        shares=SHARES,
        stock_ex_id=_ID,
        price_total=MONEY,
        buyer_id=_ID,
        seller_id=_ID,
    ),
    "shareholder": _table(shareholder_id=_ID, type=_TEXT),
    "direct_holder": _table(direct_holder_id=_ID, first_name=_TEXT, last_name=_TEXT),
    "company": _table(
        company_id=_ID,
        name=_TEXT,
        place_id=_ID,
        stock_id=_ID,
        starting_price=MONEY,
        currency_id=_ID,
    ),
    "shares_authorized": _table(
        stock_id=_ID, time_start=_TIME, time_end=_TIME, authorized=SHARES
    ),
    "stock_listing": _table(stock_id=_ID, stock_ex_id=_ID, stock_symbol=_TEXT),
    "stock_price": _table(
        stock_id=_ID, stock_ex_id=_ID, price=MONEY, time_start=_TIME, time_end=_TIME
    ),
    "stock_exchange": _table(
        stock_ex_id=_ID, name=_TEXT, symbol=_TEXT, currency_id=_ID
    ),
    "currency": _table(currency_id=_ID, name=_TEXT, symbol=_TEXT),
    "currency_conversion": _table(
        from_currency_id=_ID, to_currency_id=_ID, exchange_rate=RATE
    ),
    "place": _table(place_id=_ID, city=_TEXT, country=_TEXT),
}

REQUEST_SCHEMA = _table(
    request_id=_ID,
    kind=_TEXT,
    submitted_at=_TIME,
    first_name=_TEXT,
    last_name=_TEXT,
    company_name=_TEXT,
    city=_TEXT,
    country=_TEXT,
    currency_name=_TEXT,
    exchange_name=_TEXT,
    stock_symbol=_TEXT,
    stock_id=_ID,
    stock_ex_id=_ID,
    authorized=SHARES,
    price=MONEY,
    factor=RATE,
)

SCHEMAS = {**LEDGER_SCHEMAS, "ledger_request": REQUEST_SCHEMA}

# A ledger with committed changes also stores one outcome row per processed request. Each change
# type extends this schema with its own columns.
OUTCOMES = "outcomes"
OUTCOME_SCHEMA = _table(request_id=_ID, status=_TEXT)

# High-water marks of the IDs that tables held before they were rewritten.
USED_IDS = "used_id"
USED_ID_SCHEMA = _table(key_name=_TEXT, max_id=_ID)


class SchemaError(ValueError):
    """Raised when stored files do not match their table's declared schema."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` listing every declared column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{table}.{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast `df` to a table's schema, filling missing columns with null, then add `extra_columns`."""
    input_columns = set(df.columns)
    return df.select(
        *[
            (F.col(field.name) if field.name in input_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in SCHEMAS[table]
        ],
        *extra_columns,
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)

"""Load trades from CSV files.

A file has a header and one line per trade, with the eight columns in table order and nulls as empty
fields. Spark's CSV reader would round excess decimal places and ignore time zone suffixes, so
fields are validated here and such lines are quarantined rather than altered.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from shareledger.functions.times import TIMESTAMP_PATTERN
from shareledger.sources.feeds import file_stream_reader
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob

_TRADE_SCHEMA = SCHEMAS["trade"]
_OPTIONAL_COLUMNS = {"stock_ex_id", "price_total", "buyer_id", "seller_id"}

HEADER = ",".join(_TRADE_SCHEMA.names)


def _lossless_value_pattern(column: StructField) -> str:
    """Return a regex for strings that can be cast to the column's type without loss."""
    data_type = column.dataType
    if isinstance(data_type, LongType):
        pattern = r"[+-]?\d+"
    elif isinstance(data_type, DecimalType):
        pattern = rf"[+-]?(?=\.?\d)\d*(?:\.\d{{0,{data_type.scale}}}0*)?"
    else:
        pattern = TIMESTAMP_PATTERN
    return f"(?:{pattern})?" if column.name in _OPTIONAL_COLUMNS else pattern


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the trade columns, and add a `fault` that is null for valid lines."""
    raw_values = {
        column.name: F.get("fields", index)
        for index, column in enumerate(_TRADE_SCHEMA)
    }
    typed_values = {
        c.name: F.nullif(raw_values[c.name], F.lit("")).try_cast(c.dataType)
        for c in _TRADE_SCHEMA
    }

    def validate_field(column: StructField) -> Column:
        text = raw_values[column.name]
        # Matching the whole line once avoids a regex match per field for nearly all lines.
        is_well_formed = F.col("written_well") | text.rlike(
            f"^{_lossless_value_pattern(column)}$"
        )
        is_in_range = (text == "") | F.col(column.name).isNotNull()
        return F.when(~(is_well_formed & is_in_range), f"bad {column.name}")

    field_count_error = F.when(
        F.size("fields") != len(_TRADE_SCHEMA), "wrong number of fields"
    )
    return (
        lines.filter(F.col("line") != HEADER)
        .withColumn(
            "written_well",
            F.col("line").rlike(
                f"^{','.join(map(_lossless_value_pattern, _TRADE_SCHEMA))}$"
            ),
        )
        .withColumn("fields", F.split("line", ","))
        .withColumns(typed_values)
        .withColumn(
            "fault", F.coalesce(field_count_error, *map(validate_field, _TRADE_SCHEMA))
        )
        .drop("written_well", "fields")
    )


class TradeFileLoad(StoreJob):
    """Appends valid lines to the `trade` table and invalid lines, verbatim, to `quarantine`."""

    def transform(self, lines: DataFrame) -> DataFrame:
        is_invalid = F.col("fault").isNotNull()
        quarantine_columns = {
            name: F.when(is_invalid, F.col(name)) for name in ("file", "line")
        }
        return parse_trade_lines(lines).withColumns(quarantine_columns)

    def commit(self, batch: DataFrame, name: str) -> None:
        parsed = materialize(batch)
        is_invalid = F.col("fault").isNotNull()
        tables = {
            "trade": parsed.filter(~is_invalid).select(*_TRADE_SCHEMA.names),
            "quarantine": parsed.filter(is_invalid).select("file", "line", "fault"),
        }
        self.store.commit(name, append=tables)

    def result(self) -> DataFrame:
        return self.store.read("trade", _TRADE_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the raw invalid lines, each with its `file` and `fault`."""
        schema_ddl = "file string, line string, fault string"
        return self.store.read("quarantine", StructType.fromDDL(schema_ddl))


def read_line_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files in `input_dir`. A job's checkpoint ensures each file loads once."""
    lines = file_stream_reader(spark).text(str(input_dir))
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )

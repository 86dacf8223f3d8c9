"""Load change requests from JSON Lines files into a ledger's queue.

Each line is one object with `request_id`, `kind`, `submitted_at` and `arguments`, a nested object
with the other queue columns that its kind needs. Ids and decimals are numbers; the rest are
strings. Parsing with a schema would round excess decimal places, coerce numbers to strings and
ignore trailing content. Instead, each line is parsed as a variant, each value's JSON type is
validated, and lines that cannot be loaded losslessly are quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from shareledger.functions.times import TIMESTAMP_PATTERN
from shareledger.sources.files import read_parquet
from shareledger.sources.ledger import table_paths
from shareledger.sources.schemas import REQUEST_SCHEMA
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob

_QUEUE = "ledger_request"
_QUARANTINE = "request_quarantine"
_REQUIRED_FIELDS = ["request_id", "kind", "submitted_at"]
# Significant digits preserved when a number in scientific notation is parsed as a double.
_DOUBLE_DIGITS = 15


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into a `request` struct, and add a `fault` that is null for valid lines.

    Missing arguments are null, and arguments that are not in the queue schema are ignored.
    """
    # Spark stops parsing after the first JSON value. Wrap the line in an array that ends with the
    # line's hash as a sentinel, to verify that the entire line was consumed.
    sentinel = F.xxhash64("line")
    wrapped_json = F.col("sealed")
    parsed = lines.withColumn(
        "sealed",
        F.try_parse_json(
            F.concat(F.lit("["), "line", F.lit(","), sentinel, F.lit("]"))
        ),
    )

    def extract(path: str) -> Column:
        return F.try_variant_get(wrapped_json, f"${path}", "variant")

    variants = {
        name: extract(
            f"[0].{name}" if name in _REQUIRED_FIELDS else f"[0].arguments.{name}"
        )
        for name in REQUEST_SCHEMA.names
    }
    typed_values = [
        variants[c.name].try_cast(c.dataType).alias(c.name) for c in REQUEST_SCHEMA
    ]
    raw_values = [
        F.struct(
            _json_type(value).alias("type"), value.cast("string").alias("text")
        ).alias(name)
        for name, value in variants.items()
    ]
    is_fully_parsed = (
        extract("[1]").try_cast("long").eqNullSafe(sentinel) & extract("[2]").isNull()
    )
    is_object = _json_type(extract("[0]")).eqNullSafe("OBJECT")
    errors = [
        F.when(~F.is_valid_utf8("line"), "not UTF-8"),
        F.when(~(is_fully_parsed & is_object), "not one complete object"),
        *[
            F.when(F.col(f"written.{name}.type").isNull(), f"no {name}")
            for name in _REQUIRED_FIELDS
        ],
        F.when(_json_type(extract("[0].arguments")) != "OBJECT", "bad arguments"),
        *[
            F.when(_is_lossy_cast(c.name, c.dataType), f"bad {c.name}")
            for c in REQUEST_SCHEMA
        ],
    ]
    return (
        parsed.withColumns(
            {"request": F.struct(*typed_values), "written": F.struct(*raw_values)}
        )
        .withColumn("fault", F.coalesce(*errors))
        .drop("sealed", "written")
    )


def _json_type(value: Column) -> Column:
    """Return OBJECT, ARRAY, STRING, BOOLEAN, BIGINT, DECIMAL or DOUBLE; null if missing or null."""
    return F.nullif(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID")
    )


def _is_lossy_cast(name: str, data_type: DataType) -> Column:
    """Check whether a field has a value that its column type cannot represent exactly."""
    value = F.col("request")[name]
    raw = F.col("written")[name]
    if isinstance(data_type, NumericType):
        scale = getattr(data_type, "scale", 0)
        is_fixed_point = raw.type.isin("BIGINT", "DECIMAL")
        is_fixed_point &= raw.text.rlike(rf"^-?\d+(?:\.\d{{0,{scale}}}0*)?\z")
        is_scientific = (raw.type == "DOUBLE") & (value == raw.text.try_cast("double"))
        limit = 10 ** (_DOUBLE_DIGITS - scale)
        is_exact = is_fixed_point | is_scientific & value.between(-limit, limit)
    else:
        is_exact = raw.type == "STRING"
        if not isinstance(data_type, StringType):
            is_exact &= raw.text.rlike(rf"^{TIMESTAMP_PATTERN}\z")
    return raw.type.isNotNull() & (value.isNull() | ~is_exact)


class RequestFeedLoad(StoreJob):
    """Appends valid requests to the queue of the ledger in `out_dir` and quarantines the rest.

    Requests are deduplicated by `request_id` across all files. If two lines with the same id
    differ, the earlier batch wins; within a batch, the request that sorts first wins.
    """

    def transform(self, lines: DataFrame) -> DataFrame:
        is_invalid = F.col("fault").isNotNull()
        quarantine_columns = {
            name: F.when(is_invalid, F.col(name)) for name in ("file", "line")
        }
        return parse_request_lines(lines).withColumns(quarantine_columns)

    def commit(self, batch: DataFrame, name: str) -> None:
        parsed = materialize(batch, self.spark)
        is_invalid = F.col("fault").isNotNull()
        new_requests = (
            parsed.filter(~is_invalid)
            .groupBy("request.request_id")
            .agg(F.min("request").alias("request"))
            .join(self.result(), "request_id", "left_anti")
        )
        invalid_lines = parsed.filter(is_invalid).select("file", "line", "fault")
        self.store.commit(
            name,
            append={
                _QUEUE: new_requests.select("request.*"),
                _QUARANTINE: invalid_lines,
            },
        )

    def result(self) -> DataFrame:
        """Return all queued requests, whether settled or pending."""
        return read_parquet(self.spark, table_paths(self.store, _QUEUE), REQUEST_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the raw invalid lines, each with its `file` and `fault`."""
        schema_ddl = "file string, line string, fault string"
        return self.store.read(_QUARANTINE, StructType.fromDDL(schema_ddl))

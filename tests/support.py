"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shareledger import Ledger
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.store import Store


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Override Spark session configuration and restore it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, commit: str, *, just_after: bool = False):
    """Inject and expect a crash after a commit's rows are written, or just after the commit."""
    original_record = Store._record

    def record_or_crash(store, **entry):
        if not entry["name"].endswith(commit):
            return original_record(store, **entry)
        if just_after:
            original_record(store, **entry)
        raise SimulatedCrash("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Store, "_record", record_or_crash)
        yield


@contextmanager
def partitions_read(monkeypatch):
    """Capture the partition paths read within the context."""
    read_paths = []
    original_partition_paths = Store.partition_paths

    def spy(*args):
        read_paths.extend(paths := original_partition_paths(*args))
        return paths

    with monkeypatch.context() as patch:
        patch.setattr(Store, "partition_paths", spy)
        yield read_paths


@contextmanager
def tables_written(monkeypatch):
    """Capture the physical plan and rows of every table written, including scratch tables."""
    writes = []
    original_write = DataFrameWriter.parquet

    def spy(writer, path):
        original_write(writer, path)
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        writes.append((plan, pq.read_table(path.removeprefix("file:"))))

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy)
        yield writes


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order.

    Omitted columns are null. Timestamps may be given as ISO strings.
    """
    arrow_schema = to_arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in records]
        for field in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame with a ledger table's schema or a DDL schema like `a int, b string`."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_ledger(spark: SparkSession, **tables: Iterable) -> Ledger:
    return Ledger.of(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def write_ledger(folder: Path, **tables: Iterable) -> str:
    """Write the tables missing from a ledger directory; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if not (path := folder / f"{name}.parquet").exists():
            pq.write_table(arrow_table(schema, tables.get(name, [])), path)
    return str(folder)


def write_files(folder: Path, table_name: str, *batches: Iterable) -> None:
    """Append one Parquet file per batch to a directory, with increasing modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_index, batch in enumerate(batches, len(list(folder.iterdir()))):
        path = folder / f"{file_index}.parquet"
        pq.write_table(arrow_table(SCHEMAS[table_name], batch), path)
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))


def read_tables(ledger_dir: str) -> dict[str, list[dict]]:
    """Read all ledger tables without Spark. Only valid if no changes have been committed."""
    return {
        name: pq.read_table(f"{ledger_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, ignoring floating-point columns."""
    return sorted(
        rows,
        key=lambda row: [(v is None, 0 if isinstance(v, float) else v) for v in row],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(collect_rows(df, *columns))


def run_sql(query: str, ledger_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{ledger_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def sql_rows(query: str, ledger_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(query, ledger_dir))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    df: DataFrame, query: str, ledger_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query.

    The query must return at least one row unless `may_be_empty` is set.
    """
    actual = df.toArrow()
    expected = run_sql(query, ledger_dir)
    assert expected.num_rows or may_be_empty, "comparing empty results proves nothing"
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))

"""The ledger as a collection of DataFrames, and its storage layout.

A ledger folder has one Parquet file or folder, `<table>.parquet`, per table. Once changes have been
committed to it, it is also a `Store` whose commits append to or supersede those files.
"""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.session import BATCH_DEFAULTS, apply_defaults
from shareledger.sources.files import (
    OwnedFolder,
    list_data_files,
    write_missing_tables,
    read_parquet,
)
from shareledger.sources.schemas import (
    LEDGER_SCHEMAS,
    OUTCOME_SCHEMA,
    OUTCOMES,
    SCHEMAS,
    USED_ID_SCHEMA,
    USED_IDS,
    SchemaError,
    check_schema,
    empty_table,
)
from shareledger.sources.scratch import resolve_output_folder
from shareledger.sources.store import Store

_STORED_SCHEMAS = {**SCHEMAS, USED_IDS: USED_ID_SCHEMA}


class Ledger:
    """An immutable snapshot of the eleven ledger tables and the queue of change requests.

    Tables are loaded lazily, so a job needs only the tables that it reads.
    """

    trade: DataFrame
    shareholder: DataFrame
    direct_holder: DataFrame
    company: DataFrame
    shares_authorized: DataFrame
    stock_listing: DataFrame
    stock_price: DataFrame
    stock_exchange: DataFrame
    currency: DataFrame
    currency_conversion: DataFrame
    place: DataFrame
    ledger_request: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        store: Store | None = None,
    ):
        apply_defaults(spark, BATCH_DEFAULTS)
        self.spark = spark
        self._open_table, self._store = open_table, store
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, *, validate: bool = False
    ) -> "Ledger":
        """Load the ledger in `folder`, including all changes committed so far.

        The request queue excludes requests already processed by those commits. With `validate`,
        opening a table raises `SchemaError` if a declared column is missing or has the wrong type.
        Without it, Spark reads a missing column as null.
        """
        return cls.in_store(Store(spark, folder), validate=validate)

    @classmethod
    def in_store(cls, store: Store, *, validate: bool = False) -> "Ledger":
        """Load the ledger from an open store, as in `load`. Later commits are not visible."""
        spark = store.spark
        snapshot = store.snapshot()

        def open_table(table: str) -> DataFrame:
            paths = table_paths(snapshot, table)
            if validate and table in SCHEMAS:
                _check_file_schemas(spark, table, paths)
            df = read_parquet(spark, paths, _STORED_SCHEMAS[table])
            return (
                filter_pending_requests(snapshot, df)
                if table == "ledger_request"
                else df
            )

        return cls(spark, open_table, snapshot)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Ledger":
        """Create a ledger from the given DataFrames; all other tables are empty."""
        return cls(
            spark, lambda table: empty_table(spark, _STORED_SCHEMAS[table])
        ).with_tables(**tables)

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        """Return a copy of this ledger with the given tables replaced."""
        if unknown := sorted(set(tables) - set(SCHEMAS)):
            raise ValueError(f"not ledger tables: {', '.join(unknown)}")
        return Ledger(
            self.spark, lambda table: tables[table] if table in tables else self[table]
        )

    def save(self, folder: str) -> None:
        """Write a self-contained copy of the eleven tables, or resume an interrupted save."""
        tables = {f"{table}.parquet": self[table] for table in LEDGER_SCHEMAS}
        if self[USED_IDS].inputFiles():
            tables[f"{USED_IDS}.parquet"] = self[USED_IDS]
        write_missing_tables(self.spark, tables, folder, self.identity)

    @cached_property
    def identity(self) -> str:
        """A fingerprint that two ledgers share only if they were loaded from the same files."""
        if self._store is None:
            return uuid.uuid4().hex
        paths = [
            path for table in LEDGER_SCHEMAS for path in table_paths(self._store, table)
        ]
        existing_paths = [
            path for path in paths if (self._store.folder / path).exists()
        ]
        files = list_data_files(self.spark, existing_paths)
        count, digest = files.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
        ).first()
        return f"{count}-{digest}"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._open_table(table)
        return self._tables[table]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"a ledger has no table {name!r}")
        return self[name]


def _check_file_schemas(spark: SparkSession, table: str, paths: list[str]) -> None:
    try:
        actual_schema = spark.read.parquet(*paths).schema
    except AnalysisException as error:
        raise SchemaError(f"table {table} is missing: {error.getMessage()}") from error
    check_schema(table, actual_schema)


def table_paths(store: Store, table: str) -> list[str]:
    """Return the file and folder paths of a ledger table. Some may not exist."""
    base_path = store.folder / f"{table}.parquet"
    committed_paths = store.paths(table)
    base_is_optional = committed_paths or table not in LEDGER_SCHEMAS
    if base_is_optional and (store.was_replaced(table) or not base_path.exists()):
        return committed_paths
    return [str(base_path), *committed_paths]


def compact_appended_rows(store: Store, table: str) -> None:
    """Compact rows appended by commits into `<table>.parquet` so plain Parquet readers see them.

    Only the appended rows are written, and `Ledger.load` reads each exactly once even if compaction
    is interrupted at any step. The commits' own files are retained as history. Does nothing if the
    table is a single file, has been rewritten or is stored elsewhere.
    """
    base_name = f"{table}.parquet"
    base_path = store.folder / base_name
    paths = table_paths(store, table)
    if len(paths) < 2 or paths[0] != str(base_path) or not base_path.is_folder():
        return
    staging_dir = OwnedFolder(store.folder / table, "gathering")
    read_parquet(store.spark, paths[1:], SCHEMAS[table]).write.parquet(str(staging_dir))
    store.link(
        f"{table}-{store.version} staged",
        {table: [base_name, f"{table}/{staging_dir.name}"]},
    )
    staging_dir.hand_files_to(base_path)
    store.link(f"{table}-{store.version} gathered", {table: [base_name]})


def read_all_requests(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read every request ever queued in a ledger folder, whether processed or pending."""
    paths = table_paths(Store(spark, ledger_dir), "ledger_request")
    return read_parquet(spark, paths, SCHEMAS["ledger_request"])


def filter_pending_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Return the requests that no commit has applied, skipped or rejected yet."""
    return requests.join(
        store.read(OUTCOMES, OUTCOME_SCHEMA), "request_id", "left_anti"
    )


def open_writable_store(
    spark: SparkSession, ledger_dir: str, out_dir: str | None
) -> Store:
    """Open a store in `out_dir` for committing changes to the ledger in `ledger_dir`.

    Pass the same folder for both to update a ledger in place. Otherwise `out_dir` becomes a shallow
    clone that references the files in `ledger_dir` without copying or modifying them.
    """
    source = Store(spark, ledger_dir)
    target = Store(spark, resolve_output_folder(spark, out_dir))
    if str(target.folder) != str(source.folder):
        initial_commit = f"opened from {source.folder}"
        if target.version and not target.has_commit(initial_commit):
            raise ValueError(
                f"{target.folder} already holds something other than this ledger"
            )
        paths = {table: table_paths(source, table) for table in _STORED_SCHEMAS}
        target.link(initial_commit, {**paths, OUTCOMES: source.paths(OUTCOMES)})
    return target

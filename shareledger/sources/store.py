"""Parquet tables with atomic multi-table commits, applied exactly once per commit name.

Spark writes each commit's rows to new folders. A small JSON commit log entry then lists those
folders, and only listed folders are read. As a result, an interrupted job leaves the previous table
versions readable, an append writes only its new rows, and no file is ever overwritten. An
application deletes only partitions that it wrote itself, one commit after they were replaced.

    <folder>/_commits/00000000.json
    <folder>/<table>/00000000-<random>/part-*.parquet
    <folder>/<partitioned table>/00000000-<random>/partition=<name>/part-*.parquet

A store supports only one writer at a time.
"""

import copy
import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shareledger.session import run_concurrently
from shareledger.sources.files import Location, OwnedFolder, read_parquet

PARTITION = "partition"

# Per application and store, maps each partition path the application wrote to its parent folder.
_owned_partition_folders = WeakKeyDictionary[
    SparkContext, dict[str, dict[str, OwnedFolder]]
]()


class PartitionWrite(NamedTuple):
    """Rows with a `PARTITION` column, to append after clearing the `replaced` partitions.

    Rows are shuffled by partition before writing, unless `gathered` marks them as already clustered.
    """

    rows: DataFrame
    replaced: Sequence[str]
    gathered: bool = False

    def writer(self) -> DataFrameWriter:
        df = self.rows if self.gathered else self.rows.hint("rebalance", PARTITION)
        return df.write.partitionBy(PARTITION)


class Store:
    """The tables under one folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.version = 0
        self._commits: dict[str, dict] = {}
        self._parts: dict[str, list[str]] = {}
        while (entry_path := self._next_entry()).exists():
            self._take_in(json.loads(entry_path.read_text()))

    def snapshot(self) -> "Store":
        """Return a snapshot of the store that is unaffected by later commits."""
        snapshot = copy.copy(self)
        snapshot._commits, snapshot._parts = dict(self._commits), copy.deepcopy(
            self._parts
        )
        return snapshot

    def has_commit(self, name: str) -> bool:
        return name in self._commits

    def notes(self, name: str) -> dict:
        """Return the metadata recorded with a commit."""
        return self._commits[name].get("notes", {})

    def latest_note(self, key: str, default):
        """Return the most recently committed metadata value for `key`, or `default` if none."""
        commit_notes = (
            entry.get("notes", {}) for entry in reversed(self._commits.values())
        )
        return next((notes[key] for notes in commit_notes if key in notes), default)

    def was_replaced(self, table: str) -> bool:
        """Return whether any commit replaced the table rather than appending to it."""
        return any(table in entry["replaced"] for entry in self._commits.values())

    def paths(self, table: str) -> list[str]:
        """Return a table's Parquet files and folders, or an empty list if it was never written."""
        return [str(self.folder / path) for path in self._parts.get(table, [])]

    def appended_paths(self, table: str) -> list[str]:
        """Return every path appended to a table, even if the table was later replaced."""
        appends = (
            entry for entry in self._commits.values() if table not in entry["replaced"]
        )
        paths = (path for entry in appends for path in entry["added"].get(table, []))
        return [str(self.folder / path) for path in paths]

    def partition_names(self, table: str) -> list[str]:
        """Return the names of a table's non-empty partitions, in order of first appearance."""
        prefix = f"{table}/{PARTITION}="
        non_empty_keys = (key for key, paths in self._parts.items() if paths)
        return [
            key.removeprefix(prefix) for key in non_empty_keys if key.startswith(prefix)
        ]

    def partition_paths(
        self, table: str, names: Sequence[str] | None = None
    ) -> list[str]:
        """Return the folders of a table's named partitions, or of all its partitions by default."""
        names = self.partition_names(table) if names is None else names
        return [
            path for name in names for path in self.paths(f"{table}/{PARTITION}={name}")
        ]

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return read_parquet(self.spark, self.paths(table), schema)

    def read_commit(self, name: str, table: str) -> DataFrame:
        """Read the rows that a single commit wrote to a table."""
        entry = self._commits[name]
        paths = [str(self.folder / path) for path in entry["added"][table]]
        return read_parquet(
            self.spark, paths, StructType.fromJson(entry["schemas"][table])
        )

    def commit(
        self,
        name: str,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        partitions: Mapping[str, PartitionWrite] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Atomically append to and replace tables. Does nothing if `name` is already committed."""
        if self.has_commit(name):
            return
        tables, partitions = {**(append or {}), **(replace or {})}, partitions or {}
        writers = {table: df.write for table, df in tables.items()} | {
            table: change.writer() for table, change in partitions.items()
        }
        out_dirs = {
            table: OwnedFolder(self.folder / table, f"{self.version:08d}")
            for table in writers
        }
        run_concurrently(
            self.spark,
            lambda table: writers[table].parquet(str(out_dirs[table])),
            writers,
        )
        added = {table: [f"{table}/{out_dirs[table].name}"] for table in tables}
        replaced = list(replace or {})
        written_partitions = {}
        # The commit log tracks each partition as a separate table.
        for table, change in partitions.items():
            for child in out_dirs[table].names(f"{PARTITION}=*"):
                added[f"{table}/{child}"] = [
                    path := f"{table}/{out_dirs[table].name}/{child}"
                ]
                written_partitions[path] = out_dirs[table]
            replaced += [
                f"{table}/{PARTITION}={partition}" for partition in change.replaced
            ]
        referenced_paths = {path for paths in self._parts.values() for path in paths}
        self._record(
            name=name,
            added=added,
            replaced=replaced,
            schemas={table: df.schema.jsonValue() for table, df in tables.items()},
            notes=dict(notes or {}),
        )
        owned_by_store = _owned_partition_folders.setdefault(
            self.spark.sparkContext, {}
        )
        owned_partitions = owned_by_store.setdefault(str(self.folder), {})
        for path in owned_partitions.keys() - referenced_paths:
            owned_partitions.pop(path).discard(path.rpartition("/")[2])
        owned_partitions |= written_partitions

    def link(self, name: str, paths: Mapping[str, list[str]]) -> None:
        """Commit tables that reference existing files, without copying them."""
        if not self.has_commit(name):
            self._record(name=name, added=dict(paths), replaced=list(paths))

    def _record(self, **entry) -> None:
        self._next_entry().publish_text(json.dumps(entry))
        self._take_in(entry)

    def _take_in(self, entry: dict) -> None:
        for table in entry["replaced"]:
            self._parts[table] = []
        for table, paths in entry["added"].items():
            self._parts.setdefault(table, []).extend(paths)
        self._commits[entry["name"]] = entry
        self.version += 1

    def _next_entry(self) -> Location:
        return self.folder / f"_commits/{self.version:08d}.json"

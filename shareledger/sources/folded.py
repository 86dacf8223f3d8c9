"""Merge-on-read keyed tables where a batch appends only its changes, regardless of key spread.

Changes are appended as a run of plain Parquet files, and reads merge the runs by key. A new run is
compacted with the most recent runs as long as each is at most twice its accumulated size. Run sizes
therefore at least halve from one to the next: all runs together hold fewer than twice the table's
rows, and a row is rewritten about once each time the table doubles in size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shareledger.sources.files import read_parquet
from shareledger.sources.scratch import materialize
from shareledger.sources.store import PARTITION, PartitionWrite, Store


class AggregateTable:
    """A `Store` table with one row per key. `agg_exprs` defines how each other column is merged."""

    def __init__(
        self,
        store: Store,
        name: str,
        columns: str,
        keys: Sequence[str],
        **agg_exprs: Column,
    ):
        self.store = store
        self.name = name
        self._schema = StructType.fromDDL(columns)
        self._keys = keys
        self._fold = [expr.alias(column) for column, expr in agg_exprs.items()]

    def read(self) -> DataFrame:
        runs = self.store.partition_names(self.name)
        return (
            self._folded(self._rows_in(runs)) if len(runs) > 1 else self._rows_in(runs)
        )

    def add(self, changes: DataFrame) -> dict[str, PartitionWrite]:
        """Prepare a merge for `Store.commit`. `changes` is read once and may have duplicate keys."""
        run_df = materialize(self._folded(changes), self.store.spark)
        if not (run_size := run_df.count()):
            return {}
        existing_runs = self.store.partition_names(self.name)
        runs_to_compact = []
        while (
            existing_runs
            and (previous_size := self._rows_in(existing_runs[-1:]).count())
            <= 2 * run_size
        ):
            runs_to_compact.append(existing_runs.pop())
            run_size += previous_size
        if runs_to_compact:
            run_df = self._folded(run_df.union(self._rows_in(runs_to_compact)))
        partitioned_df = run_df.withColumn(PARTITION, F.lit(self.store.version))
        return {self.name: PartitionWrite(partitioned_df, runs_to_compact)}

    def _rows_in(self, runs: Sequence[str]) -> DataFrame:
        paths = self.store.partition_paths(self.name, runs)
        return read_parquet(self.store.spark, paths, self._schema)

    def _folded(self, df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*self._keys).agg(*self._fold)
        return aggregated_df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._schema]
        )


class UpsertTable:
    """A `Store` table that keeps the latest row for each key."""

    def __init__(self, store: Store, name: str, columns: str, keys: Sequence[str]):
        self.store = store
        self._keys = keys
        self._schema = StructType.fromDDL(columns)
        self._values = StructType(
            [field for field in self._schema if field.name not in keys]
        )
        storage_ddl = StructType([self._schema[key] for key in keys]).toDDL()
        value_type = self._values.simpleString()
        storage_ddl += (
            f", latest struct<revision: int, deleted: boolean, row: {value_type}>"
        )
        self._revisions = AggregateTable(
            store, name, storage_ddl, keys, latest=F.max("latest")
        )

    def read(self) -> DataFrame:
        active_df = self._revisions.read().filter(~F.col("latest.deleted"))
        return active_df.select(*self._keys, "latest.row.*").select(*self._schema.names)

    def upsert(
        self, changes: DataFrame, delete: Column | bool = False
    ) -> dict[str, PartitionWrite]:
        """Prepare an upsert of `changes` for `Store.commit`, deleting keys where `delete` is true."""
        latest = F.struct(
            F.lit(self.store.version), F.lit(delete), F.struct(*self._values.names)
        )
        return self._revisions.add(changes.select(*self._keys, latest.alias("latest")))

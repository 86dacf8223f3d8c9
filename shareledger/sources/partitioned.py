"""Partitioned tables where each batch reads and rewrites only the affected partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shareledger.session import shuffle_parallelism
from shareledger.sources.files import read_parquet
from shareledger.sources.store import PARTITION, PartitionWrite, Store

# Session settings for the number of hash buckets and, for date-partitioned tables, the days per
# partition. They apply only to new folders; an existing folder keeps its original values.
BUCKETS_CONF = "spark.shareledger.buckets"
PARTITION_DAYS_CONF = "spark.shareledger.partitionDays"
_DEFAULT_PARTITION_DAYS = 7


class PartitionedTable:
    """A `Store` Parquet table partitioned by a hash of `bucket_by` and optionally by `day` range."""

    def __init__(
        self,
        store: Store,
        name: str,
        columns: str,
        bucket_by: Sequence[str | Column],
        day: Column | None = None,
    ):
        self.store = store
        self.name = name
        self._schema = StructType.fromDDL(columns)
        conf = store.spark.conf
        days = int(conf.get(PARTITION_DAYS_CONF, str(_DEFAULT_PARTITION_DAYS)))
        # Default to one partition per shuffle task (per year of data for date-partitioned tables).
        default_buckets = math.ceil(
            shuffle_parallelism(store.spark) * (1 if day is None else days / 365)
        )
        commit_name = "layout" if day is None else "layout by date"
        store.commit(
            commit_name,
            notes={
                "buckets": int(conf.get(BUCKETS_CONF, str(default_buckets))),
                "days": days,
            },
        )
        layout = store.notes(commit_name)
        partition_exprs = [F.pmod(F.xxhash64(*bucket_by), F.lit(layout["buckets"]))]
        if day is not None:
            partition_exprs.insert(
                0, day - F.pmod(F.unix_date(day), F.lit(layout["days"]))
            )
        self._partition = F.concat_ws("_", *partition_exprs)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the `PARTITION` column holding each row's partition name."""
        return df.withColumn(PARTITION, self._partition)

    def touched_by(self, df: DataFrame) -> list[str]:
        """Return the partitions affected by `df`. Their count is bounded by buckets times days."""
        return [name for (name,) in df.select(self._partition).distinct().collect()]

    def from_day_of(self, df: DataFrame) -> list[str]:
        """Return the date partitions affected by `df` and all later ones in the same buckets."""
        affected_partitions = sorted(self.touched_by(df), reverse=True)
        earliest_by_bucket = {
            name.partition("_")[2]: name for name in affected_partitions
        }
        return sorted(
            name
            for name in {*affected_partitions, *self.store.partition_names(self.name)}
            if (bucket := name.partition("_")[2]) in earliest_by_bucket
            and name >= earliest_by_bucket[bucket]
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without scanning the rest."""
        return read_parquet(
            self.store.spark,
            self.store.partition_paths(self.name, partitions),
            self._schema,
        )

    def as_partitions(
        self,
        df: DataFrame,
        replaced_partitions: Sequence[str] = (),
        gathered: bool = False,
    ) -> dict[str, PartitionWrite]:
        """Prepare a write for `Store.commit` that clears `replaced_partitions` and appends `df`."""
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._schema]
        )
        return {
            self.name: PartitionWrite(
                self.with_partition(typed_df), replaced_partitions, gathered
            )
        }

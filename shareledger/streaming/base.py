"""Base classes for streaming jobs, providing checkpointing and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shareledger.session import STREAMING_DEFAULTS, apply_defaults
from shareledger.sources.feeds import BATCH_BYTES, read_table_stream, check_append_only
from shareledger.sources.files import Location, read_parquet
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, short_lived_scratch
from shareledger.sources.store import Store


class StreamJob(ABC):
    """A streaming query that writes its output and checkpoint to `out_dir`.

    `ledger` provides the static tables. If `out_dir` holds a checkpoint from an earlier run, the
    job resumes from it.
    """

    # The tables read as streams. Methods take one streaming DataFrame per table, in this order.
    source_tables = ("trade",)

    def __init__(self, ledger: Ledger, out_dir: str):
        self.ledger = ledger
        self.spark = ledger.spark
        self.out_dir = out_dir
        # Namespaces the checkpoints and commits of jobs that run in turn on the same directory.
        self.name = type(self).__name__
        self.query: StreamingQuery | None = None

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query over the input streams and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the job's `query`, passing `trigger` to `DataStreamWriter.trigger`."""
        apply_defaults(self.spark, STREAMING_DEFAULTS)
        writer = self.writer(*streams).option("checkpointLocation", self._checkpoint)
        self.query = (writer.trigger(**trigger) if trigger else writer).start()
        return self.query

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def backfill(
        self, ledger_dir: str, batch_bytes: int | Mapping[str, int] = BATCH_BYTES
    ) -> DataFrame:
        """Run `catch_up` on the unprocessed files of a ledger's `source_tables`.

        Set `batch_bytes` per table to keep feeds of different sizes in sync.
        """
        tables = self.source_tables
        if not isinstance(batch_bytes, Mapping):
            batch_bytes = dict.fromkeys(tables, batch_bytes)
        for table in tables:
            check_append_only(
                self.spark, ledger_dir, table, f"{self._checkpoint}/files/{table}"
            )
        return self.catch_up(
            *[
                read_table_stream(self.spark, ledger_dir, t, batch_bytes[t])
                for t in tables
            ]
        )

    @property
    def _checkpoint(self) -> str:
        return f"{self.out_dir}/checkpoints/{self.name}"


class AppendJob(StreamJob):
    """A `StreamJob` that writes append-only output to Spark's built-in file sink."""

    sink_folder = "notices"

    @abstractmethod
    def rows(self, ledger: Ledger) -> DataFrame:
        """Return the rows to publish, given a ledger whose `source_tables` are streams."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        feeds = dict(zip(self.source_tables, streams, strict=True))
        writer = self.rows(self.ledger.with_tables(**feeds)).writeStream
        return writer.format("parquet").option(
            "path", f"{self.out_dir}/{self.sink_folder}"
        )

    def result(self) -> DataFrame:
        sink = Location(self.spark, self.out_dir) / self.sink_folder
        schema = self.rows(Ledger.of(self.spark)).schema
        return read_parquet(self.spark, [str(sink)] if sink.exists() else [], schema)


class StoreJob(StreamJob):
    """A `StreamJob` that writes each micro-batch as one commit to the `Store` in `out_dir`."""

    # Whether `transform` aggregates, so that Spark keeps state and emits the rows that changed.
    stateful = False

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        self.store = Store(self.spark, out_dir)

    def keep_to(self, rule: str, **settings) -> None:
        """Record a rule's settings on the first run, and raise if a later run changes them.

        Stored results are only valid for their original settings, so new ones need a new directory.
        """
        requested = {name: str(value) for name, value in settings.items()}
        self.store.commit(rule, notes=requested)
        if (stored := self.store.notes(rule)) != requested:
            raise ValueError(f"{self.out_dir} was begun with another {rule}: {stored}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        """Commit one batch of transformed rows to the store under `commit_name`."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream_df).writeStream
        return writer.outputMode("update" if self.stateful else "append").foreachBatch(
            self._take
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            if self.stateful:
                # Spark saves its state when the batch is evaluated. That must happen exactly once,
                # even for an already committed batch that is replayed after a restart.
                batch_df = materialize(batch_df, self.spark)
            if not self.store.has_commit(
                commit_name := f"{self.name}/batch-{batch_id}"
            ):
                self.commit(batch_df, commit_name)

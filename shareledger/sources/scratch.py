"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shareledger.sources.files import Location, ScratchFolder

_scratch_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_active_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shareledger-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a unique path that persists after the run."""
    if out_dir is None:
        out_dir = f"{get_shared_folder(spark)}/shareledger/output-{uuid.uuid4().hex}"
        logging.getLogger(__name__).info("writing to %s", out_dir)
    return str(out_dir)


def _new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    parent = _active_scratch_folder.get() or f"{get_shared_folder(spark)}/shareledger"
    return ScratchFolder(Location(spark, parent))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, deleted no later than application exit."""
    context = spark.sparkContext
    if not _active_scratch_folder.get() and context not in _scratch_folders:
        _scratch_folders[context] = str(_new_scratch_folder(spark))
    return f"{_active_scratch_folder.get() or _scratch_folders[context]}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch tables on exit, so long-running jobs do not fill the disk."""
    folder = _new_scratch_folder(spark)
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.discard()


class IterationScratch:
    """Scratch space for a loop where each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._spark, self._last = spark, None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Keep this iteration's scratch tables and delete the previous iteration's on completion."""
        with _use_scratch_folder(folder := _new_scratch_folder(self._spark)):
            yield
        if self._last:
            self._last.discard()
        self._last = folder


@contextmanager
def _use_scratch_folder(folder: ScratchFolder) -> Iterator[None]:
    token = _active_scratch_folder.set(str(folder))
    try:
        yield
    finally:
        _active_scratch_folder.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `spark` session if given.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the data is broadcast only when it is small.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics collected in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the count of all rows, or of those matching `where`."""
    count_expr = F.count("*") if where is None else F.count(F.when(where, 1))
    materialized_df, metrics = materialize_with_metrics(rows, rows_counted=count_expr)
    return materialized_df, metrics["rows_counted"]

"""Approximate nearest neighbours by inner product, over an inverted multi-index stored in blocks.

Entries are sorted by cell and partitioned into blocks of bounded size; a large cell spans several
blocks. Each query traverses the cells once and is routed only to the blocks containing the cells it
probes, where their entries are reranked exactly (see `rerank`). The number of entries to scan
depends on how clustered the vectors are, so it is calibrated: a sample of queries is answered by
brute force, and the scan budget is set to reach the target recall on that sample.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.llm.arrays import (
    Lists,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
)
from shareledger.llm.frames import bounded_sample, materialize_lookup, configure_session
from shareledger.llm.multi_index import Codebooks
from shareledger.llm.rerank import RERANK_SCHEMA, Vectors, rerank
from shareledger.session import shuffle_parallelism
from shareledger.sources.scratch import materialize, materialize_with_count

_RESULT_SCHEMA = "query_id long, rank int, id long, score double"
_ENTRIES_PER_CELL = 12
# Bounds the codebooks and the array of cell sizes, which are collected and broadcast.
_MAX_CENTROIDS = 1024
# The quantile of vector lengths that determines how many leading components are quantised.
_LENGTH_QUANTILE = 0.99
_MAX_DIMENSION = 4096
_SAMPLE_ELEMENTS = 1 << 23
_BLOCK_ELEMENTS = 1 << 19
_BLOCK_ENTRIES = 8192
_QUERIES_PER_PROBE = 256
_CELL_REQUESTS_PER_BATCH = 1 << 21
# A block whose probes exceed this many bytes is searched by multiple tasks.
_VISIT_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class _CellLayout:
    """Maps cells to blocks. `starts` holds each cell's offset into the entries sorted by cell."""

    codebooks: Codebooks
    dimension: int
    starts: np.ndarray
    block_entries: int

    def block_of(self, cells: np.ndarray, salt: np.ndarray) -> np.ndarray:
        cell_sizes = (self.starts[cells + 1] - self.starts[cells]).astype(np.uint64)
        offset_in_cell = (mix64(salt) % cell_sizes).astype(np.int64)
        return (self.starts[cells] + offset_in_cell) // self.block_entries

    def blocks_of(self, cells: np.ndarray) -> Lists:
        first_blocks = self.starts[cells] // self.block_entries
        block_counts = (
            (self.starts[cells + 1] - 1) // self.block_entries - first_blocks + 1
        )
        return Lists(
            concat_ranges(first_blocks, block_counts), lengths_to_offsets(block_counts)
        )


class NeighbourIndex:
    """An index of all rows of `vectors`, with codebooks fitted to at most `training_rows` of them.

    A row is skipped, as an entry or a query, if its id is null or its vector is null, empty, all
    zeros, or contains a null or non-finite component. Vectors may differ in length, and missing
    components are treated as zeros. An unusually long vector is indexed by its leading components
    and scored on all of them, without padding other vectors to its length. Rows with the same id
    count as one neighbour, with their highest score. Empty input gives no neighbours, and other
    columns are ignored. `block_entries` bounds the load per task and does not affect the result.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector: str = "embedding",
        training_rows: int = 20_000,
        block_entries: int = _BLOCK_ENTRIES,
    ):
        self._spark = vectors.sparkSession
        self._columns = (id_column, vector)
        configure_session(self._spark)
        valid_vectors = _filter_valid_vectors(vectors, *self._columns)
        length = F.size("vector")
        self.size, quantile_length, mean_length = valid_vectors.agg(
            F.count("*"), F.percentile_approx(length, _LENGTH_QUANTILE), F.avg(length)
        ).first()
        if not self.size:
            return
        dimension = min(quantile_length, _MAX_DIMENSION)
        truncated = valid_vectors.withColumn("vector", F.slice("vector", 1, dimension))
        max_sample_rows = min(training_rows, _SAMPLE_ELEMENTS // dimension)
        sample = bounded_sample(truncated, ["id"], self.size, max_sample_rows).toArrow()
        num_centroids = min(
            math.isqrt(self.size // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            Vectors.of(sample["vector"], dimension).heads, num_centroids
        )
        codebooks_bc = self._spark.sparkContext.broadcast(codebooks)

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(
                codebooks_bc.value.cell_of(Vectors.of(batch, dimension).heads)
            )

        entries = materialize(
            valid_vectors.select(
                "*", F.arrow_udf(assign_cells, "long")("vector").alias("cell")
            ).withColumn("spread", F.monotonically_increasing_id())
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        block_entries = max(
            1, min(block_entries, _BLOCK_ELEMENTS // max(dimension, int(mean_length)))
        )
        self._layout = layout_bc = self._spark.sparkContext.broadcast(
            _CellLayout(
                codebooks, dimension, lengths_to_offsets(cell_sizes), block_entries
            )
        )

        def assign_blocks(cells: pa.Array, salt: pa.Array) -> pa.Array:
            return pa.array(layout_bc.value.block_of(cells.to_numpy(), salt.to_numpy()))

        self._blocks = materialize(
            entries.withColumn(
                "block", F.arrow_udf(assign_blocks, "long")("cell", "spread")
            )
            .groupBy("block")
            .agg(
                F.sort_array(F.collect_list(F.struct("cell", "id", "vector"))).alias(
                    "entries"
                )
            )
            .select("block", "entries.id", "entries.cell", "entries.vector")
            .toDF("block", "ids", "cells", "vectors")
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        trial_queries: int = 128,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `id` and `score`.

        `queries` has the same columns as the indexed rows. Entries with the query's own id are
        excluded, and ties go to the lower id. Scores are exact inner products in double precision.
        The scan budget is calibrated to reach `recall` on a sample of `trial_queries` queries.
        """
        valid_queries, num_queries = materialize_with_count(
            _filter_valid_vectors(queries, *self._columns)
        )
        if not (self.size and num_queries):
            return self._spark.createDataFrame([], _RESULT_SCHEMA)
        sample = materialize(
            bounded_sample(valid_queries, ["id"], num_queries, trial_queries)
        )
        scan_budget = max(self._entries_for_recall(sample, k, recall), 2 * k + 1)
        return self._search(valid_queries, k, scan_budget).drop("cell")

    def _entries_for_recall(self, sample: DataFrame, k: int, recall: float) -> int:
        """Return the number of entries to scan per query to reach `recall` on `sample`."""
        ground_truth = self._search(sample, k, self.size).groupBy(
            F.col("query_id").alias("id")
        )
        scan_counts = (
            materialize(
                ground_truth.agg(F.collect_list("cell").alias("cells")).join(
                    sample, "id"
                )
            )
            .repartition(shuffle_parallelism(self._spark))
            .mapInArrow(partial(_count_scanned_entries, self._layout), "entries long")
        )
        scan_budget = scan_counts.agg(F.ceil(F.percentile("entries", recall))).first()[
            0
        ]
        return scan_budget or 1

    def _search(self, queries: DataFrame, k: int, entries: int) -> DataFrame:
        probes = materialize(
            queries.mapInArrow(
                partial(_plan_probes, self._layout, entries),
                "block long, bytes long, query_ids array<long>, queries array<array<double>>, "
                "askers binary, asked binary",
            )
        )
        num_tasks = F.ceil(F.sum("bytes") / _VISIT_BYTES_PER_TASK).alias("tasks")
        tasks_per_block = materialize_lookup(probes.groupBy("block").agg(num_tasks))
        probe_salt = F.pmod(F.xxhash64("query_ids"), "tasks")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
        probes, blocks = (
            df.join(tasks_per_block.toDF("block", "tasks"), "block")
            .select(*df.columns, salt.alias("task"))
            .groupBy("block", "task")
            for df, salt in ((probes, probe_salt), (self._blocks, all_salts))
        )

        def rerank_block(block_probes: pa.Table, block: pa.Table) -> pa.Table:
            return rerank(block_probes, block, k, dimension)

        dimension = self._layout.value.dimension
        candidates = probes.cogroup(blocks).applyInArrow(rerank_block, RERANK_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        # Spark applies this limit before the shuffle, so each task emits only a few rows per query.
        top_k = candidates.withColumn("place", F.dense_rank().over(rank_window)).filter(
            f"place <= {k}"
        )
        return (
            top_k.groupBy("query_id", "id")
            .agg(F.max("score").alias("score"), F.max_by("cell", "score").alias("cell"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "id",
                "score",
                "cell",
            )
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return typed.filter(F.col("id").isNotNull() & is_finite & is_nonzero)


def _count_scanned_entries(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the number of `entries` a query must scan to reach each of its `cells`."""
    layout: _CellLayout = shared.value
    cell_sizes = np.diff(layout.starts).tolist()
    for batch in batches:
        queries = Vectors.of(batch["vector"], layout.dimension).heads
        for query, cells in zip(queries, batch["cells"].to_pylist()):
            traversal, targets, scan_counts, scanned = (
                layout.codebooks.traverse(query),
                set(cells),
                {},
                0,
            )
            while len(scan_counts) < len(targets):
                if (cell := next(traversal)) in targets:
                    scan_counts[cell] = scanned + 1
                scanned += cell_sizes[cell]
            yield pa.record_batch({"entries": [scan_counts[cell] for cell in cells]})


def _plan_probes(
    shared: Broadcast, entries: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block and query chunk, pairing queries (`askers`) with cells (`asked`)."""
    layout: _CellLayout = shared.value
    cell_sizes = np.diff(layout.starts).tolist()
    nonempty_cells = np.flatnonzero(np.diff(layout.starts))

    def select_cells(query: np.ndarray) -> np.ndarray:
        if entries >= layout.starts[-1]:
            return nonempty_cells
        return np.array(layout.codebooks.nearest_cells(query, cell_sizes, entries))

    # Use smaller chunks for larger scans to bound the number of cell requests sorted at once.
    chunk_size = int(
        np.clip(
            _CELL_REQUESTS_PER_BATCH // min(entries, len(nonempty_cells)),
            1,
            _QUERIES_PER_PROBE,
        )
    )
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            query_cells = list(
                map(select_cells, Vectors.of(chunk["vector"], layout.dimension).heads)
            )
            query_indices = np.repeat(
                np.arange(len(query_cells)), list(map(len, query_cells))
            )
            cells = np.concatenate(query_cells)
            blocks = layout.blocks_of(cells)
            order = np.argsort(blocks.values, kind="stable")
            run_starts = np.flatnonzero(is_run_start(blocks.values[order]))
            for run_start, requests in zip(
                run_starts, np.split(blocks.owners[order], run_starts[1:])
            ):
                unique_indices, local_indices = np.unique(
                    query_indices[requests], return_inverse=True
                )
                queries = chunk.take(unique_indices)
                requested_cells = cells[requests].astype(np.uint32)
                yield pa.record_batch(
                    {
                        "block": [blocks.values[order[run_start]]],
                        "bytes": [queries.nbytes + requested_cells.nbytes],
                        "query_ids": pa.ListArray.from_arrays(
                            [0, len(unique_indices)], queries["id"]
                        ),
                        "queries": pa.ListArray.from_arrays(
                            [0, len(unique_indices)], queries["vector"]
                        ),
                        "askers": [local_indices.astype(np.uint16).tobytes()],
                        "asked": [requested_cells.tobytes()],
                    }
                )

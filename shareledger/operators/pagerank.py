"""PageRank by power iteration, with a proven error bound as the convergence criterion.

Nodes are numbered and assigned to blocks round-robin, and the links from one block to another form
a tile of the transition matrix. Each iteration multiplies every tile by its source block's scores
and sums the products by target block. This shuffles a few values per node instead of a row per link.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.operators.keys import assign_keys
from shareledger.session import set_worker_pythonpath
from shareledger.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Iterations between writes to a scratch table. They reuse a single shuffle of the links.
_STEPS_PER_PASS = 6
# Use one tile per core, or more if a tile or a block would otherwise exceed these sizes.
_LINKS_PER_TILE = 12_000_000
_NODES_PER_BLOCK = 4_000_000

# Each binary column is a packed array, with one element per link in a tile or per node in a block.
_TILE_KEY = ["source_block", "target_block"]
_LINKS_SCHEMA = (
    "source_block int, target_block int, sources binary, targets binary, weights binary"
)
_SCORES_SCHEMA = "block int, scores binary, dead_ends binary"
_METRICS_SCHEMA = (
    "score_sum double, stuck double, relative_change double, change_sum double"
)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in `edges` (`source`, `target`).

    Duplicate edges add weight. Scores sum to one, and each has a relative error of at most
    `tolerance`.
    """
    spark = edges.sparkSession
    set_worker_pythonpath(spark)
    links, link_count = materialize_with_count(
        edges.groupBy("source", "target").count()
    )
    nodes, counts = materialize_with_metrics(
        _compute_out_degrees(links),
        nodes=F.count("*"),
        dead_ends=F.count_if(F.col("outgoing") == 0),
    )
    if not counts["nodes"]:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    tile_count = max(
        spark.sparkContext.defaultParallelism, link_count / _LINKS_PER_TILE
    )
    block_count = math.ceil(
        max(math.sqrt(tile_count), counts["nodes"] / _NODES_PER_BLOCK)
    )
    nodes = materialize(_assign_blocks(nodes, counts["nodes"], block_count))
    tiles = materialize(_tiles(links, nodes))
    # Scores average one during iteration. Teleport and dangling-node mass is distributed uniformly.
    scores = (
        nodes.drop("node").groupBy("block").applyInArrow(_init_scores, _SCORES_SCHEMA)
    )
    score_sum = float(counts["nodes"])
    dangling_mass = float(counts["dead_ends"])
    scratch = IterationScratch(spark)
    while True:
        base_score = (score_sum - damping * (score_sum - dangling_mass)) / counts[
            "nodes"
        ]
        for step in range(_STEPS_PER_PASS):
            scores = _run_iteration(
                tiles, scores, block_count, damping, None if step else base_score
            )
        with scratch.next():
            scores, metrics = materialize_with_metrics(
                scores,
                score_sum=F.sum("score_sum"),
                stuck=F.sum("stuck"),
                relative_change=F.max("relative_change"),
                change_sum=F.sum("change_sum"),
            )
        score_sum = metrics["score_sum"]
        dangling_mass = metrics.pop("stuck")
        if _error_bound(damping, base_score, **metrics) <= tolerance:
            break
    return (
        scores.mapInArrow(_unpack_scores, "block int, place int, score double")
        .join(nodes, ["block", "place"])
        .select("node", (F.col("score") / score_sum).alias("score"))
    )


def _error_bound(
    damping: float,
    base_score: float,
    score_sum: float,
    relative_change: float,
    change_sum: float,
) -> float:
    """Return an upper bound on any final score's relative error, given the last iteration's deltas.

    No later iteration changes a score by a greater fraction than the last one did. The total
    remaining change also decays by `damping` per iteration, so it soon falls below that fraction of
    even the minimum score, `base_score`. The last term covers the error in the normalizing sum.
    """
    geometric_sum = 1 / (1 - damping)
    decay_steps = math.log(base_score / score_sum, damping)
    return (
        relative_change * (decay_steps + geometric_sum)
        + change_sum / score_sum * geometric_sum
    )


def _compute_out_degrees(links: DataFrame) -> DataFrame:
    """Return every `node` with its out-degree as `outgoing`."""
    endpoints = links.selectExpr("stack(2, source, count, target, 0L) AS (node, count)")
    return endpoints.groupBy("node").agg(F.sum("count").alias("outgoing"))


def _assign_blocks(nodes: DataFrame, node_count: int, block_count: int) -> DataFrame:
    """Assign each node a `block` and an offset (`place`) within it, both zero-based."""
    return assign_keys(nodes, ["node"], 0, "number", row_count=node_count).selectExpr(
        "node",
        "outgoing",
        f"int((number - 1) % {block_count}) AS block",
        f"int((number - 1) div {block_count}) AS place",
    )


def _tiles(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pack each tile's links into rows, with weights normalized by the source's out-degree."""
    for endpoint in ("source", "target"):
        endpoint_nodes = nodes.toDF(
            endpoint, f"{endpoint}_outgoing", f"{endpoint}_block", f"{endpoint}s"
        )
        links = links.join(endpoint_nodes, endpoint)
    weights = (F.col("count") / F.col("source_outgoing")).alias("weights")
    return links.select(*_TILE_KEY, "sources", "targets", weights).mapInArrow(
        _pack_links, _LINKS_SCHEMA
    )


def _run_iteration(
    tiles: DataFrame,
    scores: DataFrame,
    block_count: int,
    damping: float,
    base_score: float | None,
) -> DataFrame:
    """Propagate scores and add `base_score`, or propagate only the last `change` if it is None.

    Deltas are shuffled in single precision. The rounding error decays like any other error, since
    every pass starts by propagating the full scores.
    """
    value_col, dtype = (
        ("change", np.float32) if base_score is None else ("scores", np.float64)
    )
    is_diagonal = F.col("block") == F.col("to_block")
    replicated_scores = scores.withColumn(
        "to_block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    replicated_scores = replicated_scores.select(
        "block",
        "to_block",
        F.col(value_col).alias("values"),
        *[
            F.when(is_diagonal, F.col(name)).otherwise(b"").alias(name)
            for name in ("scores", "dead_ends")
        ],
    )

    def propagate(links: pa.Table, source_scores: pa.Table) -> pa.Table:
        return _propagate_scores(links, source_scores, dtype)

    def update_scores(contributions: pa.Table) -> pa.Table:
        return _take_in(contributions, dtype, damping, base_score)

    return (
        tiles.groupBy(*_TILE_KEY)
        .cogroup(replicated_scores.groupBy("block", "to_block"))
        .applyInArrow(propagate, f"{_SCORES_SCHEMA}, received binary")
        .groupBy("block")
        .applyInArrow(
            update_scores, f"{_SCORES_SCHEMA}, change binary, {_METRICS_SCHEMA}"
        )
    )


def _pack_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed_cols = ["sources", "targets", "weights"]
    for batch in batches:
        by_tile = pa.table(batch).group_by(_TILE_KEY, use_threads=False)
        tile_lists = by_tile.aggregate([(name, "list") for name in packed_cols])
        arrays = {
            name: [
                entries.values.to_numpy().tobytes()
                for entries in tile_lists[f"{name}_list"]
            ]
            for name in packed_cols
        }
        yield from pa.table(
            {key: tile_lists[key] for key in _TILE_KEY} | arrays
        ).to_batches()


def _unpack_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        scores = np.frombuffer(row["scores"])
        offsets = np.arange(len(scores), dtype=np.int32)
        block = np.full_like(offsets, row["block"])
        yield pa.record_batch({"block": block, "place": offsets, "score": scores})


def _build_block_row(block: int, **values: np.ndarray | bytes | float) -> pa.Table:
    columns = {
        k: [v.tobytes() if isinstance(v, np.ndarray) else v] for k, v in values.items()
    }
    return pa.table({"block": pa.array([block], pa.int32()), **columns})


def _init_scores(nodes: pa.Table) -> pa.Table:
    dangling_mask = nodes.sort_by("place")["outgoing"].to_numpy() == 0
    return _build_block_row(
        nodes["block"][0].as_py(), scores=np.ones(len(nodes)), dead_ends=dangling_mask
    )


def _propagate_scores(
    links: pa.Table, source_scores: pa.Table, dtype: type
) -> pa.Table:
    """Sum the contributions `received` by a tile's targets. Diagonal tiles also forward scores."""
    (source,) = source_scores.to_pylist()
    sources, targets, weights = (
        np.frombuffer(b"".join(links[name].to_pylist()), element_type)
        for name, element_type in (
            ("sources", np.int32),
            ("targets", np.int32),
            ("weights", float),
        )
    )
    received = np.bincount(
        targets, weights * np.frombuffer(source["values"], dtype)[sources]
    )
    block_state = {name: source[name] for name in ("scores", "dead_ends")}
    row = _build_block_row(
        source["to_block"], **block_state, received=received.astype(dtype)
    )
    return row if source["scores"] or len(received) else row.slice(0, 0)


def _take_in(
    contributions: pa.Table, dtype: type, damping: float, base_score: float | None
) -> pa.Table:
    """Aggregate a block's contributions into updated scores, deltas and convergence metrics."""
    previous_scores = np.frombuffer(b"".join(contributions["scores"].to_pylist()))
    dangling_mask = np.frombuffer(
        b"".join(contributions["dead_ends"].to_pylist()), bool
    )
    received = np.zeros_like(previous_scores)
    for packed in contributions["received"]:
        contribution = np.frombuffer(packed.as_py(), dtype)
        received[: len(contribution)] += contribution
    scores = received * damping + (
        previous_scores if base_score is None else base_score
    )
    abs_change = np.abs(scores - previous_scores)
    return _build_block_row(
        contributions["block"][0].as_py(),
        scores=scores,
        dead_ends=dangling_mask,
        change=(scores - previous_scores).astype(np.float32),
        score_sum=scores.sum(),
        stuck=scores[dangling_mask].sum(),
        relative_change=(abs_change / scores).max(),
        change_sum=abs_change.sum(),
    )

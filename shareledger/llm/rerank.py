"""Rerank one block of the nearest-neighbour index by exact inner product with its queries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shareledger.llm.arrays import (
    Lists,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

RERANK_SCHEMA = "query_id long, id long, score double, cell long"


class Vectors(NamedTuple):
    """Vectors split into a zero-padded matrix of leading components and variable-length tails."""

    heads: np.ndarray
    tails: Lists

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, dimension: int) -> "Vectors":
        lists = Lists.of(column)
        starts = lists.offsets[:-1]
        head_len = np.minimum(lists.lengths, dimension)
        heads = np.zeros((len(lists), dimension))
        tail_len = lists.lengths - head_len
        heads[np.arange(dimension) < head_len[:, None]] = lists.values[
            concat_ranges(starts, head_len)
        ]
        return cls(
            heads,
            Lists(
                lists.values[concat_ranges(starts + head_len, tail_len)],
                lengths_to_offsets(tail_len),
            ),
        )


def rerank(
    query_batches: pa.Table, block: pa.Table, k: int, dimension: int
) -> pa.Table:
    """For each query batch, return every query's top `k` entries in the block's probed cells."""
    ids, cells = (block[name][0].values.to_numpy() for name in ("ids", "cells"))
    vectors = Vectors.of(block["vectors"][0].values, dimension)
    num_candidates = k + len(ids) - len(np.unique(ids))
    max_abs = np.abs(vectors.heads).max()
    results = []
    for row in range(len(query_batches)):
        query_ids = query_batches["query_ids"][row].values.to_numpy()
        queries = Vectors.of(query_batches["queries"][row].values, dimension)
        probe_queries = np.frombuffer(query_batches["askers"][row].as_py(), np.uint16)
        probe_cells = np.frombuffer(query_batches["asked"][row].as_py(), np.uint32)

        scores = _score_cells(
            queries.heads, vectors.heads, cells, probe_queries, probe_cells
        )
        scores += (tail_scores := _tail_products(queries.tails, vectors.tails))
        scores[query_ids[:, None] == ids] = -np.inf
        query, entry = _top_k_candidates(
            scores, np.abs(queries.heads).sum(axis=1) * max_abs, num_candidates
        )
        components = zip(queries.heads.T, vectors.heads.T)
        exact_scores = (
            sum(q[query] * v[entry] for q, v in components) + tail_scores[query, entry]
        )

        order = np.lexsort((ids[entry], -exact_scores, query))
        order = order[is_run_start(query[order], ids[entry[order]])]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        columns = [
            query_ids[query[top_k]],
            ids[entry[top_k]],
            exact_scores[top_k],
            cells[entry[top_k]],
        ]
        results.append(pa.table(columns, ["query_id", "id", "score", "cell"]))
    return pa.concat_tables(results).combine_chunks()


def _score_cells(
    queries: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
    probe_queries: np.ndarray,
    probe_cells: np.ndarray,
) -> np.ndarray:
    """Return each query's inner products with entries in its probed cells, and -inf elsewhere."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    order = np.argsort(probe_cells, kind="stable")
    cell_ids, offsets = np.unique(probe_cells[order], return_index=True)
    starts = np.searchsorted(cells, cell_ids)
    ends = np.searchsorted(cells, cell_ids, "right")
    for start, end, query_idx in zip(
        starts, ends, np.split(probe_queries[order].astype(np.intp), offsets[1:])
    ):
        scores[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
    return scores


def _tail_products(queries: Lists, entries: Lists) -> np.ndarray:
    """Return the inner products of the vector tails, or zero where either vector has no tail."""
    shape = (len(queries), len(entries))
    if not (len(queries.values) and len(entries.values)):
        return np.broadcast_to(0.0, shape)
    products = np.zeros(shape)
    positions = concat_ranges(np.zeros(len(entries), np.int64), entries.lengths)
    for query in np.flatnonzero(queries.lengths):
        aligned_query = np.append(queries[query], 0.0).take(positions, mode="clip")
        products[query] = np.bincount(
            entries.owners, entries.values * aligned_query, len(entries)
        )
    return products


def _top_k_candidates(
    scores: np.ndarray, magnitude: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, entry) pairs within rounding tolerance of each query's top `k`.

    The caller rescores these pairs with a fixed summation order, because matrix multiplication may
    round the scores of identical vectors differently and break ties arbitrarily.
    """
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k]
    tolerance = 1e-12 * (magnitude + np.abs(threshold))
    return np.nonzero((scores >= (threshold - tolerance)[:, None]) & (scores > -np.inf))

"""Graph algorithms implemented as iterative joins.

Each runs to convergence regardless of path length, compressing paths as it goes: a chain of length
n takes about log n iterations, or (log n)^2 for strongly connected components. Every iteration is
materialized to a scratch table, so losing an executor costs at most one iteration. Scratch tables
are dropped once they are no longer needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.operators.joins import join_summary, union_all
from shareledger.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each `node` by pointer jumping, given one `parent` per node.

    Both are null for a node whose ancestor chain contains a cycle.
    """
    pointers_df = parents_df.select(
        "node", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")
    ).withColumn("arrived", F.lit(False))
    prev_resolved_count = 0
    scratch = IterationScratch(parents_df.sparkSession)
    while True:
        next_hop_df = pointers_df.toDF(
            "root", "next_root", "next_depth", "next_arrived"
        )
        advanced_df = pointers_df.join(next_hop_df, "root", "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        with scratch.next():
            pointers_df, counts = materialize_with_metrics(
                advanced_df, nodes=F.count("*"), arrived=F.count_if("arrived")
            )
        # Depths are contiguous, so if an iteration resolves no new nodes, no later one will.
        if counts["arrived"] in (counts["nodes"], prev_resolved_count):
            break
        prev_resolved_count = counts["arrived"]
    is_resolved = F.col("arrived")
    return pointers_df.select(
        "node", *[F.when(is_resolved, F.col(c)).alias(c) for c in ("root", "depth")]
    )


def traverse_paths(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes flagged `start` and every `node` reachable from them via `next` pointers.

    `nodes_df` must be acyclic, with one row per node and a null `next` at the end of each path.
    Paths may merge. Each iteration doubles both the jump length and the visited prefix of each
    path, and prunes unvisited nodes that have no incoming pointer.
    """
    has_next = F.col("next").isNotNull()
    is_visited = F.col("known")
    pointers_df = nodes_df.select("node", "next", "start")
    scratch = IterationScratch(nodes_df.sparkSession)
    pointers_df = pointers_df.withColumnRenamed("start", "known")
    while True:
        with scratch.next():
            pointers_df, active_count = materialize_with_count(
                pointers_df, is_visited & has_next
            )
        if not active_count:
            return pointers_df.filter(is_visited).select("node")
        targets_df = (
            pointers_df.filter(has_next).groupBy("next").agg(F.bool_or(is_visited))
        )
        pointers_df = (
            pointers_df.join(targets_df.toDF("node", "reached"), "node", "left")
            .filter(is_visited | F.col("reached").isNotNull())
            .join(
                pointers_df.select("node", "next").toDF("next", "after"), "next", "left"
            )
            .select(
                "node",
                F.col("after").alias("next"),
                (is_visited | F.col("reached")).alias("known"),
            )
        )


def find_ancestors(parents_df: DataFrame) -> DataFrame:
    """Return every `ancestor` of each `node`, excluding itself, given one `parent` per node."""
    ancestors_df = parents_df.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps")
    )
    max_hops = 1
    has_frontier = True
    scratch = IterationScratch(parents_df.sparkSession)
    while has_frontier:
        frontier_df = ancestors_df.filter(F.col("steps") == max_hops).select(
            "node", "ancestor"
        )
        extended_df = (
            frontier_df.toDF("node", "via")
            .join(ancestors_df.withColumnRenamed("node", "via"), "via")
            .select("node", "ancestor", (F.col("steps") + max_hops).alias("steps"))
        )
        max_hops *= 2
        shortest_paths_df = (
            ancestors_df.unionByName(extended_df)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        with scratch.next():
            ancestors_df, has_frontier = materialize_with_count(
                shortest_paths_df, F.col("steps") == max_hops
            )
    return ancestors_df.filter(F.col("node") != F.col("ancestor")).drop("steps")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node id and `size` of its connected component.

    Edges (`source`, `target`) are treated as undirected. Each iteration contracts every node into a
    neighbour chosen by hash, which eliminates a large fraction of the nodes regardless of their ids
    (Bögeholz, Brand and Todor, ICDE 2020).
    """
    mapping_dfs = []
    scratch = IterationScratch(edges_df.sparkSession)
    with scratch.next():
        edges_df, edge_count = materialize_with_count(
            edges_df.select("source", "target")
        )
    while edge_count or not mapping_dfs:
        seed = F.lit(len(mapping_dfs))
        neighbours_df = edges_df.select(
            F.explode(F.array("source", "target")).alias("node"),
            _lower_by_hash(F.col("source"), F.col("target"), seed).alias("neighbour"),
        )
        mapping_df = materialize(
            neighbours_df.groupBy("node").agg(
                F.min_by("neighbour", F.xxhash64(seed, "neighbour")).alias("label")
            )
        )
        mapping_dfs.append(mapping_df)
        contracted_df = (
            _label_endpoints(edges_df, mapping_df)
            .filter(F.col("source_label") != F.col("target_label"))
            .select(
                F.least("source_label", "target_label").alias("source"),
                F.greatest("source_label", "target_label").alias("target"),
            )
            .distinct()
        )
        with scratch.next():
            edges_df, edge_count = materialize_with_count(contracted_df)
    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        labels_df = mapping_df.join(
            labels_df.toDF("label", "final"), "label", "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return _describe_components(materialize(labels_df))


def strong_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` on a directed cycle with its strong component's minimum id and `size`.

    Every node is assigned one upstream and one downstream pivot. Nodes whose two pivots match form
    that pivot's strongly connected component. No component spans nodes with different pivots, so
    edges between such nodes are dropped and the search repeats on the remaining graph.
    """
    component_dfs = [
        edges_df.select(
            F.col("source").alias("node"), F.col("source").alias("label")
        ).limit(0)
    ]
    edges_df, edge_count = _trim_dangling_edges(
        edges_df.select("source", "target").filter("source != target")
    )
    while edge_count:
        pivots_df = _find_pivots(edges_df)
        component_dfs.append(
            pivots_df.filter(_pivots_match("label")).select(
                "node", F.col("label.upstream").alias("label")
            )
        )
        edges_df, edge_count = _trim_dangling_edges(
            _label_endpoints(edges_df, pivots_df)
            .filter(
                (F.col("source_label") == F.col("target_label"))
                & ~_pivots_match("source_label")
            )
            .select("source", "target")
        )
    return _describe_components(materialize(union_all(component_dfs))).filter(
        F.col("size") > 1
    )


def _pivots_match(label_column: str) -> Column:
    return F.col(f"{label_column}.upstream") == F.col(f"{label_column}.downstream")


def _trim_dangling_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges of nodes with zero in- or out-degree until an iteration removes 10% or less."""
    is_shrinking = True
    scratch = IterationScratch(edges_df.sparkSession)
    with scratch.next():
        edges_df, edge_count = materialize_with_count(edges_df)
    while edge_count and is_shrinking:
        internal_nodes_df = (
            edges_df.selectExpr(
                "stack(2, source, true, target, false) AS (node, leaves)"
            )
            .groupBy("node")
            .agg((F.bool_or("leaves") & ~F.bool_and("leaves")).alias("passed"))
            .filter("passed")
        )
        internal_edges_df = _label_endpoints(edges_df, internal_nodes_df).select(
            "source", "target"
        )
        with scratch.next():
            edges_df, new_edge_count = materialize_with_count(internal_edges_df)
        is_shrinking = new_edge_count < 0.9 * edge_count
        edge_count = new_edge_count
    return edges_df, edge_count


def _find_pivots(edges_df: DataFrame) -> DataFrame:
    """Return a `label` per `node` holding its minimum-hash `upstream` and `downstream` nodes."""
    bidirectional_df = union_all(
        [
            edges_df.selectExpr(
                "true AS forward", "source AS teller", "target AS node"
            ),
            edges_df.selectExpr(
                "false AS forward", "target AS teller", "source AS node"
            ),
        ]
    )
    pivots_df = (
        bidirectional_df.select(
            "forward", F.explode(F.array("teller", "node")).alias("node")
        )
        .distinct()
        .withColumn("pivot", F.col("node"))
    )
    changed = True
    scratch = IterationScratch(edges_df.sparkSession)
    while changed:
        # Each node receives messages from its neighbours, itself and, as a shortcut, its pivot.
        shortcuts_df = pivots_df.select(
            "forward", F.explode(F.array("node", "pivot")).alias("teller"), "node"
        )
        senders_df = pivots_df.select("forward", F.col("node").alias("teller"), "pivot")
        messages_df = join_summary(
            bidirectional_df.unionByName(shortcuts_df),
            senders_df,
            ["forward", "teller"],
        )
        updated_df = messages_df.groupBy("forward", "node").agg(
            F.min_by("pivot", F.xxhash64("pivot")).alias("pivot"),
            F.max(F.when(F.col("teller") == F.col("node"), F.col("pivot"))).alias(
                "before"
            ),
        )
        with scratch.next():
            pivots_df, changed = materialize_with_count(
                updated_df, F.col("pivot") != F.col("before")
            )
    return pivots_df.groupBy("node").agg(
        F.struct(
            F.max(F.when(F.col("forward"), F.col("pivot"))).alias("upstream"),
            F.max(F.when(~F.col("forward"), F.col("pivot"))).alias("downstream"),
        ).alias("label")
    )


def _lower_by_hash(left: Column, right: Column, seed: Column) -> Column:
    return F.when(F.xxhash64(seed, left) < F.xxhash64(seed, right), left).otherwise(
        right
    )


def _label_endpoints(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join each edge to the labels of its endpoints, as `source_label` and `target_label`."""
    source_labelled_df = join_summary(
        edges_df, labels_df.toDF("source", "source_label"), "source"
    )
    return join_summary(
        source_labelled_df, labels_df.toDF("target", "target_label"), "target"
    )


def _describe_components(labels_df: DataFrame) -> DataFrame:
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(labels_df, components_df, "label").select(
        "node", "component", "size"
    )

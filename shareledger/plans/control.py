"""Ownership graph reports: parent companies, groups, circular ownership and control.

A stake is a holder's long position divided by the sum of all long positions in the stock, excluding
the issuer's own position and including unregistered holders. Thresholds are compared exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, zero_if_null
from shareledger.operators import graphs
from shareledger.operators.joins import join_summary, union_all
from shareledger.plans.positions import owners
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, materialize_with_count

_CONTROL_KEY = ["controller_id", "company_id"]
_CHAIN_END_KEY = ["direct_holder_id", "company_id", "depth", "echo"]
_UNKNOWN_DEPTH = 2**31 - 1
# Exceeds the floating-point error in a sum of stakes.
_ROUNDING_TOLERANCE = 1e-12


def stakes(ledger: Ledger) -> DataFrame:
    """Return `shares` per `holder_id` and `company_id`, with the company total as `held`."""
    holdings = owners(ledger).select(
        F.col("shareholder_id").alias("holder_id"),
        F.col("issuer_id").alias("company_id"),
        "shares",
    )
    totals = holdings.groupBy("company_id").agg(
        F.sum("shares").cast(SHARE_TOTAL).alias("held")
    )
    return join_summary(holdings, totals, "company_id")


def _has_min_stake(percent: int) -> Column:
    return F.col("shares") * 100 >= F.col("held") * percent


def _has_majority(shares_col: str = "shares") -> Column:
    return F.col(shares_col) * 2 > F.col("held")


def _build_company_edges(ledger: Ledger, condition: Column) -> DataFrame:
    """Build holder (`source`) to issuer (`target`) edges for company stakes meeting `condition`."""
    companies = ledger.company.select(F.col("company_id").alias("holder_id"))
    return (
        stakes(ledger)
        .filter(condition)
        .join(companies, "holder_id")
        .select(F.col("holder_id").alias("source"), F.col("company_id").alias("target"))
    )


def ultimate_parents(ledger: Ledger) -> DataFrame:
    """Return each company's direct and ultimate parent company by majority ownership."""
    parents = materialize(
        _build_company_edges(ledger, _has_majority()).toDF("parent", "node")
    )
    hierarchy = parents.join(graphs.find_roots(parents), "node")
    is_root = F.col("parent").isNull()
    return ledger.company.join(
        hierarchy, F.col("company_id") == F.col("node"), "left"
    ).select(
        "company_id",
        F.col("parent").alias("parent_id"),
        F.when(is_root, F.col("company_id"))
        .otherwise(F.col("root"))
        .alias("ultimate_parent_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        (~is_root & F.col("root").isNull()).alias("circular"),
    )


def cross_holding_groups(ledger: Ledger, min_percent: int = 20) -> DataFrame:
    """Group companies into connected components linked by stakes of at least `min_percent`."""
    components = graphs.connected_components(
        _build_company_edges(ledger, _has_min_stake(min_percent))
    )
    return ledger.company.join(
        components, F.col("company_id") == F.col("node"), "left"
    ).select(
        "company_id",
        F.coalesce("component", "company_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def circular_ownership(ledger: Ledger, min_percent: int = 10) -> DataFrame:
    """Find strongly connected groups of companies linked by stakes of at least `min_percent`."""
    components = graphs.strong_components(
        _build_company_edges(ledger, _has_min_stake(min_percent))
    )
    return components.toDF("company_id", "ring_id", "ring_size")


def joint_company_control(ledger: Ledger) -> DataFrame:
    """Find holders with a majority in a company, including the stakes of companies they control.

    Control is seeded from the transitive closure of direct majorities. Each iteration pools the
    stakes of a controller's companies to find newly controlled ones, and only controllers that
    gained a company continue to the next iteration.
    """
    all_stakes = materialize(stakes(ledger))
    majorities = all_stakes.filter(_has_majority()).select("company_id", "holder_id")
    ancestors = graphs.find_ancestors(majorities.toDF("node", "parent")).select(
        "ancestor", "node"
    )
    control_pairs = ancestors.toDF(*_CONTROL_KEY)
    converged = []
    while True:
        pooled, new_count = materialize_with_count(
            _pool_stakes(all_stakes, control_pairs), F.col("gained")
        )
        if not new_count:
            return union_all([*converged, pooled]).select(
                *_CONTROL_KEY, "direct_shares", "controlled_shares"
            )
        new_pairs = pooled.filter("gained").select(*_CONTROL_KEY)
        active_ids = new_pairs.select("controller_id").distinct()
        converged.append(join_summary(pooled, active_ids, "controller_id", "left_anti"))
        # Add all majority-owned descendants of each new company to save one iteration per edge.
        inherited_pairs = (
            new_pairs.join(ancestors, F.col("company_id") == F.col("ancestor"))
            .select("controller_id", F.col("node").alias("company_id"))
            .filter(F.col("controller_id") != F.col("company_id"))
        )
        active_pairs = join_summary(
            pooled, active_ids, "controller_id", "left_semi"
        ).select(*_CONTROL_KEY)
        control_pairs = materialize(
            active_pairs.unionByName(inherited_pairs).distinct()
        )


def _pool_stakes(all_stakes: DataFrame, control_pairs: DataFrame) -> DataFrame:
    """Find majorities held jointly by a controller and its companies; flag new ones as `gained`."""
    group_members = control_pairs.select(
        "controller_id",
        F.explode(F.array("controller_id", "company_id")).alias("holder_id"),
    ).distinct()
    direct_shares = F.when(
        F.col("holder_id") == F.col("controller_id"), F.col("shares")
    )
    return (
        group_members.join(all_stakes, "holder_id")
        .filter(F.col("controller_id") != F.col("company_id"))
        .groupBy(*_CONTROL_KEY, "held")
        .agg(
            zero_if_null(F.max(direct_shares)).alias("direct_shares"),
            F.sum("shares").cast(SHARE_TOTAL).alias("controlled_shares"),
        )
        .filter(_has_majority("controlled_shares"))
        .join(control_pairs.withColumn("gained", F.lit(False)), _CONTROL_KEY, "left")
        .fillna({"gained": True})
    )


def look_through_ownership(
    ledger: Ledger,
    min_stake: float = 0.25,
    min_link_percent: int = 5,
    max_links: int = 10,
) -> DataFrame:
    """Find people who own at least `min_stake` of a company, directly or through other companies.

    A path has up to `max_links` stakes, each of at least `min_link_percent`, and its weight is
    their product. Paths are never enumerated: each iteration sums their weights per person and
    company, and extends only those that can still contribute to a total of at least `min_stake`.
    """
    weight = F.col("shares").cast("double") / F.col("held").cast("double")
    edges = materialize(
        stakes(ledger)
        .filter(_has_min_stake(min_link_percent))
        .select("holder_id", "company_id", weight.alias("weight"))
    )
    edges = materialize(
        edges.join(_compute_chain_depths(edges, max_links), "company_id")
    )
    person_edges = edges.join(
        ledger.direct_holder, F.col("holder_id") == F.col("direct_holder_id")
    )
    stake_cols = ["direct_stake", "total_stake", "onward"]
    pairs = person_edges.select(
        *_CHAIN_END_KEY, *[F.col("weight").alias(name) for name in stake_cols]
    )
    for _ in range(max_links - 1):
        pairs, active_count = materialize_with_count(
            _prune_candidates(pairs, min_stake), F.col("onward") > 0
        )
        if not active_count:
            break
        path_weight = F.col("onward") * F.col("weight")
        extended_paths = (
            pairs.filter(F.col("onward") > 0)
            .select(
                "direct_holder_id", F.col("company_id").alias("holder_id"), "onward"
            )
            .join(edges, "holder_id")
            .select(
                *_CHAIN_END_KEY,
                path_weight.alias("total_stake"),
                path_weight.alias("onward")
            )
        )
        sums = [zero_if_null(F.sum(name)).alias(name) for name in stake_cols]
        pairs = (
            union_all([pairs.drop("onward"), extended_paths])
            .groupBy(*_CHAIN_END_KEY)
            .agg(*sums)
        )
    return pairs.filter(F.col("total_stake") >= min_stake).select(
        "direct_holder_id", "company_id", "direct_stake", "total_stake"
    )


def _compute_chain_depths(edges: DataFrame, max_links: int) -> DataFrame:
    """Compute each company's `depth` and cycle multiplier (`echo`).

    Depth is the length of the longest path into the company, so it increases along every path. It
    is null once it reaches `max_links`, as happens in or downstream of a cycle. The stakes in a
    company sum to at most 1, so a stake contributes to any other at most its own size times
    `echo`, which accounts for paths that cycle back to the company.
    """
    frontiers = [edges.select("company_id", F.lit(1).alias("depth"))]
    frontier_size = True
    while frontier_size and len(frontiers) < max_links:
        holders = frontiers[-1].select(F.col("company_id").alias("holder_id"))
        frontier = (
            edges.join(holders, "holder_id", "left_semi")
            .select("company_id")
            .distinct()
        )
        frontier, frontier_size = materialize_with_count(
            frontier.withColumn("depth", F.lit(len(frontiers) + 1))
        )
        frontiers.append(frontier)
    depth = F.nullif(F.max("depth"), F.lit(max_links)).alias("depth")
    depths = union_all(frontiers).groupBy("company_id").agg(depth)
    # A path can return to a company only through a holder of unknown depth, and each cycle has at
    # least two edges.
    cycle_weight = F.sum("weight")
    cycle_multipliers = (
        edges.join(
            frontiers[-1].select(F.col("company_id").alias("holder_id")),
            "holder_id",
            "left_semi",
        )
        .groupBy("company_id")
        .agg(
            sum(
                F.pow(cycle_weight, cycles) for cycles in range((max_links + 1) // 2)
            ).alias("echo")
        )
    )
    return depths.join(cycle_multipliers, "company_id", "left").fillna({"echo": 1.0})


def _prune_candidates(pairs: DataFrame, min_stake: float) -> DataFrame:
    """Prune totals that can't reach `min_stake` and `onward` stakes that can't help any do so."""
    threshold = min_stake - _ROUNDING_TOLERANCE
    depth = F.coalesce("depth", F.lit(_UNKNOWN_DEPTH))
    depth_stats = pairs.groupBy("direct_holder_id", depth.alias("level")).agg(
        F.sum(F.col("onward") * F.col("echo")).alias("to_come"),
        F.max("total_stake").alias("best"),
    )
    # Each window partition has only one row per depth.
    person_window = Window.partitionBy("direct_holder_id")
    upper_bounds = (
        depth_stats.withColumn("to_come", F.sum("to_come").over(person_window))
        .filter(F.col("best") + F.col("to_come") >= threshold)
        .groupBy("direct_holder_id")
        .agg(F.max("to_come").alias("to_come"), F.max("level").alias("deepest"))
    )
    may_reach_candidate = (depth < F.col("deepest")) | (
        F.col("deepest") == _UNKNOWN_DEPTH
    )
    should_propagate = (F.col("to_come") >= threshold) | may_reach_candidate
    return (
        join_summary(pairs, upper_bounds, "direct_holder_id")
        .withColumn("onward", F.when(should_propagate, F.col("onward")).otherwise(0.0))
        .filter(
            (F.col("onward") > 0)
            | (F.col("total_stake") + F.col("to_come") >= threshold)
        )
        .select(*pairs.columns)
    )

"""Partition the blocks of the Jaccard join into bounded-size tiles and assign them to tasks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.frames import materialize_lookup
from shareledger.llm.tile_join import Tiles
from shareledger.sources.scratch import materialize

# Fixed cost per set on top of its shingle count, which bounds the number of sets in a tile.
_SET_OVERHEAD = 512
# Skip flags for the `excuse` bitmask. Sets in a block that share a flag need not be compared.
_IN_CORE, _FOLLOWS = 1, 2
_MAX_EARLIER_BLOCKS = 4
_MEMBER_COLUMNS = ["block", "holder", "size", "copies", "shingles", "earlier_blocks"]


class BlockSearch:
    """Finds similar pairs among the sets in `sets_df` that share one of their `blocks`.

    In every similar pair, one set must have a shared block among its first `leading_blocks`.
    """

    def __init__(self, sets_df: DataFrame, percent: int, tile_shingles: int):
        self._percent = percent
        self._members = sets_df.select(
            "*", F.posexplode("blocks").alias("place", "block")
        ).withColumn(
            "earlier_blocks", F.filter("blocks", lambda block: block < F.col("block"))
        )
        total_cost = F.sum(F.size("shingles") + _SET_OVERHEAD)
        self._tiles = F.least(F.ceil(total_cost / tile_shingles), F.count("*")).alias(
            "tiles"
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as `holder`, `other` and `overlap`."""
        schema = "holder long, other long, overlap long"
        return self._tile_by_tile(self._members, F.lit(0), Tiles.pairs, schema)

    def link_counts(self) -> DataFrame:
        """For each matched `holder`, count the similar documents outside its set as `linked`."""
        schema = "holder long, copies long"
        counts_df = self._tile_by_tile(
            self._members, F.lit(0), Tiles.link_counts, schema
        )
        return counts_df.groupBy("holder").agg(F.sum("copies").alias("linked"))

    def connections(self) -> DataFrame:
        """Return (`holder`, `root`) edges that preserve the similarity graph's connected components.

        The first pass compares each tile only with its block's first tile. This connects most of a
        near-duplicate cluster at linear cost, so only the remaining sets need a full comparison.
        """
        tile = F.col("tile")
        last_tile = F.col("tiles") - 1
        block_sizes_df = self._members.groupBy("block").agg(
            self._tiles, F.count("*").alias("sets")
        )
        blocks_df = materialize_lookup(block_sizes_df.filter(F.col("sets") > 1))
        tasks = F.when(tile > 0, F.array(tile)).otherwise(
            F.sequence(F.least(last_tile, F.lit(1)), last_tile)
        )
        assigned_df = (
            self._members.join(blocks_df, "block")
            .withColumn("tile", F.pmod(F.xxhash64("holder"), "tiles"))
            .withColumn("task", F.explode(tasks))
        )
        schema = "holder long, root long"
        first_pass_df = materialize(
            self._run(
                assigned_df,
                Tiles.components_around_core,
                f"{schema}, block long, in_core boolean",
            )
        )
        pending_df = blocks_df.filter(F.col("tiles") > 2)
        if pending_df.isEmpty():
            return first_pass_df.select("holder", "root")

        cores_df = (
            first_pass_df.filter("in_core")
            .select("block", "holder", "in_core")
            .distinct()
        )
        members_df = self._members.join(pending_df, "block", "left_semi").join(
            materialize_lookup(cores_df.join(pending_df, "block", "left_semi")),
            ["block", "holder"],
            "left",
        )
        skip_flags = F.when(F.col("in_core"), _IN_CORE).otherwise(0)
        skip_flags += F.when(
            F.col("place") >= F.col("leading_blocks"), _FOLLOWS
        ).otherwise(0)
        second_pass_df = self._tile_by_tile(
            members_df, skip_flags, Tiles.components, schema
        )
        return first_pass_df.select("holder", "root").union(second_pass_df)

    def _tile_by_tile(
        self,
        members_df: DataFrame,
        skip_flags: Column,
        tile_func: Callable[[Tiles], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `tile_func` within and between a block's tiles, unless both sides share a skip flag."""
        members_df = members_df.withColumn("excuse", skip_flags)
        own_flags = F.col("excuse")
        layouts_df = (
            members_df.groupBy("block", "excuse")
            .agg(self._tiles)
            .groupBy("block")
            .agg(F.collect_list(F.struct("excuse", "tiles")).alias("layout"))
        )
        own_tile_count = F.map_from_entries("layout")[own_flags]
        groups_to_compare = F.filter(
            "layout", lambda group: group.excuse.bitwiseAND(own_flags) == 0
        )
        other_tiles = F.transform(
            groups_to_compare,
            lambda group: F.sequence(
                group.excuse,
                group.tiles * _MAX_EARLIER_BLOCKS - 1,
                F.lit(_MAX_EARLIER_BLOCKS),
            ),
        )
        assigned_df = (
            members_df.join(materialize_lookup(layouts_df), "block")
            .withColumn(
                "tile",
                F.pmod(F.xxhash64("holder"), own_tile_count) * _MAX_EARLIER_BLOCKS
                + own_flags,
            )
            .withColumn("other_tile", F.explode(F.flatten(other_tiles)))
            .withColumn("task", F.sort_array(F.array("tile", "other_tile")))
        )
        return self._run(
            assigned_df, tile_func, schema, F.size(F.array_distinct("task"))
        )

    def _run(
        self,
        assigned_df: DataFrame,
        tile_func: Callable[[Tiles], pa.Table],
        schema: str,
        tiles_needed: Column | int = 1,
    ) -> DataFrame:
        percent = self._percent

        def process_group(members: pa.Table) -> pa.Table:
            # Hashing may leave one tile of a pair empty. Keep one row so that nothing is compared.
            if len(members["tile"].unique()) < members["tiles_needed"][0].as_py():
                members = members[:1]
            return tile_func(Tiles(members, percent))

        projected_df = assigned_df.select(
            *_MEMBER_COLUMNS, "tile", "task", F.lit(tiles_needed).alias("tiles_needed")
        )
        return projected_df.groupBy("block", "task").applyInArrow(process_group, schema)

"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Candidate pairs are never materialized as rows. Shingle sets are shuffled to tasks of bounded load,
which generate the pairs locally:

1. Documents with identical sets are deduplicated to one representative, identified by `holder`.
2. LSH buckets with the same minimum `holder` form a block, so a set is sent to a few blocks rather
   than to each of its buckets. Small blocks share a task, and large ones are split into tiles.
3. The first pass uses only signatures. Only sets with a candidate pair that survives pruning are
   joined with their shingles for exact verification in the second pass.
4. At that point, large clusters of near duplicates are already connected. Only the sets outside a
   large block's main component still need to be compared against its other tiles.
"""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.candidate_pool import CandidatePool
from shareledger.llm.copies import (
    select_representatives,
    document_key,
    keep_representatives,
    min_id_key,
)
from shareledger.llm.frames import materialize_lookup, configure_session, sanitize_text
from shareledger.llm.minhash import Scheme
from shareledger.llm.shingles import shingle_set
from shareledger.operators.graphs import connected_components
from shareledger.session import shuffle_file_cleanup, shuffle_parallelism
from shareledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Fixed load per set, added to its shingle count. This bounds the number of sets per task.
_SET_OVERHEAD = 256
_MEMBER_COLUMNS = ["holder", "label", "signature", "buckets"]


class MinHashDedup:
    """Clusters documents whose sets of `width`-word shingles are at least `percent` similar.

    Every match is verified on the full sets, so there are no false positives. A pair exactly at the
    threshold is missed with at most `miss_probability`, and more similar pairs far less often.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words is
    a single shingle, and long texts are not truncated. A null or empty text has an empty set and
    matches nothing, including other empty texts. The `percent` threshold is inclusive. Every row
    counts as a document, including duplicate rows and rows with a null id. Empty input gives empty
    output, and other columns are ignored. `tile_shingles` bounds the load per task and does not
    affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        width: int = 5,
        percent: int = 75,
        miss_probability: float = 1e-5,
        tile_shingles: int = 400_000,
    ):
        if width < 1:
            raise ValueError("width must be positive")
        configure_session(documents.sparkSession)
        self._scheme = Scheme.for_threshold(percent, miss_probability)
        self._documents = documents
        self._key = document_key(id_column, text)
        self._text = sanitize_text(text)
        self._width = width
        self._tile_shingles = tile_shingles
        self._rows = materialize(
            documents.select(
                self._key.alias("key"),
                self._scheme.sketch(self._text, width).alias("set"),
            ).select("key", "set.*", F.monotonically_increasing_id().alias("holder"))
        )

    def components(self) -> DataFrame:
        """Return each document's `id`, `n_shingles`, `component_id` and `kept` flag.

        `component_id` is the lowest id in the connected component, and rows with that id are kept.
        """
        component_id = F.coalesce("leader.id", "key.id")
        return self._rows.join(self._leaders, "fingerprint", "left").select(
            "key.id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            F.col("key.id").eqNullSafe(component_id).alias("kept"),
        )

    def one_of_each(self) -> DataFrame:
        """Return one row with the lowest id from each component, with its columns unchanged."""
        return keep_representatives(
            self._documents, self._key, self._rows, self._leaders
        )

    @cached_property
    def _leaders(self) -> DataFrame:
        with shuffle_file_cleanup(self._documents.sparkSession):
            distinct_sets = materialize(
                self._rows.filter(F.col("size") > 0)
                .groupBy("fingerprint")
                .agg(
                    min_id_key().alias("key"),
                    F.min("holder").alias("holder"),
                    F.count("*").alias("copies"),
                    *[
                        F.first(name).alias(name)
                        for name in ("size", "signature", "buckets")
                    ],
                )
            )
            return select_representatives(distinct_sets, self._labels(distinct_sets))

    def _labels(self, sets: DataFrame) -> DataFrame:
        """Return the `component` of each set that has a match, with its `holder` as `node`."""
        members, metrics = materialize_with_metrics(
            _assign_blocks(sets), load=F.sum("load")
        )
        # Small blocks are hashed to tasks, so aim for half capacity on average to allow for skew.
        num_shared_tasks = 2 * (metrics["load"] or 0) // self._tile_shingles
        num_shared_tasks += shuffle_parallelism(sets.sparkSession)
        blocks = materialize_lookup(
            members.groupBy("block").agg(self._tiles().alias("tiles"))
        )
        members = members.join(blocks, "block")
        is_tiled = F.col("tiles") > 1
        task_id = F.when(
            is_tiled, F.xxhash64("block", _assign_tile(F.col("tiles")))
        ).otherwise(F.pmod(F.xxhash64("block"), F.lit(num_shared_tasks)))
        candidates, _ = self._plausible(
            members.withColumn("label", F.col("holder")), task_id
        )
        required_ids = candidates.select("holder").union(
            members.filter(is_tiled).select("holder")
        )
        shingles = self._shingles_of(sets.join(required_ids, "holder", "left_semi"))
        labels = connected_components(self._connections(candidates, shingles)).drop(
            "size"
        )
        if blocks.filter(is_tiled).isEmpty():
            return labels
        return self._across_tiles(
            members.filter(is_tiled), materialize(labels), shingles
        )

    def _across_tiles(
        self, members: DataFrame, labels: DataFrame, shingles: DataFrame
    ) -> DataFrame:
        """Update `labels` by comparing sets outside a block's main component to the whole block."""
        labelled = materialize(
            members.join(labels.toDF("holder", "label"), "holder", "left").withColumn(
                "label", F.coalesce("label", "holder")
            )
        )
        component_loads = labelled.groupBy("block", "label").agg(
            F.sum("load").alias("load")
        )
        layouts = component_loads.groupBy("block").agg(
            F.max(F.struct("load", "label")).label.alias("main_label"),
            F.ceil(F.max("load") / self._tile_shingles).alias("inner"),
            F.ceil((F.sum("load") - F.max("load")) / self._tile_shingles).alias(
                "outer"
            ),
        )
        inner = F.col("inner")
        outer = F.col("outer")
        is_main = F.expr("label = main_label")
        tile = F.when(is_main, outer + _assign_tile(inner)).otherwise(
            _assign_tile(outer)
        )
        tiles_to_compare = F.sequence(
            F.lit(0), F.when(is_main, outer).otherwise(outer + inner) - 1
        )
        replicated = labelled.join(
            materialize_lookup(layouts.filter(outer > 0)), "block"
        ).select("*", tile.alias("tile"), F.explode(tiles_to_compare).alias("other"))
        task_id = F.xxhash64(
            "block", F.least("tile", "other"), F.greatest("tile", "other")
        )
        candidates, count = self._plausible(replicated, task_id)
        if not count:
            return labels
        edges, count = materialize_with_count(self._connections(candidates, shingles))
        if not count:
            return labels
        merged = connected_components(edges).drop("size")
        relabelled = labels.join(
            merged.toDF("component", "merged"), "component", "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
        return relabelled.union(merged).distinct()

    def _tiles(self) -> Column:
        return F.least(F.ceil(F.sum("load") / self._tile_shingles), F.count("*"))

    def _plausible(self, members: DataFrame, task_id: Column) -> tuple[DataFrame, int]:
        """Return each task's members with a pair that survives pruning, and the total row count."""
        scheme = self._scheme

        def prune(pool: pa.Table) -> pa.Table:
            return CandidatePool(pool, scheme).plausible()

        assigned = members.select(task_id.alias("task"), *_MEMBER_COLUMNS)
        return materialize_with_count(
            assigned.groupBy("task").applyInArrow(prune, assigned.schema)
        )

    def _shingles_of(self, sets: DataFrame) -> DataFrame:
        """Recompute `shingles` from the source text, only for each `holder` in `sets`."""
        texts = self._documents.select(self._key.alias("key"), self._text.alias("text"))
        selected = texts.join(
            materialize_lookup(sets.select("key", "holder")), "key"
        ).drop("key")
        return materialize(
            selected.dropDuplicates(["holder"]).select(
                "holder", shingle_set(F.col("text"), self._width).alias("shingles")
            )
        )

    def _connections(self, candidates: DataFrame, shingles: DataFrame) -> DataFrame:
        scheme = self._scheme

        def verify(pool: pa.Table) -> pa.Table:
            return CandidatePool(pool, scheme).connections()

        pools = candidates.join(shingles, "holder").groupBy("task")
        return pools.applyInArrow(verify, "source long, target long")


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Return one row per `holder` and `block`, with the `buckets` shared with other sets there."""
    banded = sets.select("holder", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("holder").alias("block"), F.max("holder").alias("last"))
        .filter(F.col("block") != F.col("last"))
    )
    signatures = sets.select(
        "holder", "signature", (F.col("size") + _SET_OVERHEAD).alias("load")
    )
    return (
        banded.join(materialize_lookup(shared_buckets.drop("last")), "bucket")
        .groupBy("holder", "block")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(signatures, "holder")
    )


def _assign_tile(num_tiles: Column) -> Column:
    """Hash each set to a tile, salted by block so that large clusters connect sooner."""
    return F.pmod(F.xxhash64("block", "holder"), num_tiles)

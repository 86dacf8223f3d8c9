"""Mix sources to target weights without sorting documents, using only built-in Spark functions.

A source's target consists of some full passes plus a remainder. The remainder is sampled from the
documents whose hash is below a threshold. A histogram of sizes by source and hash prefix locates
the bucket containing that threshold; only that bucket is aggregated again, by the next bits, until
it contains one document. All budgets use the same hash, so a smaller mix is always a subset of a
larger one.

Skewed sources are pre-aggregated before each shuffle, and each window partition holds at most one
histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.llm.frames import (
    join_lookup,
    materialize_lookup,
    configure_session,
    unique_column_name,
)
from shareledger.llm.words import word_count
from shareledger.operators.joins import union_all
from shareledger.operators.keys import assign_keys
from shareledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_HASH_BITS = 60
_BUCKET_BITS = 12


class Corpus:
    """Word counts per document and per source, used to plan mixes.

    A null or empty text has size 0, and long texts are not truncated. Documents with a null source
    are treated as a separate source. Rows with the same id, or a null id, have the same hash, so
    within a source they are all sampled the same number of times. Empty input gives an empty plan.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        configure_session(documents.sparkSession)
        self._documents = documents
        self._id = F.col(id_column)
        self._source = F.col(source).cast("string")
        self.sizes = materialize(
            documents.select(
                self._id.alias("id"),
                self._source.alias("source"),
                word_count(F.col(text)).alias("size"),
            )
        )
        self.sources, self._source_count = materialize_with_count(
            self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def weights_in_turn(self, weights: Sequence[float]) -> DataFrame:
        """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
        sources = self.sources.select("source", F.isnull("source").alias("unnamed"))
        numbered = assign_keys(
            sources, ["unnamed", "source"], -1, "place", row_count=self._source_count
        )
        weight_index = (F.col("place") % len(weights)).cast("int")
        return numbered.select(
            "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
        )

    def plan(
        self, weights: DataFrame, budgets: Sequence[float] = (1.0,), max_passes: int = 3
    ) -> DataFrame:
        """Return `source_size`, `target`, full `passes` and hash `threshold` by budget and source.

        A budget is a fraction of the total word count, split across sources by `weights`; a source
        without a positive weight gets nothing. Each target is capped at `max_passes` times the
        source size, and the excess is redistributed to the other sources by weight. The sampled
        word count differs from the target by at most half a document.
        """
        targets = [
            self._targets(weights, budget, max_passes)
            for budget in sorted(set(budgets))
        ]
        passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remaining = F.col("target") - passes * F.col("source_size")
        state = union_all(targets).withColumns(
            {
                "passes": passes,
                "threshold": F.lit(0).cast("long"),
                "wanted": remaining,
                "settled": remaining <= 0,
            }
        )
        for bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
            state, num_unresolved = materialize_with_count(
                self._refine(state, bits), ~F.col("settled")
            )
            if not num_unresolved:
                break
        return state.drop("wanted", "settled")

    def allocation(self, plan: DataFrame) -> DataFrame:
        """Return `id`, `source`, `size`, the plan fields and `copies` per document and budget."""
        planned = join_lookup(
            self.sizes, F.col("source"), _build_source_lookup(plan), "plan"
        )
        copies = _num_copies(F.col("id"), F.col("plan"))
        return planned.select("id", "source", "size", "plan.*", copies.alias("copies"))

    def mix(self, plan: DataFrame) -> DataFrame:
        """Resample the documents according to a single-budget `plan`, with columns unchanged."""
        plan_column = unique_column_name(self._documents, "_plan")
        planned = join_lookup(
            self._documents, self._source, _build_source_lookup(plan), plan_column
        )
        repeats = F.array_repeat(
            F.lit(True), _num_copies(self._id, F.col(plan_column)).cast("int")
        )
        return planned.withColumn(plan_column, F.explode(repeats)).drop(plan_column)

    def _targets(self, weights: DataFrame, budget: float, max_passes: int) -> DataFrame:
        weight = F.col("weight")
        cap = F.col("source_size") * max_passes
        source_weights = weights.groupBy(F.col("source").alias("weighed")).agg(
            F.sum(weight).alias("weight")
        )
        weighted_sources, totals = materialize_with_metrics(
            self.sources.join(
                source_weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
            ).select(
                "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
            ),
            words=F.sum("source_size"),
            weight=F.sum(weight),
        )
        word_budget = budget * (totals["words"] or 0)
        scale = 0.0
        capped_words = 0
        uncapped_weight = totals["weight"]
        # Water-filling: redistributing the excess of capped sources may push others to their cap.
        while (
            uncapped_weight
            and (new_scale := (word_budget - capped_words) / uncapped_weight) > scale
        ):
            scale = new_scale
            is_capped = cap <= weight * scale
            capped_words, uncapped_weight = weighted_sources.agg(
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
        return weighted_sources.select(
            F.lit(float(budget)).alias("budget"),
            "source",
            "source_size",
            F.least(cap.cast("double"), weight * scale).alias("target"),
        )

    def _refine(self, state: DataFrame, bits: int) -> DataFrame:
        """Run one histogram pass on each unresolved threshold, whose lowest `bits` are unknown.

        The `wanted` column is the number of words still to sample at or above the threshold.
        """
        doc_hash = _sampling_hash(F.col("id"))
        remaining = F.col("wanted")
        boundaries = materialize_lookup(
            state.filter(~F.col("settled")).select(
                "budget", F.col("source").alias("searched"), "threshold", "wanted"
            )
        )
        join_condition = F.col("source").eqNullSafe(F.col("searched")) & (
            F.shiftright(doc_hash, bits) == F.shiftright("threshold", bits)
        )
        histogram = (
            self.sizes.filter(F.col("size") > 0)
            .join(boundaries, join_condition)
            .groupBy(
                "budget",
                "searched",
                "wanted",
                F.shiftright(doc_hash, bits - _BUCKET_BITS),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min(doc_hash).alias("low"),
                F.max(doc_hash).alias("high"),
            )
        )
        running_total = F.sum("words").over(
            Window.partitionBy("budget", "searched").orderBy("low")
        )
        has_single_hash = F.col("low") == F.col("high")
        # Include the boundary document unless excluding it gets closer to the target.
        include_boundary = has_single_hash & (2 * remaining >= F.col("words"))
        refined = (
            histogram.withColumn("wanted", remaining - (running_total - F.col("words")))
            .filter((remaining > 0) & (remaining <= F.col("words")))
            .select(
                F.struct("budget", F.col("searched").alias("source")).alias("key"),
                F.struct(
                    (F.col("low") + include_boundary.cast("long")).alias("threshold"),
                    "wanted",
                    has_single_hash.alias("settled"),
                ).alias("step"),
            )
        )
        updates = {
            c: F.coalesce(F.col("step")[c], c)
            for c in ("threshold", "wanted", "settled")
        }
        joined = state.join(
            refined, F.struct("budget", "source") == F.col("key"), "left"
        )
        return joined.withColumns(updates).select(*state.columns)


def _build_source_lookup(plan: DataFrame) -> DataFrame:
    fields = F.struct("budget", "source_size", "target", "passes", "threshold")
    return plan.select(F.col("source").alias("key"), fields.alias("value"))


def _sampling_hash(document_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(document_id, F.lit("mix")), 64 - _HASH_BITS)


def _num_copies(document_id: Column, plan: Column) -> Column:
    return plan.passes + (_sampling_hash(document_id) < plan.threshold).cast("long")

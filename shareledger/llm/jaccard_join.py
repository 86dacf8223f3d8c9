"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Candidate pairs come from count-vector R-trees and are then verified. A single tree over the corpus
would not fit in one task and would prune poorly in hundreds of dimensions, so Spark first uses
blocking to group the sets that need comparing. None of these steps drops a matching pair:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A shingle unique to one document cannot contribute to an overlap, so such shingles are only
   counted. Sets with too few shared shingles are filtered out.
3. Prefix filtering: with shingles ordered by frequency, two matching sets must share one of their
   rarest. A set is assigned to a block for each of those, and shingles with the same first
   containing document share a block.
4. Large blocks are split into tiles of bounded size, and each task probes one tile's tree with
   another tile.

Finding components takes near-linear time on a large cluster of near duplicates. Counting or listing
the cluster's matching pairs cannot.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.block_search import BlockSearch
from shareledger.llm.copies import (
    select_representatives,
    document_key,
    keep_representatives,
    min_id_key,
)
from shareledger.llm.frames import configure_session, sanitize_text
from shareledger.llm.shared_shingles import count_shingles
from shareledger.operators.graphs import connected_components
from shareledger.session import shuffle_file_cleanup, retry_on_shuffle_mismatch
from shareledger.sources.scratch import materialize


class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have Jaccard similarity >= `percent`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Text with fewer than `width` words
    forms a single shingle, and long text is not truncated. Null or empty text has an empty set and
    matches nothing, not even other empty text. The `percent` threshold is inclusive. Every row is
    a document, including duplicate rows and rows with a null id. Empty input returns empty output,
    and other columns are ignored. `tile_shingles` limits the work per task and does not affect
    results.
    """

    def __init__(
        self,
        documents_df: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        width: int = 5,
        percent: int = 75,
        tile_shingles: int = 600_000,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        configure_session(spark := documents_df.sparkSession)
        self._documents = documents_df
        self._key = document_key(id_column, text)
        self._percent = percent
        self._tile_shingles = tile_shingles
        texts_df = documents_df.select(
            self._key.alias("key"), sanitize_text(text).alias("text")
        )
        with shuffle_file_cleanup(spark), retry_on_shuffle_mismatch(spark):
            self._rows, self._sharing = count_shingles(texts_df, width, percent)
        self._sets = materialize(
            self._rows.filter(F.col("size") > 0)
            .groupBy("fingerprint", "size")
            .agg(
                F.count("*").alias("copies"),
                min_id_key().alias("key"),
                F.min("holder").alias("holder"),
            )
        )

    def components(self, count_links: bool = False) -> DataFrame:
        """Return each document's `id`, `n_shingles` and `component_id`.

        `component_id` is the lowest id in the connected component. `count_links` adds `n_links`,
        the number of other documents it matches directly, including exact duplicates.
        """
        joined_df = self._rows.join(self._leaders, "fingerprint", "left")
        columns = [
            F.col("key.id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("leader.id", "key.id").alias("component_id"),
        ]
        if count_links:
            n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
            counts_df = self._sets.join(self._search.link_counts(), "holder", "left")
            joined_df = joined_df.join(
                counts_df.select("fingerprint", n_links.alias("n")),
                "fingerprint",
                "left",
            )
            columns.append(F.coalesce("n", F.lit(0)).alias("n_links"))
        return joined_df.select(*columns)

    def one_of_each(self) -> DataFrame:
        """Deduplicate to one row with the lowest id per component, leaving columns unchanged."""
        return keep_representatives(
            self._documents, self._key, self._rows, self._leaders
        )

    def membership(self) -> DataFrame:
        """Map each document's `id` to its `representative`, the lowest id with the same set."""
        sets_df = self._sets.select("fingerprint", F.col("key.id").alias("lowest"))
        return self._rows.join(sets_df, "fingerprint", "left").select(
            "key.id", F.coalesce("lowest", "key.id").alias("representative")
        )

    def pairs(self) -> DataFrame:
        """Return matching representative pairs: the lower `id`, `other_id`, `overlap`, `union`."""
        vertices_df = self._sets.select("holder", F.struct("key.id", "size"))
        pairs_df = self._search.pairs().join(vertices_df.toDF("holder", "a"), "holder")
        pairs_df = pairs_df.join(vertices_df.toDF("other", "b"), "other")
        return pairs_df.select(
            F.least("a", "b").id.alias("id"),
            F.greatest("a", "b").id.alias("other_id"),
            "overlap",
            (F.col("a.size") + F.col("b.size") - F.col("overlap")).alias("union"),
        )

    @cached_property
    def _search(self) -> BlockSearch:
        """The block search over candidate sets, each with its shared `shingles` and `blocks`."""
        candidates_df = self._sharing.select(
            "holder",
            "size",
            "shingles",
            _blocks(self._percent, 100).alias("blocks"),
            # Matching an equal or larger set requires more overlap, so a shorter prefix suffices.
            F.size(_blocks(2 * self._percent, 100 + self._percent)).alias(
                "leading_blocks"
            ),
        ).join(self._sets.select("holder", "copies"), "holder")
        with shuffle_file_cleanup(self._documents.sparkSession):
            return BlockSearch(
                materialize(candidates_df), self._percent, self._tile_shingles
            )

    @cached_property
    def _leaders(self) -> DataFrame:
        """The component representative's key (`leader`) per matched or duplicated `fingerprint`."""
        with shuffle_file_cleanup(self._documents.sparkSession):
            labels_df = connected_components(
                self._search.connections().toDF("source", "target")
            )
            return select_representatives(self._sets, labels_df)


def _blocks(numerator: int, denominator: int) -> Column:
    """Return the blocking keys for a set's prefix of rarest shingles.

    Any overlap covering at least `numerator / denominator` of the set includes a prefix shingle.
    """
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    prefix_length = F.greatest(F.size("shingles") - min_overlap + 1, F.lit(0)).cast(
        "int"
    )
    return F.array_distinct(F.slice("first_holders", 1, prefix_length))

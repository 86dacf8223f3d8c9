"""Extract the main text of web pages, removing menus, sidebars, notices, ads, forms and comments.

Boosted trees predict the log-odds that each DOM node's subtree contains main text. Classifying
nodes independently could keep a paragraph while dropping its enclosing comment thread, so a page's
nodes are decoded jointly, as the highest-scoring set in which every kept node has a kept parent.

Extraction is a narrow transformation and requires no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.arrays import is_run_start
from shareledger.llm.boosting import BoostedTrees
from shareledger.llm.dom import Forest, NodeKind
from shareledger.llm.frames import bounded_sample, configure_session, sanitize_text
from shareledger.llm.hints import Hint
from shareledger.llm.node_features import node_features
from shareledger.llm.page_layouts import generate_labelled_pages

_TRAINING_PAGES = 2500


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    @classmethod
    def train(cls, pages: Iterable[str]) -> "Extractor":
        """Train on pages that label main text with `data-main="1"` and exclusions with `"0"`."""
        forest = Forest.parse(pages)
        is_main, is_excluded = (
            forest.above(forest.hints & int(label) > 0) > 0
            for label in (Hint.LABELLED_MAIN, Hint.LABELLED_OTHER)
        )
        has_main_text = forest.below(forest.chars * (is_main & ~is_excluded)) > 0
        if not has_main_text.any():
            raise ValueError("no page has text that is marked as main")
        return cls(BoostedTrees.fit(node_features(forest), has_main_text))

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        html: str = "html",
        training_rows: int = _TRAINING_PAGES
    ) -> "Extractor":
        """Train on a sample of at most `training_rows` pages from a DataFrame."""
        pages_df = labelled_df.select(sanitize_text(html).alias("html"))
        sample_df = bounded_sample(pages_df, ["html"], pages_df.count(), training_rows)
        return cls.train(row.html for row in sample_df.collect())

    @classmethod
    @cache
    def for_common_layouts(cls, training_rows: int = _TRAINING_PAGES) -> "Extractor":
        """Train on `training_rows` synthetic pages. The resulting model is deterministic."""
        return cls.train(generate_labelled_pages(training_rows))

    def main_text(self, html: Column | str) -> Column:
        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(self.texts_of(pages.to_pylist()), pa.string())

        return F.arrow_udf(extract_batch, "string")(sanitize_text(html))

    def texts_of(self, pages: list[str]) -> list[str]:
        if not pages:
            return []
        forest = Forest.parse(pages)
        keep_mask = decode(forest, self.trees.log_odds(node_features(forest)))
        text_nodes = np.flatnonzero(keep_mask & (forest.kind == NodeKind.TEXT))
        page_starts = np.searchsorted(forest.page[text_nodes], np.arange(1, len(pages)))
        texts = forest.texts[text_nodes]
        needs_space = np.diff(np.cumsum(forest.spaced)[text_nodes], prepend=0) > 0
        texts[needs_space] = " " + texts[needs_space]
        return [
            "".join(page_texts).lstrip(" ")
            for page_texts in np.split(texts, page_starts)
        ]


def extract_main_text(
    pages_df: DataFrame,
    extractor: Extractor | None = None,
    *,
    html: str = "html",
    into: str = "text"
) -> DataFrame:
    """Add column `into` with each page's main text blocks in document order, joined by a space.

    Character references are decoded, and ASCII whitespace within a block is collapsed to one space.
    A page that is null, empty or has no main text yields an empty string. Long, deeply nested and
    malformed pages are parsed in full: an unclosed element ends with its parent, except that a
    script or style consumes the rest of the page, as in a browser. A subtree with a net score of
    zero is dropped. Pages are processed independently, so duplicate rows get the same text, and
    empty input returns empty output. All other columns pass through, except an existing column
    named `into`, which is replaced.
    """
    configure_session(pages_df.sparkSession)
    return pages_df.withColumn(
        into, (extractor or Extractor.for_common_layouts()).main_text(html)
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds while keeping every kept node's parent.

    Each node's log-odds are weighted by the number of text nodes in its subtree, so that paragraphs
    cannot outweigh their container by count alone.
    """
    gain = log_odds.astype(float) * forest.below(forest.kind == NodeKind.TEXT)
    deepest_first = np.argsort(-forest.depth, kind="stable")
    levels = np.split(
        deepest_first, np.flatnonzero(is_run_start(forest.depth[deepest_first]))[1:]
    )
    for level in levels[:-1]:
        np.add.at(gain, forest.parent[level], np.maximum(gain[level], 0))
    return forest.above(gain <= 0) == 0

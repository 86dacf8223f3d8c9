"""Language-independent DOM node features for the main-text extraction model."""

import numpy as np

from shareledger.llm.arrays import lengths_to_offsets
from shareledger.llm.dom import Forest, NodeKind
from shareledger.llm.hints import Hint

# An element marked as boilerplate is treated as a wrapper if it contains at least this fraction of
# the text as well as the title or, on pages without a title, the content.
_WRAPPER_SHARE = 0.5
# The weight of text inside boilerplate when finding the densest container.
_BOILERPLATE_DISCOUNT = 0.001


def node_features(forest: Forest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    view = _ForestView(forest)
    groups = (view.attributes(), view.density(), view.siblings(), view.place())
    return np.array([feature for group in groups for feature in group], np.float32)


class _ForestView:
    def __init__(self, forest: Forest):
        self.forest = forest
        self.index = np.arange(len(forest))
        self.page = forest.page
        self.roots = np.flatnonzero(forest.kind == NodeKind.PAGE)
        self.root = self.roots[self.page]
        self.is_text = forest.kind == NodeKind.TEXT
        self.children = np.bincount(
            forest.parent[self.index != self.root], minlength=len(forest)
        )
        # Text that makes up its whole element, apart from inline nodes, uses that element's
        # features. Its group is the nearest ancestor that is not just a plain wrapper box.
        text_counts, inline_counts = (
            np.bincount(forest.parent, self._is(kind), len(forest))
            for kind in (NodeKind.TEXT, NodeKind.INLINE)
        )
        is_one_line = (self.children == text_counts + inline_counts) & (
            text_counts <= inline_counts + 1
        )
        is_element_text = self.is_text & is_one_line[forest.parent]
        self.element = np.where(is_element_text, forest.parent, self.index)
        self.container = forest.parent[self.element]
        self.group = self._beyond_bare_boxes()[self.container]

        self.chars, self.blocks = forest.below(forest.chars), forest.below(self.is_text)
        self.link_density = _safe_ratio(forest.below(forest.link_chars), self.chars)
        self.own_prose = forest.chars - forest.link_chars
        self.prose = forest.below(self.own_prose)
        self.has_title = forest.below(forest.kind == NodeKind.TITLE) > 0

        # Heading ids are link anchors, so they are ignored as boilerplate hints.
        is_boilerplate = self._hinted(Hint.FURNITURE_ID) & ~self._is(
            NodeKind.TITLE, NodeKind.HEADING
        )
        is_boilerplate |= self._hinted(Hint.FURNITURE) | self._is(NodeKind.FURNITURE)
        self.named_furniture = is_boilerplate | self._is(
            NodeKind.FORM, NodeKind.CONTROL
        )
        is_content = self._is(NodeKind.ARTICLE) | self._hinted(Hint.CONTENT)
        is_content &= ~self.named_furniture
        self.dominant = is_dominant = (
            self.prose >= _WRAPPER_SHARE * self.prose[self.root]
        )
        has_content = forest.below(is_content & is_dominant) > 0
        has_content |= self._is(NodeKind.FORM) & (
            forest.below(is_boilerplate | self._is(NodeKind.LIST)) > 0
        )
        is_wrapper = is_dominant & np.where(
            self.has_title[self.root], self.has_title, has_content
        )
        is_wrapper |= (
            forest.below(
                self._is(NodeKind.MAIN) | self._is(NodeKind.ARTICLE) & self.has_title
            )
            > 0
        )
        self.in_furniture = forest.above(self.named_furniture & ~is_wrapper) > 0
        self.in_furniture |= forest.above(self._hinted(Hint.HIDDEN)) > 0
        self.clear_prose = forest.below(self.own_prose * ~self.in_furniture)

    def attributes(self) -> list[np.ndarray]:
        """Return tag and attribute-token features of each node, its ancestors and descendants."""
        forest = self.forest
        is_article = self._is(NodeKind.ARTICLE) & ~self.in_furniture
        is_content = (
            self._is(NodeKind.MAIN) | self._hinted(Hint.CONTENT)
        ) & ~self.in_furniture
        kinds = (
            NodeKind.BOX,
            NodeKind.TITLE,
            NodeKind.HEADING,
            NodeKind.PARAGRAPH,
            NodeKind.ITEM,
            NodeKind.CELL,
        )
        return [
            *[forest.kind[self.element] == kind for kind in kinds],
            self.element == self.index,
            self.is_text,
            self.named_furniture[self.element],
            self.in_furniture,
            forest.above(self._is(NodeKind.INLINE)),
            forest.above(self._hinted(Hint.DOUBTFUL) & ~self.has_title),
            forest.above(self._is(NodeKind.HEADER) | self._hinted(Hint.HEADER)),
            forest.above(self._is(NodeKind.LIST)),
            forest.above(self._hinted(Hint.CONTENT) & self.dominant),
            forest.above(self.named_furniture & ~self._hinted(Hint.CONTENT)),
            *[forest.above(mask) for mask in (is_article, is_content)],
            *[forest.below(mask)[self.root] for mask in (is_article, is_content)],
            forest.below(is_article | is_content),
            self.has_title,
        ]

    def density(self) -> list[np.ndarray]:
        """Return text length and density features of each subtree and its enclosing nodes."""
        forest = self.forest
        outer_container = self.forest.parent[self.container]
        prose_fraction = _safe_ratio(self.clear_prose, self.clear_prose[self.root])
        mean_block_length = _safe_ratio(self.chars, self.blocks)
        return [
            self.chars,
            self.blocks,
            self.clear_prose,
            self.clear_prose[self.root],
            _safe_ratio(
                np.bincount(self.group, self.own_prose)[self.group],
                self.prose[self.root],
            ),
            _safe_ratio(self.chars, forest.end - self.index),
            _safe_ratio(forest.below(forest.punctuation), self.chars),
            *[
                metric[node]
                for metric in (prose_fraction, mean_block_length, self.link_density)
                for node in (self.index, self.container, outer_container)
            ],
        ]

    def siblings(self) -> list[np.ndarray]:
        forest = self.forest
        last_index = len(self.forest) - 1
        next_sibling = np.minimum(forest.end, last_index)
        has_next = (forest.end < forest.end[forest.parent]) & (self.index != self.root)
        prev_sibling = np.full(len(forest), -1)
        prev_sibling[next_sibling[has_next]] = self.index[has_next]
        group_key = forest.parent.astype(np.int64) * len(NodeKind) + forest.kind
        same_kind_count = np.bincount(group_key)[group_key]
        same_kind_prose = np.bincount(group_key, self.prose)[group_key]
        element_features = [
            self.children[forest.parent],
            _safe_ratio(same_kind_count, self.children[forest.parent]),
            _safe_ratio(same_kind_prose, self.prose[forest.parent]),
            _safe_ratio(self.chars, self.chars[forest.parent]),
        ]
        for metric in (self.chars, self.link_density):
            element_features.append(np.where(has_next, metric[next_sibling], -1))
            element_features.append(
                np.where(prev_sibling >= 0, metric[prev_sibling], -1)
            )
        return [feature[self.element] for feature in element_features]

    def place(self) -> list[np.ndarray]:
        """Return node depth and position relative to the page's densest container and title."""
        forest = self.forest
        weight = (
            np.where(self.in_furniture, _BOILERPLATE_DISCOUNT, 1) * self.own_prose**0.5
        )
        container_scores = np.bincount(self.container, weight, len(forest))
        densest = self._best_per_page(container_scores * np.where(self.has_title, 2, 1))
        is_title = self._is(NodeKind.TITLE) & ~self.in_furniture
        title = self._best_per_page(is_title * (self.prose + 0.5))
        features = [
            forest.depth[self.element],
            is_title[title],
            _safe_ratio(container_scores, container_scores[densest])[self.container],
        ]
        # Comments and footers follow the article, so much of the page's text comes before them.
        prose_offsets = lengths_to_offsets(self.own_prose * ~self.in_furniture)
        preceding_prose = prose_offsets[self.group] - prose_offsets[self.root]
        features += [
            preceding_prose,
            _safe_ratio(preceding_prose, self.clear_prose[self.group]),
        ]
        first_child = np.minimum(self.group + 1, len(forest) - 1)
        features.append(
            np.where(
                forest.kind[first_child] == NodeKind.HEADING,
                self.chars[first_child],
                -1,
            )
        )
        for anchor in (densest, title):
            contains_anchor = (self.index <= anchor) & (anchor < forest.end)
            common_ancestor_depth = forest.above(contains_anchor) - 1
            features += [
                contains_anchor,
                self.index > anchor,
                forest.depth[anchor] - common_ancestor_depth,
                forest.depth[self.element] - common_ancestor_depth,
                forest.above(self._is(NodeKind.BOX) & ~contains_anchor),
            ]
        return features

    def _beyond_bare_boxes(self) -> np.ndarray:
        is_plain_box = self._is(NodeKind.BOX) & ~self._hinted(
            Hint.CONTENT | Hint.FURNITURE | Hint.FURNITURE_ID
        )
        is_plain_box &= (self.children == 1) & (self.forest.below(self.is_text) == 1)
        ancestor = np.where(is_plain_box, self.forest.parent, self.index)
        while (ancestor != ancestor[ancestor]).any():
            ancestor = ancestor[ancestor]
        return ancestor

    def _best_per_page(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the index of the first highest-scoring node on its page."""
        is_best = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        best_indices = np.where(is_best, self.index, len(scores))
        return np.minimum.reduceat(best_indices, self.roots)[self.page]

    def _is(self, *kinds: NodeKind) -> np.ndarray:
        return np.isin(self.forest.kind, kinds)

    def _hinted(self, hint: Hint) -> np.ndarray:
        return self.forest.hints & int(hint) > 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return (numerator / np.maximum(denominator, 1)).astype(np.float32)

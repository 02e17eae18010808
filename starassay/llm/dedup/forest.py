"""A MinHash LSH forest. See Bawa, Condie and Ganesan, "LSH Forest" (WWW 2005).

Each tree assigns a text a label of several MinHash values, and the sorted labels form a trie. Two
texts with similarity ``s`` share the first ``d`` values of a label with probability ``s ** d``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh32_intdigest

from starassay.llm.arrays import combine_hashes
from starassay.llm.dedup.shingles import Shingles


@dataclass(frozen=True)
class LshForest:
    """Similarity criteria and LSH index parameters.

    Attributes:
        threshold: The minimum Jaccard similarity between two texts' shingle sets.
        shingle_words: The number of words per shingle.
        recall: The minimum probability of finding a pair exactly at the threshold.
        trees: The number of prefix trees.
        depth: The number of MinHash values per label.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    trees: int = 48
    depth: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def recall_at(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares this prefix in any tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @cached_property
    def safe_prefix(self) -> int:
        """The maximum prefix length that meets the target recall."""
        return next(
            n for n in range(self.depth, 0, -1) if self.recall_at(n) >= self.recall
        )

    def labels(self, shingles: Shingles, levels: int) -> np.ndarray:
        """Return each label's first ``levels`` MinHash values, indexed by (level, tree, text)."""
        multipliers = self._multipliers[: levels * self.trees]
        return shingles.min_hashes(multipliers).reshape(levels, self.trees, -1)

    def branches(self, shingles: Shingles) -> np.ndarray:
        """Return a bucket key per text and tree, identifying its subtree at ``safe_prefix``."""
        prefixes = self.labels(shingles, self.safe_prefix)
        return (
            combine_hashes([*prefixes, np.arange(self.trees)[:, None]]).view(np.int64).T
        )

    def links(
        self, shingles: Shingles, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the similar pairs among those selected by ``pair_mask``, with their similarities.

        Traverses the tries bottom-up for all texts at once, from full labels to shorter prefixes,
        and verifies each pair exactly on its first collision. A text stays active until
        ``safe_prefix``, and beyond it for as long as each step finds it a new match.
        """
        tries = _Tries(self.labels(shingles, self.depth))
        unverified = pair_mask.copy()
        active = np.ones(len(pair_mask), bool)
        matches = []
        for prefix_len in range(self.depth, 0, -1):
            eligible = unverified & (active[:, None] | active)
            if matches and not eligible.any():
                break
            first, second = np.nonzero(eligible & tries.sharing(prefix_len))
            unverified[first, second] = False
            similarity = shingles.jaccard(first, second)
            is_similar = similarity >= self.threshold
            matches.append(
                (first[is_similar], second[is_similar], similarity[is_similar])
            )
            if prefix_len <= self.safe_prefix:
                active[:] = False
                active[first[is_similar]] = active[second[is_similar]] = True
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.depth * self.trees)
        return np.array([xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32)


class _Tries:
    """Tries represented by label sort order and the common prefix lengths of adjacent labels."""

    def __init__(self, labels: np.ndarray) -> None:
        order = np.lexsort(labels[::-1])
        sorted_labels = np.take_along_axis(labels, order[None], axis=2)
        same_prefix = np.logical_and.accumulate(
            sorted_labels[..., 1:] == sorted_labels[..., :-1]
        )
        self._common = np.zeros(order.shape, np.int64)
        self._common[:, 1:] = same_prefix.sum(axis=0)
        self._places = np.argsort(order)

    def sharing(self, prefix_len: int) -> np.ndarray:
        """Return a boolean matrix of the pairs that share a prefix of this length in any tree."""
        num_texts = self._places.shape[1]
        nodes = np.cumsum(
            self._common < prefix_len, axis=1, dtype=np.min_scalar_type(num_texts)
        )
        shares_prefix = np.zeros((num_texts, num_texts), bool)
        for tree_nodes in np.take_along_axis(nodes, self._places, axis=1):
            shares_prefix |= tree_nodes[:, None] == tree_nodes
        return shares_prefix

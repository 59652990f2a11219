"""Similarity threshold and per-task size limits for the Jaccard join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for the Jaccard join.

    Only ``width`` and ``percent`` affect the result. The rest control how work is partitioned.

    Attributes:
        width: Number of words per shingle.
        percent: Minimum Jaccard similarity for a link. Integers keep the comparison exact.
        family_sets: Families of similar sets are split if they have more sets than this.
        family_tokens: Families are also split if their total shingle count exceeds this.
        list_entries: Posting lists longer than this are split into tiles and compared pairwise.
        max_hot_shingles: Maximum size of the broadcast table of high-frequency shingles.
    """

    width: int = 5
    percent: int = 80
    family_sets: int = 512
    family_tokens: int = 1 << 19
    list_entries: int = 512
    max_hot_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent must lie in (0, 100]")

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def suffices(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return whether a set sharing at most ``overlap`` shingles can meet the threshold."""
        return 100 * overlap >= self.percent * size

    def reach(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given at most ``overlap`` shared shingles."""
        return (100 + self.percent) * overlap // self.percent - size

"""Union-find for tracking connected components of integer IDs within a single task."""

from __future__ import annotations

import numpy as np

from millrace.session import register_module_by_value

register_module_by_value(__name__)


class DisjointSets:
    """Union-find over `range(size)`, starting from singletons. `roots` maps each ID to the smallest ID in its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Union the sets of each pair. Return a mask of a minimal subset of pairs that produces the same merges."""
        spanning_mask = np.zeros(len(left_ids), bool)
        while len(
            unmerged := np.flatnonzero(self.roots[left_ids] != self.roots[right_ids])
        ):
            low_roots, high_roots = np.sort(
                [self.roots[left_ids[unmerged]], self.roots[right_ids[unmerged]]],
                axis=0,
            )
            sort_order = np.argsort(low_roots)
            selected = sort_order[
                np.unique(high_roots[sort_order], return_index=True)[1]
            ]
            self.roots[high_roots[selected]] = low_roots[selected]
            spanning_mask[unmerged[selected]] = True
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents
        return spanning_mask

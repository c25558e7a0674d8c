"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

A packing is an array that maps each item to its bin. Genes are whole bins, so crossover passes on
well-filled bins rather than individual item assignments, which are meaningless in isolation.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED, _MAX_DISSOLVED = 12, 4


@dataclass(frozen=True)
class Island:
    """Evolves packings of item ``lengths`` into bins of ``capacity``, using ``dice`` as the RNG."""

    lengths: np.ndarray
    capacity: int
    dice: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy ordering."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        noisy_lengths = (
            self.lengths * self.dice.normal(1, 0.03 * n, len(empty_packing))
            for n in range(count)
        )
        return [
            self._best_fit(empty_packing, np.argsort(-lengths, kind="stable"))
            for lengths in noisy_lengths
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Generate ``n_offspring`` children and return the ``size`` fittest packings, best first.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda entry: entry[0],
        )
        min_bins = self.lower_bound()
        for _ in range(n_offspring):
            if ranked[0][0][0] == min_bins:
                break
            recipient_rank, donor_rank = self.dice.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(ranked[recipient_rank][1], ranked[donor_rank][1])
            if (cost := self.cost(child)) not in (
                existing_cost for existing_cost, _ in ranked
            ):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and a tie-breaker that favours full bins over evenly filled ones."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios), -round(float(fill_ratios @ fill_ratios), 9)

    def lower_bound(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        sorted_lengths = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
        thresholds = np.append(
            np.unique(sorted_lengths[2 * sorted_lengths <= self.capacity]), 0
        )
        start = np.searchsorted(sorted_lengths, thresholds)
        end = np.searchsorted(sorted_lengths, self.capacity - thresholds, "right")
        volume_bounds = (
            len(sorted_lengths)
            - end
            - (prefix_sums[start] - prefix_sums[end]) // self.capacity
        )
        return int(
            max(
                volume_bounds.max(),
                np.count_nonzero(2 * sorted_lengths > self.capacity),
            )
        )

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins into ``recipient`` and reinsert the displaced items.

        Recipient bins that contain an injected item are removed to avoid duplicates. A few of the
        emptiest bins are also removed as a mutation.
        """
        recipient_loads = self._loads(recipient)
        is_injected = self._pick(self._loads(donor), _MAX_INJECTED, blur=1)[donor]
        is_removed = self._pick(
            -recipient_loads, _MAX_DISSOLVED, blur=self.capacity / 16
        )
        is_removed[recipient[is_injected]] = True
        child = np.where(
            is_injected,
            donor + len(recipient_loads),
            np.where(is_removed[recipient], _UNASSIGNED, recipient),
        )
        displaced = self._trade_up(child)
        return self._best_fit(
            child, displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        )

    def _pick(self, scores: np.ndarray, max_bins: int, blur: float) -> np.ndarray:
        """Return a mask of up to ``max_bins`` top-scoring bins, with noise scaled by ``blur``."""
        count = min(self.dice.integers(1, max_bins + 1), len(scores))
        noisy_scores = scores + blur * self.dice.random(len(scores))
        return noisy_scores >= np.partition(noisy_scores, -count)[-count]

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with shorter assigned ones, in place, to fill bins more tightly.

        Returns the items left unassigned. Swapped-out items are shorter and so easier to reinsert.
        """
        free_space = self.capacity - self._loads(packing)
        assigned = np.flatnonzero(packing != _UNASSIGNED)
        swappable = assigned[free_space[packing[assigned]] > 0]
        bins = packing[swappable]
        sizes = self.lengths[swappable]
        for item in np.flatnonzero(packing == _UNASSIGNED):
            gains = self.lengths[item] - sizes
            slack = free_space[bins]
            feasible = np.flatnonzero((gains > 0) & (gains <= slack))
            if len(feasible):
                best_swap = feasible[(slack[feasible] - gains[feasible]).argmin()]
                packing[item], packing[swappable[best_swap]] = (
                    bins[best_swap],
                    _UNASSIGNED,
                )
                free_space[bins[best_swap]] -= gains[best_swap]
                swappable[best_swap], sizes[best_swap] = item, self.lengths[item]
        return np.flatnonzero(packing == _UNASSIGNED)

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` to the fullest bin it fits in, then renumber the bins."""
        loads = self._loads(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        assignments, next_bin = [], len(loads)
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            free_space, target_bin = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, next_bin)
            )
            next_bin += target_bin == next_bin
            assignments.append(target_bin)
            if free_space > length:
                insort(open_bins, (free_space - length, target_bin))
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

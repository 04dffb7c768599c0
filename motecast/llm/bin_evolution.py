"""A grouping genetic algorithm for bin packing (after Falkenauer, 1996).

A packing is an array that maps each item to its bin index. The genes are whole bins, not items.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNPLACED = -1

_INJECTED_BINS = 4
_DISSOLVED_BINS = 4
_MUTATION_RATE = 0.3
# Relative noise applied to item sizes when sorting, so best fit explores orders other than strictly decreasing size.
_ORDER_NOISE = 0.15


@dataclass(frozen=True)
class GeneticBinPacker:
    """Evolves bin packings for a fixed set of items."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    @property
    def fewest_bins(self) -> int:
        """A lower bound on the number of bins in any packing."""
        return max(
            -(-int(self.sizes.sum()) // self.capacity),
            int((2 * self.sizes > self.capacity).sum()),
        )

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours full bins over evenly filled ones."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios * fill_ratios))

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, largest first, to the fullest bin it fits in, opening a new bin if needed."""
        is_placed = partial_packing != UNPLACED
        loads = np.bincount(partial_packing[is_placed], self.sizes[is_placed]).astype(
            np.int64
        )
        packing = partial_packing.copy()
        packing[is_placed] = (np.cumsum(loads > 0) - 1)[partial_packing[is_placed]]
        free_space_by_bin = self.capacity - loads[loads > 0]
        # Encode each bin's free space and index in one integer, so a binary search finds the tightest fit.
        radix = len(self.sizes)
        num_bins = len(free_space_by_bin)
        open_bins = np.sort(
            (free_space_by_bin * radix + np.arange(num_bins))[free_space_by_bin > 0]
        ).tolist()

        items = np.flatnonzero(~is_placed)
        items = items[
            np.argsort(
                -self.sizes[items] * self.random.lognormal(0, noise, len(items)),
                kind="stable",
            )
        ]
        assigned_bins = []
        for size in self.sizes[items].tolist():
            best_fit_idx = bisect_left(open_bins, size * radix)
            if best_fit_idx < len(open_bins):
                free_space, bin_idx = divmod(open_bins.pop(best_fit_idx), radix)
            else:
                free_space = self.capacity
                bin_idx = num_bins
                num_bins = num_bins + 1
            if free_space > size:
                insort(open_bins, (free_space - size) * radix + bin_idx)
            assigned_bins.append(bin_idx)
        packing[items] = assigned_bins
        return packing

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop the receiver bins that share items with them, and repack the rest.

        Selection favours the donor bins that most improve the load for items in underfilled receiver bins.
        """
        donor_loads = self._loads(donor)
        gains = np.bincount(
            donor, donor_loads[donor] - self._loads(receiver)[receiver]
        ) / np.bincount(donor)
        is_injected = self._lottery(
            gains * (donor_loads >= np.median(donor_loads)), _INJECTED_BINS
        )[donor]
        has_duplicates = np.bincount(receiver, is_injected) > 0
        partial_packing = np.where(has_duplicates[receiver], UNPLACED, receiver)
        return self.best_fit(
            np.where(is_injected, donor + len(has_duplicates), partial_packing)
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favouring those with more free space, and repack their items."""
        is_removed = self._lottery(
            np.sqrt(self.capacity + 1 - self._loads(packing)), _DISSOLVED_BINS
        )
        return self.best_fit(
            np.where(is_removed[packing], UNPLACED, packing), _ORDER_NOISE
        )

    def evolve(
        self,
        seed_packings: Sequence[np.ndarray],
        population_size: int,
        num_offspring: int,
    ) -> list[np.ndarray]:
        """Return the population, best first, after ``num_offspring`` offspring or on reaching the bin lower bound.

        Missing individuals are initialised by best fit, the first by strictly decreasing size. A child replaces
        the worst individual only if it is better, so the result is never worse than that first packing.
        """
        population = {self.cost(packing): packing for packing in seed_packings}
        lower_bound = self.fewest_bins
        for step in range(len(population) - population_size, num_offspring):
            if population and min(population) < lower_bound:
                break
            if step < 0:
                child = self.best_fit(
                    np.full(len(self.sizes), UNPLACED),
                    _ORDER_NOISE if population else 0.0,
                )
            else:
                costs = list(population)
                cost_a, cost_b, donor_cost = (
                    costs[index] for index in self.random.integers(len(costs), size=3)
                )
                child = self.crossover(
                    population[min(cost_a, cost_b)], population[donor_cost]
                )
                if self.random.random() < _MUTATION_RATE:
                    child = self.mutate(child)
            population[self.cost(child)] = child
            if len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)[:population_size]]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes)

    def _lottery(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of one to ``max_bins`` bins, chosen by weighted sampling without replacement."""
        sample_keys = self.random.exponential(size=len(weights)) / np.maximum(
            weights, 1e-9
        )
        sample_size = min(len(weights), self.random.integers(1, max_bins + 1))
        return (
            sample_keys <= np.partition(sample_keys, sample_size - 1)[sample_size - 1]
        )

"""A single island of a grouping genetic algorithm for bin packing.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each gene is a whole
bin. A packing is an array mapping each item to its bin; bins are numbered consecutively from 0.
"""

import math
from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 8
_MAX_REMOVED_BINS = 3


class Island:
    """A population of packings of the same items, sorted by ascending cost."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.population: list[np.ndarray] = []

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        Uneven loads win ties because nearly empty bins are easier to eliminate.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def populate(self, packings: list[np.ndarray], size: int) -> None:
        """Initialize the population with the best `size` packings, generating them if none exist.

        The first generated packing uses best-fit decreasing, so the result is never worse than
        that baseline. The others perturb the item order with increasing noise.
        """
        if not packings:
            empty_packing = np.full(len(self.lengths), _UNPLACED, np.int32)
            for noise_scale in np.linspace(0, self.capacity / 32, size):
                noise = self.random.uniform(0, noise_scale, len(self.lengths))
                order = np.argsort(-(self.lengths + noise), kind="stable")
                packings = [*packings, self._best_fit(empty_packing, order)]
        self.population = sorted(packings, key=self.cost)[:size]

    def evolve(self, generations: int) -> None:
        """Add one child per generation, then drop the packing with the highest cost.

        Stop early once the best packing reaches the lower bound on the number of bins.
        """
        size = len(self.population)
        min_bins = math.ceil(self.lengths.sum() / self.capacity)
        for _ in range(generations):
            if self.cost(self.population[0])[0] == min_bins:
                return
            recipient_index, donor_index = sorted(
                self.random.choice(size, 2, replace=size < 2)
            )
            child = self.crossover(
                self.population[recipient_index], self.population[donor_index]
            )
            insort(self.population, self.mutate(child), key=self.cost)
            self.population.pop()

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject donor bins, remove overlapping recipient bins and reinsert the displaced items.

        Donor bins are weighted by how much fuller they are than their items' bins in the recipient.
        """
        load_gain = self._loads(donor)[donor] - self._loads(recipient)[recipient]
        is_injected = np.isin(
            donor, donor[self._draw(load_gain.clip(0), _MAX_INJECTED_BINS)]
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + len(recipient)
        return self._reinsert(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a few random bins, preferring emptier ones; keep the original if it costs less."""
        removed_bins = self._draw(
            (self.capacity - self._loads(packing)) ** 2, _MAX_REMOVED_BINS
        )
        mutant = self._reinsert(
            np.where(np.isin(packing, removed_bins), _UNPLACED, packing)
        )
        return min(mutant, packing, key=self.cost)

    def _draw(self, weights: np.ndarray, max_count: int) -> np.ndarray:
        if not weights.any():
            return np.zeros(0, int)
        count = self.random.integers(1, max_count, endpoint=True)
        return self.random.choice(len(weights), count, p=weights / weights.sum())

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _reinsert(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert displaced items using best-fit decreasing.

        Each item is first swapped with a shorter placed item if it fits, since this fills the bin
        further and leaves an item that is easier to place.
        """
        is_used = np.append(self._loads(packing) > 0, False)
        packing = np.where(is_used, np.cumsum(is_used) - 1, _UNPLACED).astype(np.int32)[
            packing
        ]
        free_space = np.append(self.capacity - self._loads(packing), 0)
        for item in self._displaced(packing):
            load_gain = self.lengths[item] - self.lengths
            space_after_swap = np.where(
                load_gain > 0, free_space[packing] - load_gain, -1
            )
            if len(candidates := np.flatnonzero(space_after_swap >= 0)):
                evicted_item = candidates[space_after_swap[candidates].argmin()]
                free_space[packing[evicted_item]] = space_after_swap[evicted_item]
                packing[item], packing[evicted_item] = packing[evicted_item], _UNPLACED
        return self._best_fit(packing, self._displaced(packing))

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin with enough free space, or open a new bin."""
        packing, free_space = packing.copy(), self.capacity - self._loads(packing)
        usable_bins = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        bin_count = len(free_space)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                remaining_capacity, bin_id = open_bins.pop(index)
            else:
                remaining_capacity = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            packing[item] = bin_id
            insort(open_bins, (remaining_capacity - length, bin_id))
        return packing

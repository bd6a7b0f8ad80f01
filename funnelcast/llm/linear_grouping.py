"""Bin packing over a histogram of item lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

Large items are split into groups of equal count and rounded up to the longest length in their group. A linear
program over the few resulting sizes decides how often to use each bin configuration (Gilmore and Gomory, 1961).
The rounded sizes are then replaced with actual lengths, and the remaining items are packed by best-fit decreasing.
If the plan is well above a lower bound, the algorithm is rerun with more groups and a lower large-item threshold.

Bins with identical contents are stored as one pattern with a count, so time and memory depend on the capacity
and the number of groups, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

# Every simplex iteration keeps the solution feasible, so hitting the iteration limit can only cost extra bins.
SIMPLEX_STEPS_PER_SIZE = 20

# A bin costs 1 plus this weight times the square root of its free fraction. Among plans with the same bin count,
# this favours those that concentrate free space in a few bins, where small items can use it.
SLACK_COST = 0.01

# Successive refinements, as multipliers of (large-item threshold, number of groups).
REFINEMENTS = ((1, 64), (0.6, 1), (0.6, 64))

# Stop refining once a plan is within this relative tolerance plus this many bins of the lower bound.
CLOSE_SHARE, CLOSE_BINS = 2e-4, 2

# Skip a refinement if its number of sizes times the capacity, which determines its time and memory, exceeds this.
MAX_REFINED_CELLS = 2**22


class Pattern(NamedTuple):
    """A count of identical ``bins``, each holding ``runs`` of (length, copies) with ``free`` capacity remaining."""

    free: int
    bins: int
    runs: tuple[tuple[int, int], ...]

    def plus(self, length: int, copies: int, num_bins: int) -> "Pattern":
        """Return a pattern for ``num_bins`` of these bins, each with ``copies`` more items of ``length``."""
        return Pattern(
            self.free - length * copies, num_bins, (*self.runs, (length, copies))
        )


def group_by_rounded_size(
    counts: dict[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to its [length, count] entries, longest first. Groups with the same size are merged."""
    items_per_group = -(-sum(counts.values()) // num_groups)
    items_by_size = defaultdict(deque)
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, items_per_group
            num_assigned = min(count, free_slots)
            items_by_size[rounded_size].append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return items_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of copies per size) and the fractional bin counts that meet ``demand`` at minimum cost.

    Uses the revised simplex method with column generation: the entering column solves a knapsack at the dual prices.
    """
    cost_by_fill = 1 + SLACK_COST * np.sqrt(1 - np.arange(capacity + 1) / capacity)
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands cause degenerate pivots, so perturb them slightly to prevent cycling.
    usage = basis_inverse @ (
        demand + 1e-4 * np.random.default_rng(0).random(len(sizes))
    )
    prices = cost_by_fill[configurations @ sizes] @ basis_inverse
    for _ in range(SIMPLEX_STEPS_PER_SIZE * len(sizes)):
        entering, gain = _solve_pricing_knapsack(sizes, prices, cost_by_fill)
        if gain <= 1e-6:
            break
        direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        nonzero_rows = np.flatnonzero(abs(direction) > 1e-12)
        leaving = candidate_rows[
            (usage[candidate_rows] / direction[candidate_rows]).argmin()
        ]
        step = usage[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        usage -= step * direction
        prices -= gain * pivot_row
        basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        configurations[leaving], usage[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return configurations, usage


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, cost_by_fill: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the configuration that maximises total price minus bin cost, and that gain.

    Solves an unbounded knapsack for every exact fill level. At most one item can exceed half the capacity. No item
    is smaller than ``min_size``, so that many fill levels can be computed in one vectorised step.
    """
    capacity = len(cost_by_fill) - 1
    min_size = sizes.min()
    best_value = np.full(capacity + 1, -np.inf)
    last_item = np.zeros(capacity + 1, np.intp)
    best_value[sizes], last_item[sizes] = prices, np.arange(len(sizes))
    small_items = np.flatnonzero(2 * sizes <= capacity)
    for start in range(2 * min_size, capacity + 1, min_size):
        fills = np.arange(start, min(start + min_size, capacity + 1))
        candidates = (
            best_value.take(fills[:, None] - sizes[small_items], mode="clip")
            + prices[small_items]
        )
        new_value = candidates.max(axis=1)
        new_item = small_items[candidates.argmax(axis=1)]
        improved = new_value > best_value[fills]
        best_value[fills[improved]], last_item[fills[improved]] = (
            new_value[improved],
            new_item[improved],
        )
    gains = best_value - cost_by_fill
    copies = np.zeros(len(sizes), np.int64)
    fill = gains.argmax()
    while fill:
        copies[last_item[fill]] += 1
        fill -= sizes[last_item[fill]]
    return copies, gains.max()


def _pop_items(queue: deque[list[int]], max_items: int) -> tuple[int, int]:
    """Remove up to ``max_items`` items from the first queue entry, and return their length and count."""
    length = queue[0][0]
    num_popped = min(max_items, queue[0][1])
    queue[0][1] -= num_popped
    if not queue[0][1]:
        queue.popleft()
    return length, num_popped


def _fill_configuration(
    slots: list[int],
    num_bins: int,
    items_by_size: dict[int, deque[list[int]]],
    capacity: int,
) -> list[Pattern]:
    """Fill the bins of one configuration, replacing each rounded size with items removed from ``items_by_size``."""
    patterns = [Pattern(capacity, num_bins, ())]
    for size in slots:
        next_patterns = []
        for pattern in patterns:
            remaining_bins = pattern.bins
            while remaining_bins and items_by_size[size]:
                length, num_popped = _pop_items(items_by_size[size], remaining_bins)
                next_patterns.append(pattern.plus(length, 1, num_popped))
                remaining_bins -= num_popped
            next_patterns += (
                [pattern._replace(bins=remaining_bins)] if remaining_bins else []
            )
        patterns = next_patterns
    return [pattern for pattern in patterns if pattern.runs]


def best_fit_decreasing(
    patterns: list[Pattern], counts: dict[int, int], capacity: int
) -> list[Pattern]:
    """Add items longest first, placing each in the fullest bin that fits it, or in a new bin if none does.

    A bin that just received an item remains the best fit for the next item of that length, so bins are filled in bulk.
    """
    patterns = sorted(patterns)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(patterns, (length,))
            pattern = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(capacity, count, ())
            )
            copies = min(count, pattern.free // length)
            num_bins = min(pattern.bins, count // copies)
            insort(patterns, pattern.plus(length, copies, num_bins))
            if pattern.runs and num_bins < pattern.bins:
                insort(patterns, pattern._replace(bins=pattern.bins - num_bins))
            count -= num_bins * copies
    return patterns


def plan_bins(
    counts: dict[int, int], capacity: int, large_fraction: float, num_groups: int
) -> list[Pattern]:
    """Pack exactly ``counts[length]`` items of each length. Items above ``large_fraction`` of the capacity are large."""
    large_counts = {
        length: count
        for length, count in counts.items()
        if large_fraction * capacity < length < capacity
    }
    remaining_counts = {
        length: 0 if length in large_counts else count
        for length, count in counts.items()
    }
    items_by_size = group_by_rounded_size(large_counts, num_groups)
    patterns = []
    if items_by_size:
        sizes = np.array(list(items_by_size))
        demand = np.array(
            [sum(count for _, count in queue) for queue in items_by_size.values()]
        )
        for copies, usage in zip(*solve_configuration_lp(sizes, demand, capacity)):
            patterns += _fill_configuration(
                sizes.repeat(copies).tolist(),
                max(0, int(usage + 0.01)),
                items_by_size,
                capacity,
            )
    for length, count in (item for queue in items_by_size.values() for item in queue):
        remaining_counts[length] += count
    return best_fit_decreasing(patterns, remaining_counts, capacity)


def bin_count(patterns: list[Pattern]) -> int:
    """Return the total number of bins in a plan."""
    return sum(pattern.bins for pattern in patterns)


def bin_count_lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count (Martello and Toth, 1990). Items above half the capacity each need a bin.
    For any length, the other items at least that long must go in leftover gaps at least that long, or in extra bins.
    """
    dedicated_bins = sum(
        count for length, count in counts.items() if 2 * length > capacity
    )
    excess = max_excess = 0
    for length in range(capacity // 2, 0, -1):
        num_gaps = counts.get(capacity - length, 0) if 2 * length < capacity else 0
        excess += length * (counts.get(length, 0) - num_gaps)
        max_excess = max(max_excess, excess)
    return dedicated_bins - (-max_excess // capacity)


def plan_bins_with_refinement(
    counts: dict[int, int], capacity: int, large_fraction: float, num_groups: int
) -> list[Pattern]:
    """Run ``plan_bins`` with these settings and, if needed, their ``REFINEMENTS``. Return the plan with the fewest bins."""
    best_plan = plan_bins(counts, capacity, large_fraction, num_groups)
    target_bins = (1 + CLOSE_SHARE) * bin_count_lower_bound(
        counts, capacity
    ) + CLOSE_BINS
    for fraction, groups in (
        (large_fraction * fraction_scale, num_groups * group_scale)
        for fraction_scale, group_scale in REFINEMENTS
    ):
        num_sizes = min(groups, sum(length > fraction * capacity for length in counts))
        if (
            bin_count(best_plan) > target_bins
            and num_sizes * capacity <= MAX_REFINED_CELLS
        ):
            best_plan = min(
                best_plan, plan_bins(counts, capacity, fraction, groups), key=bin_count
            )
    return best_plan

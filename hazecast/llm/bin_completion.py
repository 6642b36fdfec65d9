"""Bin packing for one bounded group of lengths: best-fit decreasing, then bin completion to improve the result.

Bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002) branches on whole bins. It takes the
largest remaining item and tries each undominated way to fill the rest of its bin.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items in descending order of length, placing each in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(bins_by_free_space, (length, 0))
        if pos == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = bins_by_free_space.pop(pos)
        bins[bin_idx].append(length)
        insort(bins_by_free_space, (free_space - length, bin_idx))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including space in large items' bins that smaller items can't fill."""
    sorted_lengths = sorted(lengths)
    waste = carryover = num_consumed = 0
    for large_item in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - large_item
        num_fitting = bisect_right(sorted_lengths, free_space)
        carryover += sum(sorted_lengths[num_consumed:num_fitting]) - free_space
        waste = waste + max(-carryover, 0)
        carryover = max(carryover, 0)
        num_consumed = num_fitting
    return -(-(sum(sorted_lengths) + waste) // capacity)


def iter_bin_completions(
    item_counts: Counter[int], free_space: int, max_waste: int
) -> Iterator[Bin]:
    """Yield each item subset that fills `free_space` to within `max_waste`: fullest first, then longest items first.

    The keys of `item_counts` must be in ascending order. Bit s of `subset_sums[n]` is set if a subset of the
    n shortest items sums to s, which lets the enumeration prune infeasible branches.
    """
    items = [length for length in item_counts.elements() if length <= free_space]
    subset_sums = [1]
    capacity_mask = (2 << free_space) - 1
    for length in items:
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << length) & capacity_mask
        )
    for total in range(free_space, max(free_space - max_waste, 0) - 1, -1):
        stack = [(len(items), total, ())]
        while stack:
            end, remaining, selected = stack.pop()
            end = bisect_right(items, remaining, 0, end)
            if not remaining:
                yield selected
            elif subset_sums[end] >> remaining & 1:
                length = items[end - 1]
                stack.append((bisect_left(items, length), remaining, selected))
                stack.append((end - 1, remaining - length, (*selected, length)))


def is_dominated(completion: Bin, item_counts: Counter[int], waste: int) -> bool:
    """Return whether an unselected item could be added, or could replace selected items of no greater total length."""
    single_item_sums = multi_item_sums = 0
    for length in completion:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    selected_counts = Counter(completion)
    slack_mask = (2 << waste) - 1
    for length, count in item_counts.items():
        if count > selected_counts[length]:
            replaceable_sums = slack_mask << length >> waste
            if replaceable_sums & (
                1 | multi_item_sums | single_item_sums & ~(1 << length)
            ):
                return True
    return False


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of length 1 to `capacity`. The result is optimal unless the search reaches `max_steps` completions.

    Best-fit decreasing provides the initial incumbent, so the result is never worse than that packing. A branch
    is pruned as soon as it wastes too much space to use fewer bins than the incumbent.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    item_counts = Counter(sorted(lengths))
    branch: list[tuple[Bin, int]] = []
    total_waste = num_tried = 0
    while len(incumbent) > lower_bound and max_steps > 0:
        largest = next(
            (length for length in reversed(item_counts) if item_counts[length]), None
        )
        next_bin = None
        if largest is None:
            incumbent = [items for items, _ in branch]
        else:
            item_counts[largest] -= 1
            free_space = capacity - largest
            max_waste = (len(incumbent) - 1) * capacity - total_length - total_waste
            for completion in islice(
                iter_bin_completions(item_counts, free_space, max_waste),
                num_tried,
                num_tried + max_steps,
            ):
                num_tried = num_tried + 1
                max_steps = max_steps - 1
                # A completion can only be dominated by an earlier one, so skip the check for the first.
                if num_tried == 1 or not is_dominated(
                    completion, item_counts, free_space - sum(completion)
                ):
                    next_bin = (largest, *completion)
                    break
            item_counts[largest] += 1
        if next_bin:
            branch.append((next_bin, num_tried))
            item_counts.subtract(next_bin)
            total_waste = total_waste + capacity - sum(next_bin)
            num_tried = 0
        elif branch:
            removed_bin, num_tried = branch.pop()
            item_counts.update(removed_bin)
            total_waste -= capacity - sum(removed_bin)
        else:
            break
    return incumbent

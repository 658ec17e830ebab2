"""Best-fit decreasing for variable-sized bin packing (based on Friesen and Langston, 1986)."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate


def compute_training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 64,
    attention_parity: float = 24_576,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each allowed sequence length.

    The cost is a fixed ``overhead`` plus the length plus a quadratic attention term, which equals
    the linear term at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins and return each item's bin and offset, and each bin's capacity.

    ``sizes`` must be sorted ascending. Items are placed largest first, each in the bin with the
    tightest fit. If none fits, a new bin is opened with the lowest estimated cost per token, given
    the remaining items. Finally, each bin is resized to the cheapest capacity that holds its load.
    """
    prefix_sums = [0, *accumulate(sizes)]
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    loads = []
    open_bins: list[tuple[int, int]] = []

    def estimate_cost_per_token(capacity: int, index: int) -> float:
        free_space = capacity - sizes[index]
        candidate_tokens = prefix_sums[bisect_right(sizes, free_space, hi=index)]
        return costs[capacity] / (sizes[index] + min(free_space, candidate_tokens))

    for index in reversed(range(len(sizes))):
        size = sizes[index]
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = min(
                _eligible_capacities(size, costs),
                key=lambda capacity: estimate_cost_per_token(capacity, index),
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids[index], offsets[index] = bin_id, loads[bin_id]
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [min(_eligible_capacities(load, costs), key=costs.get) for load in loads],
    )


def _eligible_capacities(size: int, costs: Mapping[int, float]) -> list[int]:
    return sorted(capacity for capacity in costs if capacity >= size)

"""Choose how many documents of each length to sample to fill a budget."""

import numpy as np

# Reserve about this multiple of the maximum length so the knapsack has enough sums to choose from.
RESERVE = 2


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the number of documents to select per length so the total approximates ``budget``.

    Lengths must be positive. Most of the budget is allocated in proportion to ``counts``, to avoid
    bias towards long or short documents. A bounded knapsack then fills the remainder, so its DP
    table scales with the maximum length rather than the budget. The total is within half the
    maximum length of the budget.
    """
    order = rng.permutation(len(lengths))
    lengths, counts = lengths[order], counts[order]
    base_budget = max(0.0, budget - RESERVE * int(lengths.max()))
    quotas = counts * (base_budget / int(lengths @ counts))
    selected = np.floor(quotas).astype(np.int64)

    # Randomly round quotas up, weighted by their fractional parts, while the base budget allows.
    fractions = quotas - selected
    candidates = np.argsort(-fractions / (1 - rng.random(len(lengths))), kind="stable")
    candidates = candidates[fractions[candidates] > 0]
    selected[
        candidates[np.cumsum(lengths[candidates]) <= base_budget - lengths @ selected]
    ] += 1

    selected += bounded_subset_sum(
        lengths, counts - selected, budget - int(lengths @ selected)
    )
    return selected[np.argsort(order)]


def bounded_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: float
) -> np.ndarray:
    """Return how many of each length, up to its count, give the sum closest to ``target``.

    Ties resolve to the smaller sum.
    """
    rounded_target = max(0, int(np.ceil(target - 0.5)))
    max_sum = min(2 * rounded_target + 1, rounded_target + int(lengths.max()))
    is_reachable = np.zeros(max_sum + 1, bool)
    is_reachable[0] = True
    # Backpointers: the item and quantity that first reached each sum.
    last_item, last_count = np.zeros((2, max_sum + 1), np.int32)

    for item, (length, count) in enumerate(
        zip(lengths.tolist(), counts.tolist(), strict=True)
    ):
        if is_reachable[rounded_target]:
            break
        # Binary decomposition: chunks of 1, 2, 4, ... can form any quantity up to the count.
        remaining = min(count, max_sum // length)
        chunk = 1
        while remaining:
            chunk = min(chunk, remaining)
            weight = chunk * length
            new_sums = (
                np.flatnonzero(is_reachable[:-weight] > is_reachable[weight:]) + weight
            )
            is_reachable[new_sums], last_item[new_sums], last_count[new_sums] = (
                True,
                item,
                chunk,
            )
            remaining, chunk = remaining - chunk, 2 * chunk

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - target).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        selected[last_item[total]] += last_count[total]
        total -= lengths[last_item[total]] * last_count[total]
    return selected

"""The longest-previous-factor (LPF) array of one task's suffixes (Crochemore and Ilie, 2008).

Among the suffixes that start at earlier positions, the one with the longest common prefix (LCP)
with a given suffix is its nearest predecessor or successor in suffix array order.
"""

import numpy as np


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each suffix's maximum LCP, in bytes, with any suffix at an earlier position.

    Args:
        suffixes: One row of bytes per suffix, truncated to the maximum match length of interest.
        positions: Start position of each suffix. Suffixes at the same position do not count as
            matches for each other.
    """
    n_suffixes, max_length = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"S{max_length}").ravel())
    suffixes = suffixes[suffix_array]
    positions = positions[suffix_array]

    mismatches = suffixes[1:] != suffixes[:-1]
    lcp = np.zeros(n_suffixes + 1, np.int64)
    lcp[1:-1] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)

    previous_lcp = _lcp_with_previous_smaller(positions, lcp[:-1])
    next_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[:0:-1])[::-1]
    factors = np.empty(n_suffixes, np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return the LCP with the nearest predecessor at a smaller position, using pointer jumping."""
    lcp = adjacent_lcp.copy()
    predecessors = np.arange(len(positions)) - 1
    active = np.flatnonzero(lcp)
    while len(active):
        active = active[positions[predecessors[active]] >= positions[active]]
        skipped = predecessors[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        predecessors[active] = predecessors[skipped]
        active = active[lcp[active] > 0]
    return lcp

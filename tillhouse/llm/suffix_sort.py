"""Sort one bucket of suffixes using a difference-cover sample (Kärkkäinen, Theoretical Computer Science 2007).

A difference cover modulo v is a small set of residues such that, for any two positions, some common shift of fewer
than v bytes maps both into the set. Only the suffixes at those residues are fully ranked. Two suffixes that share
their first v bytes can then be compared in constant time by looking up two of these ranks.
"""

import numpy as np

from tillhouse.llm import arrays

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


class DifferenceCoverSample:
    """Compares the suffixes of ``text`` by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        self._period = period = max(
            period for period in DIFFERENCE_COVERS if 2 * period - 1 <= depth
        )
        self._text = text + bytes(2 * period)
        self._depth = depth
        # Ranked prefixes span whole periods and must end within the depth even after the maximum shift.
        self._ranked_bytes = (depth - period + 1) // period * period

        is_covered = np.isin(
            np.add.outer(np.arange(period), np.arange(period)) % period,
            DIFFERENCE_COVERS[period],
        )
        self._shifts = (is_covered[:, None, :] & is_covered[None, :, :]).argmax(axis=2)
        positions = np.add.outer(
            np.arange(0, len(text), period), DIFFERENCE_COVERS[period]
        )
        self._ranks = np.zeros(len(self._text), np.int32)
        self._ranks[positions] = _double_prefixes(
            _dense_ranks(self.heads(positions)), self._ranked_bytes // period
        )

    def heads(self, starts: np.ndarray) -> np.ndarray:
        """Return the first ``period`` bytes of each suffix."""
        return self._substrings(starts, self._period)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for each pair of suffixes, given by start position. Their ``heads`` must be equal."""
        shifts = self._shifts[left % self._period, right % self._period]
        signs = np.sign(self._ranks[left + shifts] - self._ranks[right + shifts])
        tied = np.flatnonzero((signs == 0) & (left != right))
        tail_bytes = self._depth - self._ranked_bytes
        if tail_bytes:
            left_tails, right_tails = (
                self._substrings(side[tied] + self._ranked_bytes, tail_bytes)
                for side in (left, right)
            )
            differing = np.flatnonzero(left_tails != right_tails)
            signs[tied[differing]] = np.where(
                left_tails[differing] < right_tails[differing], -1, 1
            )
        return signs

    def _substrings(self, starts: np.ndarray, length: int) -> np.ndarray:
        return np.ndarray(
            len(self._text) - length + 1, f"S{length}", self._text, strides=(1,)
        )[starts]


def sort_suffixes(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least ``depth`` bytes long.

    Returns the sort order as indices into ``starts``, and the offsets of the runs of equal suffixes in that order.
    """
    sample = DifferenceCoverSample(text, depth)
    prefix_ranks = _dense_ranks(sample.heads(starts))
    order = np.argsort(prefix_ranks)
    is_boundary = np.zeros(len(starts) + 1, bool)
    tied = np.arange(len(starts))
    keys = prefix_ranks[order]
    is_unresolved = np.ones(len(starts), bool)
    rng = np.random.default_rng(0)
    # Three-way quicksort, vectorized across all tied runs. Suffixes equal to their pivot need no further sorting.
    while True:
        runs = arrays.run_offsets(keys)
        is_boundary[tied[runs[:-1]]] = is_boundary[-1] = True
        is_tie = (np.diff(runs) > 1) & is_unresolved[runs[:-1]]
        run_starts = runs[:-1][is_tie]
        run_lengths = np.diff(runs)[is_tie]
        if not len(run_starts):
            return order, np.flatnonzero(is_boundary)
        pivots = np.repeat(
            order[tied[run_starts + rng.integers(run_lengths)]], run_lengths
        )
        tied = tied[arrays.concat_ranges(run_starts, run_lengths)]
        signs = sample.compare(starts[order[tied]], starts[pivots])
        keys = 3 * np.repeat(run_starts, run_lengths) + signs
        permutation = np.argsort(keys, kind="stable")
        order[tied], keys, is_unresolved = (
            order[tied][permutation],
            keys[permutation],
            signs[permutation] != 0,
        )


def _double_prefixes(ranks: np.ndarray, num_periods: int) -> np.ndarray:
    """Extend one-period ranks to ``num_periods`` periods by prefix doubling. ``ranks`` has a row per text period."""
    ranked_periods = 1
    while ranked_periods < num_periods:
        step = min(ranked_periods, num_periods - ranked_periods)
        pair_keys = ranks * ranks.size
        pair_keys[:-step] += ranks[step:]
        ranks = _dense_ranks(pair_keys)
        ranked_periods = ranked_periods + step
    return ranks


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].reshape(values.shape)

"""A run-length index (r-index) over the strings of one shard, built and queried within a task.

The index stores the run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled only at
run boundaries (Gagie, Navarro and Prezza, 2018). Repetitive text produces few runs.
"""

from typing import NamedTuple

import numpy as np

from macrotide.llm.batches import run_start_mask, sizes_to_offsets, parent_indices

_ALPHABET_SIZE = 256


class MatchingStatistics(NamedTuple):
    """For each text position, a pointer to another occurrence of the same bytes and the length of the match."""

    pointers: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """An r-index over concatenated strings, each followed by a unique terminator.

    ``heads`` holds the symbol of each BWT run, and ``first_samples`` and ``last_samples`` hold the suffix array
    values at its first and last row. ``offsets`` delimit the strings, including their terminators.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.offsets = sizes_to_offsets(np.diff(offsets) + 1)
        self.text = np.insert(
            data.astype(np.int32),
            offsets[1:],
            _ALPHABET_SIZE + np.arange(len(offsets) - 1),
        )
        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        self.heads = bwt[run_starts]
        self.first_samples = suffix_array[run_starts]
        self.last_samples = suffix_array[
            np.append(run_starts[1:], len(suffix_array)) - 1
        ]

    def matching_statistics(self, max_length: int) -> MatchingStatistics:
        """Match each suffix of the indexed text against its lexicographic predecessor.

        The text is processed from right to left. Within a run, both suffixes are preceded by the same symbol, so
        the pointer moves left by one and the match grows by one. At the first row of a run the match breaks, and
        the pointer jumps to the last sample of the previous run of that symbol. ``first_samples`` gives the text
        positions of these jumps, so all positions between them are filled in with one vectorized step.
        Lengths are exact up to ``max_length`` and clipped to it beyond that.
        """
        symbol_order = np.argsort(self.heads, kind="stable")
        text_length = len(self.text)
        jump_sources = (self.first_samples[symbol_order] - 1) % text_length
        jump_targets = (np.roll(self.last_samples[symbol_order], 1) - 1) % text_length
        text_order = np.argsort(jump_sources)
        jump_sources = jump_sources[text_order]
        jump_targets = jump_targets[text_order]

        jump_indices = parent_indices(np.concatenate([[0], jump_sources + 1]))
        jump_distances = jump_sources[jump_indices] - np.arange(text_length)
        lengths = (
            self._common_lengths(jump_sources, jump_targets, max_length)[jump_indices]
            + jump_distances
        )
        return MatchingStatistics(
            jump_targets[jump_indices] - jump_distances, np.minimum(lengths, max_length)
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct positions, up to ``max_length``.

        Matches never extend past a terminator.
        """
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(left != right)
        for step in range(max_length):
            active = active[
                self.text[left[active] + step] == self.text[right[active] + step]
            ]
            lengths[active] = step + 1
        return lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    A suffix's rank is the first row of its group of tied suffixes. The first pass sorts by as many symbols as
    fit in one packed key. Each later pass sorts only the remaining ties, by the rank of a later suffix.
    """
    size = len(symbols)
    codes = (np.cumsum(np.bincount(symbols) > 0) - 1)[symbols]
    code_bits = max(1, int(codes.max()).bit_length())
    prefix_length = max(1, (63 - size.bit_length()) // code_bits)
    keys = np.zeros(size, np.int64)
    for step in range(min(prefix_length, size)):
        keys[: size - step] |= codes[step:] << (code_bits * (prefix_length - 1 - step))

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied_suffixes = np.arange(size)
    while True:
        keys, tied_suffixes = _sort_pairs(keys, tied_suffixes, size)
        is_group_start = run_start_mask(keys)
        suffix_array[rows] = tied_suffixes
        ranks[tied_suffixes] = groups = np.maximum.accumulate(
            np.where(is_group_start, rows, 0)
        )
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(still_tied):
            return suffix_array
        rows = rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        groups = groups[still_tied]
        keys = (
            groups << size.bit_length()
            | ranks[
                _next_branch_positions(ranks, tied_suffixes, groups) + prefix_length
            ]
        )
        prefix_length *= 2


def _next_branch_positions(
    ranks: np.ndarray, tied_suffixes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """For each tied suffix, return the first position at or after it whose group splits one symbol later.

    The suffix's own group stays tied up to that position, so a repeat of any length is skipped in one step.
    """
    is_branch = np.zeros(len(ranks), bool)
    is_branch[
        groups[run_start_mask(ranks[tied_suffixes + 1]) & ~run_start_mask(groups)]
    ] = True
    branch_positions = np.flatnonzero(is_branch[ranks])
    return np.repeat(branch_positions, np.diff(branch_positions, prepend=-1))[
        tied_suffixes
    ]


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort (key, position) pairs by key. Positions must be less than ``size``.

    If a pair fits in 63 bits, it is packed into one integer to avoid an argsort.
    """
    position_bits = size.bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)

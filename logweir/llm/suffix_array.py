"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending order. By the time a
group is processed, its members' common prefix is their Lyndon prefix, which extends to the next smaller suffix.
Each member propagates that prefix to its previous smaller suffix, moving that suffix to a new, higher group.
Phase 2 sorts each group, in ascending group order: members are compared by the suffixes that follow their Lyndon
prefix, which belong to lower groups.

Each suffix is propagated once and placed once. Groups must be processed sequentially, so the work is vectorized
across texts: each NumPy step processes the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from logweir.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

_SENTINEL = -1


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the consecutive texts in ``data``, as offsets into ``data``."""
    groups = _SuffixGroups(data, lengths)
    for step in reversed(list(groups.descend())):
        groups.place(step)
    return groups.order - lengths_to_segment_ids(lengths) - 1


class _GroupStep(NamedTuple):
    """The groups processed in one step, one per text. Members with adjacent Lyndon prefixes form a chain."""

    members: np.ndarray
    chain_lengths: np.ndarray
    behind_chains: np.ndarray
    first_slots: np.ndarray
    sizes: np.ndarray


class _SuffixGroups:
    """Suffixes stored in array slots. Each group is a contiguous range of slots, identified by its first slot.

    Positions include a sentinel before each text and after the last one. Sentinels sort before every suffix.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        text_ids = lengths_to_segment_ids(lengths)
        n_positions = len(data) + len(lengths) + 1
        by_first_byte = np.sort(
            (text_ids << 8 | data) << 32 | (np.arange(len(data)) + text_ids + 1)
        )
        first_slots, sizes = find_runs(by_first_byte >> 32)
        self.order = by_first_byte & 0xFFFFFFFF
        self._bounds = lengths_to_offsets(lengths)
        self._slot = np.full(n_positions, _SENTINEL)
        self._slot[self.order] = np.arange(len(data))
        self._group = np.full(n_positions, _SENTINEL)
        self._group[self.order] = first_slots.repeat(sizes)
        self._size = np.zeros(len(data), np.int64)
        self._size[first_slots] = sizes

    def descend(self) -> Iterator[_GroupStep]:
        """Yield the groups in descending order, refining the lower groups at each step."""
        # Unvisited positions form a linked list in text order.
        # A chain's neighbors are its previous and next smaller suffixes.
        prev_pos = np.arange(-1, len(self._group) - 1)
        next_pos = np.arange(1, len(self._group) + 1)
        starts = self._bounds[:-1]
        stops = self._bounds[1:]
        while (is_active := stops > starts).any():
            starts = starts[is_active]
            stops = stops[is_active]
            first_slots = self._group[self.order[stops - 1]]
            sizes = stops - first_slots
            members = np.sort(self.order[concat_ranges(first_slots, sizes)])
            predecessors = prev_pos[members]
            is_boundary = np.ones(len(members) + 1, bool)
            is_boundary[1:-1] = predecessors[1:] != members[:-1]
            boundaries = is_boundary.nonzero()[0]
            chain_lengths = boundaries[1:] - boundaries[:-1]
            prev_smaller = predecessors[boundaries[:-1]]
            next_smaller = next_pos[members[boundaries[1:] - 1]]
            next_pos[prev_smaller], prev_pos[next_smaller] = next_smaller, prev_smaller
            self._promote(prev_smaller, chain_lengths)
            yield _GroupStep(members, chain_lengths, next_smaller, first_slots, sizes)
            stops = first_slots

    def _promote(self, suffixes: np.ndarray, n_copies: np.ndarray) -> None:
        """Move suffixes whose prefix was extended to the top of their groups, with one new group per copy count."""
        keys = self._group[suffixes] << 32 | n_copies
        key_order = keys.argsort()[np.count_nonzero(keys < 0) :]
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        starts, n_promoted = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self._size[old_groups] -= n_promoted
        group_ends = old_groups + self._size[old_groups]
        target_slots = concat_ranges(group_ends, n_promoted)
        group_ends = group_ends.repeat(n_promoted)
        starts, sizes = find_runs(keys)
        self._size[target_slots[starts]] = sizes
        self._group[suffixes] = target_slots[starts].repeat(sizes)

        displaced = self.order[target_slots]
        source_slots = self._slot[suffixes]
        self._put(
            displaced[self._group[displaced] < group_ends],
            source_slots[source_slots < group_ends],
        )
        self._put(suffixes, target_slots)

    def place(self, step: _GroupStep) -> None:
        """Sort a group into its final order: by prefix copies remaining in the chain, then by the suffix after it."""
        slots = concat_ranges(step.first_slots, step.sizes)
        remaining_copies = step.chain_lengths.cumsum().repeat(
            step.chain_lengths
        ) - np.arange(len(slots))
        successor_ranks = self._slot[step.behind_chains].repeat(step.chain_lengths)
        keys = ((self._group[step.members] + remaining_copies) << 32) + successor_ranks
        self._put(step.members[keys.argsort()], slots)

    def _put(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.order[slots], self._slot[suffixes] = suffixes, slots

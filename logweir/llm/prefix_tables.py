"""BPE encoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its own, yields that
same pair. Each prefix of a piece therefore has exactly one valid last token, which can be derived from shorter
prefixes, and the encoding is recovered by backtracking. Running time is linear in the length of the piece.

``PrefixTable`` maintains this table for a single piece under appends and edits. ``ParallelTables`` vectorizes it
across many short pieces, with one NumPy step per prefix length.
"""

import base64
from itertools import pairwise
from math import inf
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from logweir.llm.arrays import to_list_array, to_byte_buffers

_NO_TOKEN = -1


class Vocabulary:
    """BPE tokens indexed by rank (also the token id), along with the pair that each token is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Maps each suffix of a token reachable by merges to its id, or to _NO_TOKEN if it is not itself such a token.
        self.endings: dict[bytes, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.out_of_order: set[int] = set()
        for token, rank in ranks.items():
            parts, merges = self._merge(token)
            if len(parts) == 1:
                self._add_reachable(token, rank, merges)

    @classmethod
    def parse(cls, contents: bytes) -> Self:
        """Parse a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in contents.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return pa.array(
            [self.tokens.get(rank) for rank in range(max(self.tokens) + 1)], pa.binary()
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Merges are undone in reverse order. At every step, the pair spanning the boundary must not take priority
        over the merge that was applied next. Ties go to the leftmost merge.
        """
        tokens, halves = self.tokens, self.halves
        if left in self.out_of_order or right in self.out_of_order:
            return self._merge(tokens[left] + tokens[right])[0] == [
                tokens[left],
                tokens[right],
            ]
        next_merge = inf
        while self.ranks.get(tokens[left] + tokens[right], inf) >= next_merge:
            if right in halves and (right >= left or left not in halves):
                next_merge, right = right + 1, halves[right][0]
            elif left in halves:
                next_merge, left = left, halves[left][1]
            else:
                return True
        return False

    def _add_reachable(
        self, token: bytes, rank: int, merges: list[tuple[bytes, bytes]]
    ) -> None:
        self.endings[token] = rank
        for start in range(1, len(token)):
            self.endings.setdefault(token[start:], _NO_TOKEN)
        if merges:
            self.halves[rank] = (self.ranks[merges[-1][0]], self.ranks[merges[-1][1]])
        merge_ranks = [self.ranks[left + right] for left, right in merges]
        if merge_ranks != sorted(merge_ranks):
            self.out_of_order.add(rank)

    def _merge(self, data: bytes) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
        """Run naive BPE and return the final parts and the merges applied. Intended for inputs of one or two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        merges = []
        while pair_ranks := [
            self.ranks.get(left + right, inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(pair_ranks)) == inf:
                break
            i = pair_ranks.index(min_rank)
            merges.append((parts[i], parts[i + 1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts, merges


class PrefixTable:
    """Tracks the last token of every prefix of a piece, updating incrementally on appends and edits."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._last = [_NO_TOKEN]
        self.data = b""

    def append(self, new_bytes: bytes) -> None:
        """Extend the piece, computing entries only for the new bytes."""
        suffixes = self._vocabulary.endings
        is_valid_pair = self._vocabulary.stay_apart
        last_tokens = self._last
        data = self.data = self.data + new_bytes
        for stop in range(len(last_tokens), len(data) + 1):
            start = stop - 1
            while start and data[start - 1 : stop] in suffixes:
                start -= 1
            # Exactly one token ending here is valid. Try the longest first and fall back to the single byte.
            token = suffixes[data[start:stop]]
            while start < stop - 1 and (
                token == _NO_TOKEN
                or (start and not is_valid_pair(last_tokens[start], token))
            ):
                start += 1
                token = suffixes[data[start:stop]]
            last_tokens.append(token)

    def replace(self, start: int, stop: int, replacement: bytes) -> None:
        """Replace ``data[start:stop]``, recomputing entries only until they converge with the old ones.

        An entry depends only on the bytes and entries within one maximum token length before it.
        """
        tail = self.data[stop:]
        old_entries = self._last[stop + 1 :]
        self.data = self.data[:start]
        del self._last[start + 1 :]
        self.append(replacement)
        max_token_length = self._vocabulary.longest
        for offset in range(
            max_token_length, len(tail) + max_token_length, max_token_length
        ):
            self.append(tail[offset - max_token_length : offset])
            if (
                self._last[-max_token_length:]
                == old_entries[offset - max_token_length : offset]
            ):
                self.data += tail[offset:]
                self._last += old_entries[offset:]
                break

    def token_ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the piece, or of its first ``length`` bytes."""
        ids = []
        stop = len(self.data) if length is None else length
        while stop:
            ids.append(token := self._last[stop])
            stop -= len(self._vocabulary.tokens[token])
        return ids[::-1]


class ParallelTables:
    """Vectorized BPE encoder that stores a vocabulary as arrays to encode many pieces at once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        ranks = vocabulary.ranks
        suffixes = vocabulary.endings
        ids = range(max(vocabulary.tokens) + 1)
        self._sizes = np.array(
            [len(vocabulary.tokens.get(token, b"")) for token in ids]
        )
        self._left_halves, self._right_halves = np.array(
            [vocabulary.halves.get(token, (0, 0)) for token in ids]
        ).T
        self._merged_at = np.array(
            [token if token in vocabulary.halves else -1 for token in ids]
        )
        self._out_of_order = np.isin(ids, list(vocabulary.out_of_order))
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Unknown pairs map to the last entry, a sentinel greater than any rank.
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), len(ids) + 1])

        # The suffixes form a trie that is traversed backwards from a token's last byte. Edge n leads to node n.
        nodes = {suffix: node for node, suffix in enumerate(suffixes)}
        self._edges = pd.Index(
            [nodes.get(suffix[1:], -1) << 8 | suffix[0] for suffix in suffixes]
        )
        longest = {b"": _NO_TOKEN}
        for suffix in sorted(suffixes, key=len):
            longest[suffix] = (
                longest[suffix[1:]]
                if suffixes[suffix] == _NO_TOKEN
                else suffixes[suffix]
            )
        self._longest_at_node = np.array([longest[suffix] for suffix in suffixes])
        self._next_shorter = np.array(
            [
                longest.get(vocabulary.tokens.get(token, b"")[1:], _NO_TOKEN)
                for token in ids
            ]
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        data, offsets = to_byte_buffers(pieces)
        lengths = np.diff(offsets)
        prefix_lengths = np.arange(len(data)) - offsets[:-1].repeat(lengths) + 1
        last_tokens = self._longest_tokens(data, prefix_lengths)
        for length in range(2, lengths.max(initial=0) + 1):
            ends = offsets[:-1][lengths >= length] + length - 1
            ends = ends[self._sizes[last_tokens[ends]] < length]
            # Exactly one token ending here is valid. Try the longest first and fall back to the single byte.
            while len(ends := ends[self._sizes[last_tokens[ends]] > 1]):
                ends = ends[
                    ~self._stay_apart(
                        last_tokens[ends - self._sizes[last_tokens[ends]]],
                        last_tokens[ends],
                    )
                ]
                last_tokens[ends] = self._next_shorter[last_tokens[ends]]

        ends = offsets[1:][lengths > 0] - 1
        is_token_end = np.zeros(len(data), bool)
        while len(ends):
            is_token_end[ends] = True
            sizes = self._sizes[last_tokens[ends]]
            ends = (ends - sizes)[sizes < prefix_lengths[ends]]
        ends = is_token_end.nonzero()[0]
        return to_list_array(
            last_tokens[ends].astype(np.int32), np.diff(ends.searchsorted(offsets))
        )

    def _longest_tokens(
        self, data: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest token ending at each byte."""
        nodes = np.full(len(data), -1)
        ends = np.arange(len(data))
        depth = 0
        while len(ends):
            children = self._edges.get_indexer(nodes[ends] << 8 | data[ends - depth])
            ends, depth = ends[children >= 0], depth + 1
            nodes[ends] = children[children >= 0]
            ends = ends[prefix_lengths[ends] > depth]
        return self._longest_at_node[nodes]

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized version of ``Vocabulary.stay_apart``."""
        is_valid = np.zeros(len(left_ids), bool)
        fallback = self._out_of_order[left_ids] | self._out_of_order[right_ids]
        is_valid[fallback] = list(
            map(self._vocabulary.stay_apart, left_ids[fallback], right_ids[fallback])
        )
        pairs = np.flatnonzero(~fallback)
        left, right, next_merge = (
            left_ids[pairs],
            right_ids[pairs],
            np.full(len(pairs), self._pair_ranks[-1]),
        )
        while len(pairs):
            unmerged = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]
                >= next_merge
            )
            left_rank, right_rank = self._merged_at[left], self._merged_at[right]
            are_single_bytes = np.maximum(left_rank, right_rank) < 0
            is_valid[pairs[unmerged & are_single_bytes]] = True
            active = np.flatnonzero(unmerged & ~are_single_bytes)
            pairs, left, right, undo_right = (
                array[active] for array in (pairs, left, right, right_rank >= left_rank)
            )
            next_merge = np.where(undo_right, right + 1, left)
            left = np.where(undo_right, left, self._right_halves[left])
            right = np.where(undo_right, self._left_halves[right], right)
        return is_valid

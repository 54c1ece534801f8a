"""Subword segmentation lattices and the log-space forward-backward algorithm over them.

All operations work on UTF-8 bytes and are vectorized across words. Each word is prefixed with a space, which represents
the vocabulary's word boundary marker. Every single byte is a piece, so every word has at least one segmentation.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macrotide.llm.batches import flatten_bytes, segment_sums, sizes_to_offsets

_DEAD, _ROOT = 0, 1
_NO_PIECE = -1

Trie = tuple[np.ndarray, np.ndarray]
"""The transition table, indexed by state and byte, and the id of the piece that ends at each state."""


def build_piece_trie(pieces: Sequence[bytes]) -> Trie:
    """Build a trie from the pieces, which must be distinct and may contain a space only as their first byte."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
    transitions = np.full(
        (len(states) + 1, 256), _DEAD, np.min_scalar_type(len(states))
    )
    for prefix in prefixes[1:]:
        transitions[states[prefix[:-1]], prefix[-1]] = states[prefix]
    piece_by_state = np.full(
        len(transitions), _NO_PIECE, np.min_scalar_type(-len(pieces))
    )
    piece_by_state[[states[piece] for piece in pieces]] = np.arange(len(pieces))
    return transitions, piece_by_state


class Lattice:
    """Segmentation lattices for a batch of words. An n-byte word has n + 1 nodes and one edge per piece occurrence.

    A node that no edge spans lies on every path, so the lattice factorizes there into independent *parts*. The
    recursions are vectorized across all parts, so they take few steps even for a long text without spaces.
    """

    def __init__(self, trie: Trie, words: pa.Array):
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        )
        word_ends = offsets[1:] - 1
        edges = list(
            _find_pieces(trie, data, np.delete(np.arange(len(data)), word_ends))
        )

        origins = np.arange(len(data))
        for length, (nodes, _) in enumerate(edges, 1):
            origins[nodes] = nodes - length
        is_part_start = np.minimum.accumulate(origins[:0:-1])[::-1] == np.arange(
            len(data) - 1
        )
        part_starts = np.flatnonzero(is_part_start)
        self._parts_of_words = np.searchsorted(part_starts, offsets)

        # A node shared by two parts is stored twice: as the last node of one and the first node of the next.
        is_part_start[offsets[:-1]] = False
        node_offsets = sizes_to_offsets(1 + is_part_start)
        self._first_nodes = node_offsets[part_starts + 1] - 1
        self._last_nodes = np.append(self._first_nodes[1:] - 1, node_offsets[-1])
        self._longest = int((self._last_nodes - self._first_nodes).max())
        # Piece ids of the incoming edges, with one row per end node and one column per piece length.
        self._arriving = np.full(
            (node_offsets[-1] + 1, len(edges)), _NO_PIECE, trie[1].dtype
        )
        for column, (nodes, piece_ids) in enumerate(edges):
            self._arriving[node_offsets[nodes], column] = piece_ids

    def log_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return segment_sums(
            self._forward(np.append(scores, -np.inf))[self._last_nodes],
            self._parts_of_words,
        )

    def expected_counts(
        self, scores: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by word frequency."""
        scores = np.append(scores, -np.inf)
        forward = self._forward(scores)
        counts = np.zeros(len(scores))
        node_counts = np.zeros(len(forward))
        node_counts[self._last_nodes] = np.repeat(
            frequencies, np.diff(self._parts_of_words)
        )
        for nodes, origins, piece_ids in self._edges(range(self._longest, 0, -1)):
            edge_counts = (
                np.exp(forward[origins] + scores[piece_ids] - forward[nodes, None])
                * node_counts[nodes, None]
            )
            node_counts[origins] += edge_counts
            np.add.at(counts, piece_ids.ravel(), edge_counts.ravel())
        return counts[:_NO_PIECE]

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, marginalized over all paths that reach it."""
        forward = np.zeros(len(self._arriving))
        for nodes, origins, piece_ids in self._edges(range(1, self._longest + 1)):
            forward[nodes] = np.logaddexp.reduce(
                forward[origins] + scores[piece_ids], axis=1
            )
        return forward

    def _edges(
        self, depths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, yield the nodes at that depth in their parts, and their incoming edges' origins and piece ids."""
        part_lengths = self._last_nodes - self._first_nodes
        first_nodes = self._first_nodes[np.argsort(-part_lengths)]
        n_parts_at_depth = np.cumsum(np.bincount(part_lengths)[::-1])[::-1]
        piece_lengths = np.arange(1, self._arriving.shape[1] + 1)
        for depth in depths:
            nodes = first_nodes[: n_parts_at_depth[depth]] + depth
            yield nodes, nodes[:, None] - piece_lengths[:depth], self._arriving[
                nodes, :depth
            ]


def _find_pieces(
    trie: Trie, data: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece length from 1 upward, yield the end nodes and ids of the matching pieces that start at ``nodes``."""
    transitions, piece_by_state = trie
    states = transitions[_ROOT, data[nodes]]
    while len(nodes):
        nodes = nodes + 1
        piece_ids = piece_by_state[states]
        yield nodes[piece_ids != _NO_PIECE], piece_ids[piece_ids != _NO_PIECE]
        states = transitions[states, data[nodes]]
        nodes = nodes[states != _DEAD]
        states = states[states != _DEAD]

"""Brute-force reference implementation of the prefix trie."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable

from tests.llm.corpus import tokenize

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(
    turns: Iterable[tuple],
) -> dict[int, list[tuple[str, str]]]:
    """Map each conversation ID to its (role, text) pairs in turn order."""
    sortable_turns = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in turns
        if c is not None
    ]
    conversations = defaultdict(list)
    for conv_id, *_, role, text in sorted(sortable_turns):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the expected ``with_ending_digests`` rows by listing the conversations that share each prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    leaves = ids_by_prefix.keys() - set(parents)

    def build_node_row(prefix: tuple) -> tuple:
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        )
        return (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids_by_prefix[prefix]),
            parents.count(prefix),
            len(leaves.intersection(subtree)),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(tokenize(node[-1][1]))
                for node in subtree
                if node
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, ids_by_prefix))

"""A compressed radix trie of byte strings that can spill subtrees to stay within a memory budget."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Memory overhead per node, excluding its label: the object, its children dict and its owner tuple.
_NODE_BYTES = 400


class Terminal(NamedTuple):
    """A distinct string, the smallest identifier inserted with it, and its occurrence count."""

    content: bytes
    owner: tuple
    copies: int


class _Node:
    """A trie node. ``label`` is the edge from the parent; ``weight`` (bytes) and ``strings`` are subtree totals."""

    __slots__ = ("label", "children", "owner", "copies", "weight", "strings")

    def __init__(self, label: bytes):
        self.label = label
        # Keyed by the first byte of the child's label. None marks a spilled subtree.
        self.children: dict[int, _Node | None] = {}
        self.owner: tuple | None = None
        self.copies = self.weight = self.strings = 0


class PatriciaTrie:
    """Deduplicates strings by full byte comparison. Common prefixes are stored once."""

    def __init__(self):
        self._root = _Node(b"")

    def __iter__(self) -> Iterator[Terminal]:
        return _iter_terminals(self._root, b"")

    def exceeds(self, budget: int) -> bool:
        """Return whether the trie uses more than ``budget`` bytes and can spill. A single string always fits."""
        return self._root.weight > budget and self._root.strings > 1

    def insert(self, content: bytes, owner: tuple, copies: int = 1) -> bool:
        """Insert ``copies`` occurrences of a string. Return False without inserting if it belongs to a spilled subtree."""
        path, depth = [self._root], 0
        while depth < len(content):
            children = path[-1].children
            first_byte = content[depth]
            if first_byte not in children:
                children[first_byte] = _Node(content[depth:])
                _update_subtree_stats(
                    [*path, children[first_byte]], _NODE_BYTES + len(content) - depth, 0
                )
            elif children[first_byte] is None:
                return False
            elif not content.startswith(children[first_byte].label, depth):
                children[first_byte] = _split_node(
                    children[first_byte], memoryview(content)[depth:]
                )
                _update_subtree_stats([*path, children[first_byte]], _NODE_BYTES, 0)
            path.append(children[first_byte])
            depth += len(children[first_byte].label)

        node = path[-1]
        if node.owner is None:
            _update_subtree_stats(path, 0, 1)
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.copies += copies
        return True

    def spill(self) -> Iterator[Terminal]:
        """Evict a large subtree, at most half the trie's size if possible, and return its terminals.

        Later inserts into that subtree are rejected, so a string's copies are either all in the trie or all spilled.
        At least one string remains in the trie.
        """
        path = [self._root]
        while True:
            node = max(
                filter(None, path[-1].children.values()), key=lambda child: child.weight
            )
            is_small_enough = 2 * node.weight <= self._root.weight or not any(
                node.children.values()
            )
            if is_small_enough and node.strings < self._root.strings:
                break
            path.append(node)
        path[-1].children[node.label[0]] = None
        _update_subtree_stats(path, -node.weight, -node.strings)
        return _iter_terminals(node, b"".join(ancestor.label for ancestor in path))


def _update_subtree_stats(
    path: list[_Node], weight_delta: int, strings_delta: int
) -> None:
    for node in path:
        node.weight += weight_delta
        node.strings += strings_delta


def _split_node(node: _Node, suffix: memoryview) -> _Node:
    """Split ``node`` at the longest common prefix of its label and ``suffix``, and return the new parent."""
    length = min(len(node.label), len(suffix))
    mismatches = np.frombuffer(node.label, np.uint8, length) != np.frombuffer(
        suffix, np.uint8, length
    )
    prefix_length = int(mismatches.argmax()) if mismatches.any() else length
    parent = _Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    parent.weight, parent.strings = node.weight, node.strings
    return parent


def _iter_terminals(root: _Node, root_prefix: bytes) -> Iterator[Terminal]:
    stack = [(root, root_prefix)]
    while stack:
        node, prefix = stack.pop()
        content = prefix + node.label
        if node.owner is not None:
            yield Terminal(content, node.owner, node.copies)
        stack.extend((child, content) for child in node.children.values() if child)

"""A compressed radix trie over byte strings that stays within a memory budget by spilling whole subtrees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Generic, TypeVar

Value = TypeVar("Value")

_NODE_OVERHEAD_BYTES = 400


@dataclass(eq=False)
class _Node(Generic[Value]):
    """A trie node. ``children`` are keyed by the first byte of their labels; a spilled child is None."""

    label: bytes
    children: dict[int, _Node | None] = field(default_factory=dict)
    value: Value | None = None


class PatriciaTrie(Generic[Value]):
    """Maps byte string keys to values, using ``merge`` to combine the values of duplicate keys."""

    def __init__(self, merge: Callable[[Value, Value], Value]) -> None:
        self._root, self._merge = _Node(b""), merge
        self.size = 0

    def insert(self, key: bytes, value: Value) -> bool:
        """Insert or merge ``value`` at ``key``. Return False without storing it if the key is in a spilled subtree."""
        node, depth = self._root, 0
        while depth < len(key):
            branch = key[depth]
            if branch not in node.children:
                node.children[branch] = _Node(key[depth:])
                self.size += len(key) - depth + _NODE_OVERHEAD_BYTES
            elif (child := node.children[branch]) is None:
                return False
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                node.children[branch] = _Node(
                    child.label[:prefix_length], {child.label[prefix_length]: child}
                )
                child.label = child.label[prefix_length:]
                self.size += _NODE_OVERHEAD_BYTES
            node = node.children[branch]
            depth += len(node.label)
        node.value = value if node.value is None else self._merge(node.value, value)
        return True

    def items(self) -> Iterator[tuple[bytes, Value]]:
        """Iterate over all key-value pairs in the trie."""
        return _iter_entries(self._root, b"")

    def spill(self, target_bytes: int) -> Iterator[tuple[bytes, Value]]:
        """Evict the largest subtrees and yield their entries, until at most ``target_bytes`` or one key remains."""
        node, prefix = self._root, b""
        while self.size > target_bytes and any(node.children.values()):
            subtree_sizes = [
                (_estimate_subtree_bytes(child), branch)
                for branch, child in node.children.items()
                if child
            ]
            (_, smallest_branch), *candidates = sorted(subtree_sizes)
            while candidates and self.size > target_bytes:
                subtree_bytes, branch = candidates.pop()
                yield from _iter_entries(node.children[branch], prefix)
                node.children[branch] = None
                self.size -= subtree_bytes
            node = node.children[smallest_branch]
            prefix += node.label


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def _iter_entries(root: _Node[Value], prefix: bytes) -> Iterator[tuple[bytes, Value]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack += [(key, child) for child in node.children.values() if child]


def _estimate_subtree_bytes(root: _Node) -> int:
    nodes = [root]
    for node in nodes:
        nodes += filter(None, node.children.values())
    return sum(len(node.label) + _NODE_OVERHEAD_BYTES for node in nodes)

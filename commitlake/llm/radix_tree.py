"""An adaptive radix tree over byte keys."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator


def common_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that ``a`` and ``b`` share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class Node:
    """The bytes that lead here from the parent, the value of the key that ends here, and the children.

    Children are told apart by their first byte.  A node changes its layout as
    it grows: up to 16 sorted bytes beside the children, then a table of 256
    places for up to 48 children, then one child slot for every byte.
    """

    __slots__ = "path", "value", "index", "children"

    def __init__(self, path: bytes = b""):
        self.path, self.value = path, None
        self.index: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def place(self, byte: int) -> int:
        """Where the child for ``byte`` stands among the children; -1 if there is none."""
        if self.index is None:
            return byte if self.children[byte] else -1
        return self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)

    def add(self, child: Node) -> None:
        byte, n = child.path[0], len(self.children)
        if self.index is not None and n == 48:
            slots: list[Node | None] = [None] * 256
            for old in self.children:
                slots[old.path[0]] = old
            self.index, self.children = None, slots
        elif n == 16:
            table = bytearray(256)
            for i, old in enumerate(self.children):
                table[old.path[0]] = i + 1
            self.index = table
        if self.index is None:
            self.children[byte] = child
        elif len(self.index) == 256:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            at = bisect(self.index, byte)
            self.index.insert(at, byte)
            self.children.insert(at, child)

    def in_order(self) -> Iterator[Node]:
        """The children by rising first byte."""
        if self.index is not None and len(self.index) == 256:
            return (self.children[i - 1] for i in self.index if i)
        return (c for c in self.children if c)

    def insert(self, key: bytes) -> Node:
        """The node at which ``key`` ends, below this one; made if it is new."""
        node, start = self, 0
        while start < len(key):
            at = node.place(key[start])
            if at < 0:
                leaf = Node(key[start:])
                node.add(leaf)
                return leaf
            child = node.children[at]
            if not key.startswith(child.path, start):
                same = common_length(child.path, key[start:start + len(child.path)])
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.add(child)
                node.children[at] = child = upper
            node, start = child, start + len(child.path)
        return node

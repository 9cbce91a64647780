"""An adaptive radix tree over byte strings: node layouts that grow, and paths without branches kept in one node."""

from __future__ import annotations

FEW, SOME, ALL = 16, 48, 256
ABSENT = 255


class Node:
    """A path of bytes, what ends after it, and the nodes below by their next byte.

    Up to 16 of them stand in a short list that is searched. Up to 48 are
    found through a table of 256 places, and more stand in a row of 256.
    """

    __slots__ = ("path", "end", "index", "below")

    def __init__(self, path: bytes = b"", end: object = None) -> None:
        self.path, self.end = path, end
        self.index, self.below = bytearray(), []

    def place(self, byte: int) -> int:
        """Where the node for a byte stands in `below`; -1 if there is none."""
        if self.index is None:
            return -1 if self.below[byte] is None else byte
        if len(self.below) <= FEW:
            return self.index.find(byte)
        return -1 if self.index[byte] == ABSENT else self.index[byte]

    def add(self, byte: int, node: Node) -> None:
        """Put a node under a byte that has none yet, in a larger layout if this one is full."""
        if self.index is None:
            self.below[byte] = node
            return
        if len(self.below) == SOME:
            self.below = [None if i == ABSENT else self.below[i] for i in self.index]
            self.index, self.below[byte] = None, node
            return
        if len(self.below) == FEW:
            table = bytearray([ABSENT]) * ALL
            for i, b in enumerate(self.index):
                table[b] = i
            self.index = table
        if len(self.below) < FEW:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.below)
        self.below.append(node)

    def children(self) -> list[Node]:
        return [node for node in self.below if node is not None]


def shared(a: bytes, b: bytes, start: int) -> int:
    """How many bytes `a` has in common with `b` from `start` on."""
    n = min(len(a), len(b) - start)
    if a[:n] == b[start:start + n]:
        return n
    return next(i for i in range(n) if a[i] != b[start + i])


def find(root: Node, key: bytes) -> Node:
    """The node where a key ends, made if need be. The root's own path stays empty."""
    node, at = root, 0
    while at < len(key):
        i = node.place(key[at])
        if i < 0:
            made = Node(key[at + 1:])
            node.add(key[at], made)
            return made
        child = node.below[i]
        n = shared(child.path, key, at + 1)
        if n < len(child.path):  # the key leaves this path: cut it in two
            upper = Node(child.path[:n])
            upper.add(child.path[n], child)
            child.path = child.path[n + 1:]
            node.below[i] = child = upper
        node, at = child, at + 1 + n
    return node

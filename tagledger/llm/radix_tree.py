"""An adaptive radix tree: byte strings in a trie whose nodes grow with their children.

A node skips the bytes that all keys below it share.  It keeps up to 4 or 16
children in a list, up to 48 behind an index of all bytes, and more in a table
with a place for every byte.
"""

from __future__ import annotations

from collections.abc import Iterator


class Few:
    """Children side by side, found by looking through their bytes."""

    __slots__ = ("letters", "nodes", "room")

    def __init__(self, room: int = 4):
        self.letters, self.nodes, self.room = bytearray(), [], room

    def get(self, letter: int) -> "Node | None":
        at = self.letters.find(letter)
        return self.nodes[at] if at >= 0 else None

    def put(self, letter: int, node: "Node") -> "Few | Indexed":
        """Add or replace a child; returns the layout that holds it, a larger one if this one is full."""
        at = self.letters.find(letter)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) < self.room:
            self.letters.append(letter)
            self.nodes.append(node)
        elif self.room == 4:
            self.room = 16
            return self.put(letter, node)
        else:
            return Indexed(zip(self.letters, self.nodes, strict=True)).put(letter, node)
        return self

    def __iter__(self) -> Iterator["Node"]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, and for every byte the number of its child, from 1."""

    __slots__ = ("numbers", "nodes")

    def __init__(self, children):
        self.numbers, self.nodes = bytearray(256), []
        for letter, node in children:
            self.put(letter, node)

    def get(self, letter: int) -> "Node | None":
        at = self.numbers[letter]
        return self.nodes[at - 1] if at else None

    def put(self, letter: int, node: "Node") -> "Indexed | Full":
        at = self.numbers[letter]
        if at:
            self.nodes[at - 1] = node
        elif len(self.nodes) < 48:
            self.nodes.append(node)
            self.numbers[letter] = len(self.nodes)
        else:
            return Full((b, self.nodes[n - 1]) for b, n in enumerate(self.numbers) if n).put(letter, node)
        return self

    def __iter__(self) -> Iterator["Node"]:
        return iter(self.nodes)


class Full:
    """A place for every byte."""

    __slots__ = ("nodes",)

    def __init__(self, children):
        self.nodes: list[Node | None] = [None] * 256
        for letter, node in children:
            self.nodes[letter] = node

    def get(self, letter: int) -> "Node | None":
        return self.nodes[letter]

    def put(self, letter: int, node: "Node") -> "Full":
        self.nodes[letter] = node
        return self

    def __iter__(self) -> Iterator["Node"]:
        return (n for n in self.nodes if n is not None)


class Node:
    """``path``: the bytes between the parent and this node; ``value``: that of the key that ends here."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value, self.children = path, value, Few()


def _common(a: bytes, b: bytes) -> int:
    """The number of leading bytes that are equal."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # the first low bytes are equal, the first high ones are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def insert(root: Node, key: bytes, value: object) -> None:
    """Add a key to the tree below ``root``, whose path is empty."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], value))
            return
        same = _common(child.path, key[at : at + len(child.path)])
        if same < len(child.path):  # the key leaves the path: part it there
            upper = Node(child.path[:same])
            child.path = child.path[same:]
            upper.children.put(child.path[0], child)
            node.children = node.children.put(key[at], upper)
            child = upper
        node, at = child, at + same
    node.value = value


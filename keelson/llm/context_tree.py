"""A context tree over bytes, mixed over all depths (context-tree weighting).

A byte is told by eight yes-or-no decisions, each made at a node: the bytes before it
(its context, latest first) and the bits already known.  A node estimates its decision
from counts, after Krichevsky and Trofimov.  Every context has a node of its own at
each depth, and the weight of a node against those one byte deeper is how well either
has coded the training text.

A byte with its context is one 64-bit key: the context's bytes, latest first, then the
byte.  Below the first two bytes of context the tree falls into parts that don't
touch each other, so any number of tasks can work on it; the trunk above them has at
most 65,536 nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TRUNK = 256 * 256


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5 (Stirling's series from x + 8)."""
    small = np.ones_like(x)
    for i in range(8):
        small *= np.where(x < 1e6, x + i, 1.0)
    y = np.where(x < 1e6, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(small)


def log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class Nodes:
    """Nodes of one depth: what they counted, and where each hangs one depth up."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    deeper: np.ndarray | None = None  # log probability that the nodes below give to their texts
    parent: np.ndarray | None = None

    @property
    def estimate(self) -> np.ndarray:
        """Probability of a one."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of a node's text, and the weight of its own estimate."""
        own = log_block(self.zeros, self.ones)
        if self.deeper is None:
            return own, np.ones(len(own))
        both = np.logaddexp(own, self.deeper)
        return both - np.log(2), np.exp(own - both)

    def above(self) -> Nodes:
        """The nodes with one byte of context less."""
        keys, self.parent = np.unique((self.keys >> np.uint64(16) << np.uint64(8)) | (self.keys & np.uint64(255)),
                                      return_inverse=True)
        zeros, ones, deeper = (np.bincount(self.parent, x, len(keys)) for x in (self.zeros, self.ones, self.weigh()[0]))
        return Nodes(keys, zeros, ones, deeper)


@dataclass
class Mixed:
    """What the nodes of one depth pass on to those below: the probability of a one
    that is settled so far, the weight left to deeper nodes, and the same if the tree
    ends here, because the text to learn from never went deeper."""

    settled: np.ndarray
    left: np.ndarray
    ended: np.ndarray

    @classmethod
    def of(cls, nodes: Nodes, settled: np.ndarray | float, left: np.ndarray | float) -> Mixed:
        weight = nodes.weigh()[1]
        return cls(settled + left * weight * nodes.estimate, left * (1 - weight), settled + left * nodes.estimate)

    def below(self, nodes: Nodes, parent: np.ndarray) -> Mixed:
        seen = nodes.zeros + nodes.ones > 0
        return Mixed.of(nodes, np.where(seen, self.settled[parent], self.ended[parent]),
                        np.where(seen, self.left[parent], 0.0))


def tree_part(keys: np.ndarray, counts: np.ndarray, depth: int) -> tuple[list[Nodes], np.ndarray]:
    """Nodes of the contexts in ``keys`` (distinct) from ``depth`` up to one byte of
    context, and each key's eight places among the deepest."""
    byte = keys & np.uint64(255)
    bits = np.arange(8, dtype=np.uint64)[:, None]
    known = (np.uint64(1) << bits) | (byte >> (np.uint64(8) - bits))
    is_one = (byte >> (np.uint64(7) - bits) & np.uint64(1)).astype(float)
    nodes, places = np.unique((keys >> np.uint64(8) << np.uint64(8)) | known, return_inverse=True)
    places = places.reshape(8, -1)
    ones = np.bincount(places.ravel(), (is_one * counts).ravel(), len(nodes))
    zeros = np.bincount(places.ravel(), ((1 - is_one) * counts).ravel(), len(nodes))
    levels = [Nodes(nodes, zeros, ones)]
    for _ in range(depth - 1):
        levels.append(levels[-1].above())
    return levels, places


def mix_trunk(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """What every node with one byte of context passes on, as three rows of a table
    with ``TRUNK`` columns, from the sums of :func:`tree_part` over all parts."""
    first = Nodes(keys.astype(np.uint64), zeros, ones, deeper)
    root = first.above()
    mixed = Mixed.of(root, 0.0, 1.0).below(first, first.parent)
    table = np.zeros((3, TRUNK))
    table[:, keys.astype(np.int64)] = mixed.settled, mixed.left, mixed.ended
    return table


def log10_of_bytes(keys: np.ndarray, counts: np.ndarray, depth: int, trunk: np.ndarray) -> np.ndarray:
    """Log10 probability of each key's byte in its context."""
    levels, places = tree_part(keys, counts, depth)
    mixed = Mixed(*trunk[:, levels[-1].keys.astype(np.int64)])
    for nodes in levels[-2::-1]:
        mixed = mixed.below(nodes, nodes.parent)
    # The deepest nodes leave nothing, so all is settled.
    one = mixed.settled[places]
    is_one = (keys >> (np.uint64(7) - np.arange(8, dtype=np.uint64)[:, None]) & np.uint64(1)) > 0
    return np.log10(np.where(is_one, one, 1 - one)).sum(axis=0)


def byte_keys(text: bytes, depth: int) -> np.ndarray:
    """The key of each byte of ``text`` but the first ``depth``, which are context only."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = len(data) - depth
    keys = data[depth:].copy()
    for back in range(1, depth + 1):
        keys |= data[depth - back:depth - back + count] << np.uint64(8 * (depth + 1 - back))
    return keys

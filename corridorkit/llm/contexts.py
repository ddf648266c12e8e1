"""Context-tree weighting over bytes, trained on counts.

A byte is eight binary decisions. Each decision has a Krichevsky-Trofimov estimate in every
context of 0 to ``DEPTH`` preceding bytes, and the estimates of all depths are mixed with the
weights that the training text gives them.

A gram is a number of ``DEPTH`` + 1 bytes: the preceding bytes, nearest first, then the byte
itself. Grams with the same nearest bytes form a subtree, so subtrees can be weighted apart.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
TOP = 2  # depth at which subtrees are weighted apart
END = b"\n"  # ends a text; never part of a word
HALF = np.log(0.5)

# log(gamma(n + 1/2) / gamma(1/2)) and log(n!) for small n; Stirling's series beyond.
SMALL = 1024
RISING = np.concatenate([[0], np.cumsum(np.log(np.arange(SMALL) + 0.5))])
FACTORIAL = np.concatenate([[0], np.cumsum(np.log(np.arange(1, SMALL + 1)))])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of at least 500."""
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these numbers of zeros and ones under the KT estimator."""

    def rising(n: np.ndarray) -> np.ndarray:
        return np.where(n < SMALL, RISING[np.minimum(n, SMALL)], log_gamma(np.maximum(n, SMALL) + 0.5) - 0.5 * np.log(np.pi))

    total = zeros + ones
    return rising(zeros) + rising(ones) - np.where(total < SMALL, FACTORIAL[np.minimum(total, SMALL)], log_gamma(np.maximum(total, SMALL) + 1.0))


def grams_of(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Grams of every byte of each line and of its end, and how many each line has.

    Before a line stand ``DEPTH`` line ends.
    """
    data = np.frombuffer(END * DEPTH + b"".join(line + END * DEPTH for line in lines), np.uint8)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    grams, own = data.astype(np.uint64), np.ones(len(data), bool)
    for back in range(1, DEPTH + 1):
        grams[back:] |= data[:-back] << np.uint64(8 * (DEPTH + 1 - back))
    own[:DEPTH] = False
    after = DEPTH + np.cumsum(sizes + DEPTH - 1)
    for back in range(1, DEPTH):
        own[after - back] = False
    return grams[own], sizes


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct values of sorted ``keys``, and the sums of ``values`` over each."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], *(np.add.reduceat(v, starts) for v in values)


class Decisions:
    """One binary decision, the ``bit``-th of a byte, in every context of the depths ``low`` to ``DEPTH``.

    A node's key is its context followed by the bits decided before. For each depth: ``keys`` in
    order, ``zeros`` and ``ones`` counted there, ``weighted`` log probabilities.
    """

    def __init__(self, bit: int, low: int) -> None:
        self.bit, self.low = bit, low
        self.keys, self.zeros, self.ones, self.weighted, self.mixed = {}, {}, {}, {}, {}

    def key(self, grams: np.ndarray, depth: int) -> np.ndarray:
        """The node that decides this bit of each gram in its context of ``depth`` bytes."""
        context = grams >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8)
        return context | (grams & np.uint64(255)) >> np.uint64(8 - self.bit)

    def count(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Count sorted grams at each depth, and weigh the estimates from the deepest up."""
        ones = np.where(grams >> np.uint64(7 - self.bit) & np.uint64(1), counts, 0)
        keys, zeros = self.key(grams, DEPTH), counts - ones
        below = np.zeros(0)
        for depth in range(DEPTH, self.low - 1, -1):
            if depth < DEPTH:  # drop the farthest byte of each context
                keys = keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)
            order = np.argsort(keys, kind="stable")
            keys, zeros, ones, *below = summed(keys[order], zeros[order], ones[order], *([below[order]] if len(below) else []))
            own = log_kt(zeros, ones)
            below = np.logaddexp(own, below[0]) + HALF if below else own
            self.keys[depth], self.zeros[depth], self.ones[depth], self.weighted[depth] = keys, zeros, ones, below

    def mix(self, passed: np.ndarray, left: np.ndarray) -> None:
        """Chance of a one at each node, from what shallower depths pass down to the nodes of depth ``low``.

        ``passed``: their share of the mixture; ``left``: the weight that remains for deeper nodes.
        """
        for depth in range(self.low, DEPTH + 1):
            keys, zeros, ones = self.keys[depth], self.zeros[depth], self.ones[depth]
            if depth > self.low:
                parents = np.searchsorted(self.keys[depth - 1], keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255))
                passed, left = passed[parents], left[parents]
            chance = (ones + 0.5) / (zeros + ones + 1)
            self.mixed[depth] = passed + left * chance
            stop = np.exp(log_kt(zeros, ones) + HALF - self.weighted[depth]) if depth < DEPTH else 1.0
            passed, left = passed + left * stop * chance, left * (1 - stop)

    def chance(self, grams: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Chance of the bit that each gram has, by its deepest known context; ``otherwise`` without one."""
        chance, open_ = otherwise.copy(), np.arange(len(grams))
        for depth in range(DEPTH, self.low - 1, -1):
            wanted, keys = self.key(grams[open_], depth), self.keys.get(depth, ())
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                chance[open_[found]] = self.mixed[depth][at[found]]
                open_ = open_[~found]
        return np.where(grams >> np.uint64(7 - self.bit) & np.uint64(1), chance, 1 - chance)

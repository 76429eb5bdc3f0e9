"""A model of sequences that mixes the predictions of several contexts, bit by bit.

A sequence is made of symbols: the words of a text, or the bytes of a word.
Every symbol is coded as the branches on its way down a Huffman tree.  For each
branch there is one predictor for the branch alone and one for each context, a
hash of the last few symbols; each gives the odds it has seen in training.  The
odds are combined in the logistic domain with weights that depend on how well
the contexts are known, and the result is refined by a table of corrections.
Weights and corrections start with what training sequences have taught and learn
from each sequence as it goes on, so a branch's probability depends only on what
stands before it.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

# Counters are well known from this many sightings on; a context's level is how many of these it has reached.
LEVELS = (1, 3, 12)
GATES = (len(LEVELS) + 1) ** 2
INPUTS = 3
# The shares of the longer and the shorter context to begin learning from, by level.
SHARES = np.array([0, 0.25, 0.4, 0.6])
# A sequence teaches the model after every so many symbols.
STEP = 64
RATE = 0.3
# How much a sequence must show to move what it started with by half.
TRUST = 20.0
CORRECTIONS = 12
# Log odds are stored in so many steps to one, above the two lowest bits of a byte, which hold the counter's level.
STEPS = 4


class Tree:
    """A Huffman tree over the symbols 0 to n - 1; every symbol has a code, whatever was counted."""

    def __init__(self, counts: np.ndarray):
        n = len(counts)
        heap = [(int(c) + 1, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        parent, branch = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, bool)
        for node in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left] = parent[right] = node
            branch[right] = True
            heapq.heappush(heap, (a + b, node))
        # All symbols climb to the root together, one branch at a time.
        at, levels = np.arange(n), []
        while (at != 2 * n - 2).any():
            levels.append((np.flatnonzero(at != 2 * n - 2), at[at != 2 * n - 2]))
            at = np.where(at != 2 * n - 2, parent[at], at)
        self.size = n - 1
        self.lengths = np.zeros(n, np.int32)
        for symbols, _ in levels:
            self.lengths[symbols] += 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.nodes, self.branches = np.zeros(self.lengths.sum(), np.uint32), np.zeros(self.lengths.sum(), bool)
        for height, (symbols, below) in enumerate(levels):
            place = self.starts[symbols] + self.lengths[symbols] - 1 - height
            self.nodes[place], self.branches[place] = parent[below] - n, branch[below]

    def walk(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many branches each symbol takes, and node and branch of all of them in turn."""
        lengths = self.lengths[symbols]
        places = np.repeat(self.starts[symbols] - np.cumsum(lengths) + lengths, lengths)
        places += np.arange(len(places))
        return lengths, self.nodes[places], self.branches[places]


class Layout(NamedTuple):
    """Where the counters of a model are: one for each node of the tree, then ``slots`` (a power of two) for each context."""

    tree: Tree
    orders: tuple[int, int]
    slots: int

    @property
    def cells(self) -> int:
        return self.tree.size + 2 * self.slots

    def contexts(self, symbols: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """For every symbol, a hash of as many symbols before it in its sequence as each order says."""
        place = places(sizes)
        state, hashes = np.zeros(len(symbols), np.uint32), []
        for back in range(1, self.orders[1] + 1):
            before = np.zeros(len(symbols), np.uint32)
            before[back:] = symbols[:-back]
            before += np.uint32(1)
            before[place < back] = 0
            state = (state ^ (state >> np.uint32(15))) * np.uint32(0x2C9277B5) + before
            if back in self.orders:
                hashes.append((state ^ (state >> np.uint32(16))) * np.uint32(0x9E3779B1))
        return hashes

    def counters(self, contexts: list[np.ndarray], lengths: np.ndarray, nodes: np.ndarray) -> list[np.ndarray]:
        """The counter of each branch, for the branch alone and in each context."""
        own, shift = nodes * np.uint32(0x85EBCA6B), np.uint32(33 - self.slots.bit_length())
        found = [nodes.astype(np.int64)]
        for k, context in enumerate(contexts):
            mixed = (np.repeat(context, lengths) ^ own) * np.uint32(0xC2B2AE35)
            found.append((mixed >> shift).astype(np.int64) + (self.tree.size + k * self.slots))
        return found

    def count(self, table: np.ndarray, symbols: np.ndarray, sizes: np.ndarray) -> None:
        """Add to ``table``, two numbers a counter, how often the sequences take the branches 0 and 1."""
        contexts = self.contexts(symbols, sizes)
        for start in range(0, len(symbols), 100_000):
            some = slice(start, start + 100_000)
            lengths, nodes, up = self.tree.walk(symbols[some])
            for counter in self.counters([c[some] for c in contexts], lengths, nodes):
                np.add.at(table, 2 * counter + up, table.dtype.type(1))


def places(sizes: np.ndarray) -> np.ndarray:
    """The place of each symbol in its sequence."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of branch 1 for pairs of counts in a row, with the level of each counter; 0 where nothing was seen."""
    pairs = counts.reshape(-1, 2)
    level = np.searchsorted(LEVELS, pairs.sum(1), side="right")
    logs = np.log((pairs[:, 1] + 0.3) / (pairs[:, 0] + 0.3))
    return (np.clip(np.rint(logs * STEPS), -31, 31) * 4 + level).astype(np.int8)


class Start(NamedTuple):
    """Weights and corrections that sequences start with, and how much each has been learned from."""

    weights: np.ndarray
    weights_seen: np.ndarray
    fixes: np.ndarray
    fixes_seen: np.ndarray


def _plain() -> Start:
    short, long = (s.ravel() for s in np.meshgrid(SHARES, SHARES, indexing="ij"))
    weights = np.stack([(1 - long) * (1 - short), (1 - long) * short, long], 1)
    return Start(weights, np.zeros_like(weights), np.zeros(CORRECTIONS), np.zeros(CORRECTIONS))


PLAIN = _plain()


def merged(parts: list[Start]) -> Start:
    """The mean of what was learned apart, by how much each part has seen."""
    values = []
    for value, seen in ((0, 1), (2, 3)):
        total = sum((p[seen] for p in parts), np.zeros_like(PLAIN[seen]))
        mean = sum((p[value] * p[seen] for p in parts), np.zeros_like(total)) / np.maximum(total, 1e-9)
        values += [np.where(total > 0, mean, PLAIN[value]), total]
    return Start(*values)


class Model:
    """Scores sequences with a table of log odds."""

    def __init__(self, layout: Layout, table: np.ndarray):
        self.layout, self.table = layout, table

    def bits(self, symbols: np.ndarray, sizes: np.ndarray, start: Start = PLAIN) -> np.ndarray:
        """The bits that each sequence takes, beginning with ``start``; they stand one after the other in ``symbols``."""
        n = len(sizes)
        own = Start(
            np.tile(start.weights, (n, 1)),
            np.full((n * GATES, INPUTS), TRUST),
            np.tile(start.fixes, n),
            np.full(n * CORRECTIONS, TRUST),
        )
        return self._follow(symbols, sizes, np.repeat(np.arange(n), sizes), places(sizes) // STEP, own)

    def learn(self, symbols: np.ndarray, sizes: np.ndarray, start: Start) -> Start:
        """What sequences should start with, after going on from ``start`` through these as if they were one."""
        own = Start(start.weights.copy(), start.weights_seen + TRUST, start.fixes.copy(), start.fixes_seen + TRUST)
        step = np.arange(len(symbols)) // (8 * STEP)
        self._follow(symbols, sizes, np.zeros(len(symbols), np.int64), step, own)
        return Start(own.weights, own.weights_seen - TRUST, own.fixes, own.fixes_seen - TRUST)

    def _follow(self, symbols: np.ndarray, sizes: np.ndarray, owner: np.ndarray, step: np.ndarray, own: Start) -> np.ndarray:
        """The bits of each owner's symbols; ``own`` learns from them after every step.

        Only one step's branches are held at a time.
        """
        order = np.argsort(step, kind="stable")
        symbols, owner, contexts = symbols[order], owner[order], [c[order] for c in self.layout.contexts(symbols, sizes)]
        total = np.zeros(len(own.fixes) // CORRECTIONS)
        begin = 0
        for end in np.cumsum(np.bincount(step)):
            some = slice(begin, end)
            begin = end
            lengths, nodes, up = self.layout.tree.walk(symbols[some])
            if not len(nodes):
                continue
            first, last = int(owner[some].min()), int(owner[some].max()) + 1
            whose = np.repeat(owner[some] - first, lengths)
            seen = [self.table[c] for c in self.layout.counters([c[some] for c in contexts], lengths, nodes)]
            gate = whose * GATES + (seen[1] & 3) * 4 + (seen[2] & 3)
            weights, weights_seen = (w[first * GATES : last * GATES] for w in own[:2])
            fixes, fixes_seen = (f[first * CORRECTIONS : last * CORRECTIONS] for f in own[2:])
            inputs = [(s >> 2) * np.float32(1 / STEPS) for s in seen]
            mixed = sum(weights[:, k].astype(np.float32)[gate] * x for k, x in enumerate(inputs))
            cell = whose * CORRECTIONS + np.clip(mixed + CORRECTIONS / 2, 0, CORRECTIONS - 1).astype(np.int64)
            refined = np.clip(mixed + fixes.astype(np.float32)[cell], -14, 14)
            chance = 1 / (1 + np.exp(-refined))
            error = up - chance
            total[first:last] -= np.bincount(whose, np.log2(1 - np.abs(error)), last - first)
            # Newton's method for each number by itself, with all the curvature seen so far.
            # Sure but wrong predictions have next to none, so their error bounds the change.
            spread = np.maximum(chance * (1 - chance), error * error)
            for k, x in enumerate(inputs):
                weights_seen[:, k] += np.bincount(gate, x * x * spread, len(weights))
                weights[:, k] += RATE * np.bincount(gate, x * error, len(weights)) / weights_seen[:, k]
            fixes_seen += np.bincount(cell, spread, len(fixes))
            fixes += RATE * np.bincount(cell, error, len(fixes)) / fixes_seen
        return total

"""An FM-index over word numbers: count and locate phrases in a text without scanning it."""

from __future__ import annotations

import numpy as np

#: Every so many words one suffix position is stored.
SAMPLE = 16


class RankBits:
    """A bit string that counts its ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        some = np.packbits(bits, bitorder="little")
        packed[: len(some)] = some
        self.blocks = packed.view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = self.blocks[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.blocks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Ranks of symbols in a sequence, one bit string for each bit of a symbol, highest first."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1 == 1
            self.levels.append((shift, RankBits(bit), int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            a, b = bits.ones(start), bits.ones(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one, count = bits.get(at), bits.ones(at)
            out |= one.astype(np.int64) << shift
            at = np.where(one, zeros + count, at - count)
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order. Zeros end a suffix: each is a symbol of its own, by position."""
    stops = np.flatnonzero(text == 0)
    rank = text + len(stops)
    rank[stops] = np.arange(len(stops))
    step = 1
    while True:
        # Behind a stop the order is settled, so what follows there does not matter.
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        order = np.argsort(rank * (int(rank.max()) + 2) + after, kind="stable")
        new = np.ones(len(text), bool)
        one, next_ = order[:-1], order[1:]
        new[1:] = (rank[one] != rank[next_]) | (after[one] != after[next_])
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new) - 1
        step *= 2
        if new.all() or step >= len(text):
            return order


class FMIndex:
    """Phrases of positive word numbers in a text whose zeros separate passages; it ends with a zero."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        bits = max(1, int(text.max()).bit_length())
        self.tree = WaveletTree(text[order - 1], bits)
        self.smaller = np.append(0, np.cumsum(np.bincount(text, minlength=1 << bits)))
        before_stop = np.append(True, text[:-1] == 0)
        kept = (order % SAMPLE == 0) | before_stop[order]
        self.sampled, self.positions = RankBits(kept), order[kept]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each phrase (rows of word numbers, filled up with zeros), last word first."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(phrases.shape[1]):
            live = np.flatnonzero((low < high) & (k < lengths))
            if not len(live):
                break
            word = phrases[live, lengths[live] - 1 - k]
            known = word < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, word = live[known], word[known]
            low[live] = self.smaller[word] + self.tree.rank(word, low[live])
            high[live] = self.smaller[word] + self.tree.rank(word, high[live])
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps to the left until a stored one."""
        out, steps = np.empty(len(at), np.int64), 0
        todo = np.arange(len(at))
        at = at.copy()
        while len(todo):
            found = self.sampled.get(at)
            out[todo[found]] = self.positions[self.sampled.ones(at[found])] + steps
            todo, at = todo[~found], at[~found]
            word = self.tree.symbol(at)
            at = self.smaller[word] + self.tree.rank(word, at)
            steps += 1
        return out

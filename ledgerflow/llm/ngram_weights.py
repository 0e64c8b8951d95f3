"""Hashed byte n-grams: counting them, and summing weights over them.

Texts are taken with a space before and two after, so that even one letter
has n-grams.  All work is on whole batches of bytes, never per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.arrow_text import utf8

_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

# Letters in lower case, digits as one digit, control characters as space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[48:58] = 48
FOLDED[:32] = 32


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return utf8(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("  ", pa.large_string()),
                                            pa.scalar("", pa.large_string())))


class Ngrams:
    """The n-grams of a batch of texts, as slots of ``2 ** bits`` for each length n."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...], bits: int):
        self.offsets, self.lengths, self.size = offsets, lengths, 1 << bits
        self.slots = []
        for k, n in enumerate(lengths):
            mixed = np.zeros(max(len(data) - n + 1, 0), np.uint32)
            for i in range(n):
                mixed += data[i:i + len(mixed)].astype(np.uint32) * _PRIMES[i]
            mixed ^= mixed >> 15
            mixed *= np.uint32(0x2C1B3C6D)
            self.slots.append((mixed >> np.uint32(32 - bits)).astype(np.int32) + k * self.size)

    def _ranges(self, n: int) -> np.ndarray:
        return np.stack([self.offsets[:-1], self.offsets[1:] - n + 1], 1)

    def total(self) -> np.ndarray:
        """The number of n-grams of each text."""
        return sum(self.offsets[1:] - self.offsets[:-1] - n + 1 for n in self.lengths)

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """For each text and column of ``weights``, the sum over the text's n-grams."""
        sums = np.zeros((len(self.offsets) - 1, weights.shape[1]))
        for n, slots in zip(self.lengths, self.slots):
            ends = self._ranges(n).ravel()
            for column in range(weights.shape[1]):
                each = np.append(weights[:, column][slots], np.float32(0))
                sums[:, column] += np.add.reduceat(each, ends)[::2]
        return sums

    def counts(self, text: int) -> np.ndarray:
        """How often each slot occurs in one text."""
        found = [slots[a:b] for n, slots in zip(self.lengths, self.slots) for a, b in [self._ranges(n)[text]]]
        return np.bincount(np.concatenate(found), minlength=self.size * len(self.lengths))

    def all_counts(self, texts: np.ndarray) -> np.ndarray:
        """How often each slot occurs in the texts that ``texts`` marks."""
        total = np.zeros(self.size * len(self.lengths), np.int64)
        for n, slots in zip(self.lengths, self.slots):
            change = np.zeros(len(slots) + 1, np.int32)
            a, b = self._ranges(n)[texts].T
            np.add.at(change, a, 1)
            np.add.at(change, b, -1)
            total += np.bincount(slots[np.cumsum(change[:-1]) > 0], minlength=len(total))
        return total

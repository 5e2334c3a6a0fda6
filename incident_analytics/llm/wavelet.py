"""Wavelet matrix: a sequence of integers as bit planes with rank support.

Plane by plane, from the highest bit, the sequence is parted stably into the
values with a 0 and those with a 1.  With running counts of ones every value
can be read, counted and found in a number of steps equal to its bits,
without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

#: Bits between two stored counts of ones.
RANK_BITS = 512
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class BitPlane:
    """Bits with rank and select; ``packed`` has the first bit highest."""
    def __init__(self, packed, size: int, ranks=None):
        self.packed, self.size = packed, size
        if ranks is None:
            step = RANK_BITS // 8
            ones = _ONES[packed]
            ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), step),
                                                                   dtype=np.int64))
                                    if len(ones) else []]).astype(np.uint32)
        self.ranks = ranks
        self.ones = int(ranks[-1])
        self.zeros = size - self.ones

    def __getitem__(self, at: int) -> int:
        return int(self.packed[at >> 3]) >> (7 - (at & 7)) & 1

    def rank(self, bit: int, end: int) -> int:
        """How many of the first ``end`` bits equal ``bit``."""
        block, byte = end // RANK_BITS, end >> 3
        ones = int(self.ranks[block]) + int(_ONES[self.packed[block * RANK_BITS // 8:byte]].sum())
        if end & 7:
            ones += int(_ONES[int(self.packed[byte]) >> (8 - (end & 7))])
        return ones if bit else end - ones

    def select(self, bit: int, nth: int) -> int:
        """The place of the ``nth`` (from 0) bit that equals ``bit``."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            if self.rank(bit, middle + 1) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def unpack(self):
        return np.unpackbits(self.packed, count=self.size).view(bool)


class WaveletMatrix:
    """``planes`` from the highest bit to the lowest."""
    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, values, bits: int) -> WaveletMatrix:
        """Of unsigned integers below ``2 ** bits``."""
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = values & values.dtype.type(1 << shift) != 0
            planes.append(BitPlane(np.packbits(ones), len(values)))
            # Taking by place is faster than by a mask of random bits.
            values = np.concatenate([values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))])
        return cls(planes, len(values))

    def __getitem__(self, at: int) -> int:
        value = 0
        for plane in self.planes:
            bit = plane[at]
            value = value << 1 | bit
            at = plane.rank(bit, at) + bit * plane.zeros
        return value

    def _range_of(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in the first ``end`` places lie
        below the last plane."""
        start = 0
        for i, plane in enumerate(self.planes):
            bit = value >> (len(self.planes) - 1 - i) & 1
            start, end = [plane.rank(bit, at) + bit * plane.zeros for at in (start, end)]
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` in the first ``end`` places, or in all."""
        start, end = self._range_of(value, self.size if end is None else end)
        return end - start

    def find(self, value: int, nth: int) -> int:
        """The place of the ``nth`` (from 0) occurrence of ``value``."""
        at = self._range_of(value, self.size)[0] + nth
        for i, plane in enumerate(reversed(self.planes)):
            bit = value >> i & 1
            at = plane.select(bit, at - bit * plane.zeros)
        return at

    def values(self):
        """The whole sequence, merged back plane by plane."""
        out = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for shift, plane in enumerate(reversed(self.planes)):
            ones, merged = plane.unpack(), np.empty_like(out)
            merged[~ones] = out[:plane.zeros]
            merged[ones] = out[plane.zeros:] | (1 << shift)
            out = merged
        return out

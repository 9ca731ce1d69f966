"""A wavelet matrix: a sequence of token ids kept as bit planes that answer queries in place.

The first plane holds the top bit of every id in order.  The ids are then
dealt into those with a 0 and those with a 1, each in order, and the next plane
holds the next bit of that arrangement, and so on.  Counting the ones before a
position leads from plane to plane, so any id can be read, counted or found
without unpacking the sequence.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import zstandard

_BLOCK = 64  # bytes of a plane between two entries of its directory of ones
_AT_ONCE = 1 << 17  # ids dealt at once: few enough to stay in a processor's cache, and whole bytes of a plane


class BitPlane:
    """Packed bits with a directory for rank and select."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        ones = np.bitwise_count(packed).astype(np.int64)
        sums = np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK)) if len(ones) else ones
        self._before = np.concatenate([[0], np.cumsum(sums)])

    def bit(self, at: int) -> int:
        return int(self.packed[at >> 3] >> (at & 7) & 1)

    def rank(self, bit: int, at: int) -> int:
        """How many of the bits before ``at`` are ``bit``."""
        block = (at >> 3) // _BLOCK
        inside = self.packed[block * _BLOCK:at >> 3]
        ones = int(self._before[block]) + int(np.bitwise_count(inside).sum(dtype=np.int64))
        if at & 7:
            ones += int(self.packed[at >> 3] & (1 << (at & 7)) - 1).bit_count()
        return ones if bit else at - ones

    def select(self, bit: int, k: int) -> int:
        """Position of the ``k``-th ``bit``, from 0."""
        before = self._before if bit else np.arange(len(self._before)) * _BLOCK * 8 - self._before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = self.unpacked(block * _BLOCK, _BLOCK)
        return block * _BLOCK * 8 + int(np.flatnonzero(bits == bool(bit))[k - int(before[block])])

    def unpacked(self, first_byte: int = 0, n_bytes: int | None = None) -> np.ndarray:
        part = self.packed[first_byte:None if n_bytes is None else first_byte + n_bytes]
        return np.unpackbits(part, count=min(8 * len(part), self.length - 8 * first_byte), bitorder="little").view(bool)


class WaveletMatrix:
    """Ids of one shard.  The planes hold ranks in the sorted list of its different ids, so few planes do."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: list[BitPlane], zeros: list[int]):
        self.length, self.alphabet, self.planes, self.zeros = length, alphabet, planes, zeros

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        seen = np.zeros(int(ids.max()) + 1 if len(ids) else 0, bool)
        seen[ids] = True
        alphabet = np.flatnonzero(seen)
        codes = (np.cumsum(seen) - 1).astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)[ids]
        planes, zeros = [], []
        for level in reversed(range(max(0, len(alphabet) - 1).bit_length())):
            packed, low, high = [], [], []
            for at in range(0, len(codes), _AT_ONCE):
                part = codes[at:at + _AT_ONCE]
                bits = part & codes.dtype.type(1 << level) != 0
                packed.append(np.packbits(bits, bitorder="little"))
                low.append(part[np.flatnonzero(~bits)])  # positions index several times faster than masks
                high.append(part[np.flatnonzero(bits)])
            planes.append(BitPlane(np.concatenate(packed), len(codes)))
            zeros.append(sum(map(len, low)))
            codes = np.concatenate(low + high)
        return cls(len(ids), alphabet, planes, zeros)

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        code = 0
        for plane, zeros in zip(self.planes, self.zeros):
            bit = plane.bit(at)
            code = code << 1 | bit
            at = plane.rank(bit, at) + zeros * bit
        return int(self.alphabet[code])

    def _range(self, token: int, stop: int) -> tuple[int, int, list[int]] | None:
        """Where occurrences of ``token`` before ``stop`` end up below the last plane, and the bits that lead there."""
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return None
        start, bits = 0, [code >> level & 1 for level in reversed(range(len(self.planes)))]
        for plane, zeros, bit in zip(self.planes, self.zeros, bits):
            start, stop = (plane.rank(bit, at) + zeros * bit for at in (start, stop))
        return start, stop, bits

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of an id between two positions."""
        found = [self._range(token, at) for at in (start, self.length if stop is None else stop)]
        return 0 if found[0] is None else found[1][1] - found[0][1]

    def find(self, token: int, k: int) -> int | None:
        """Position of the ``k``-th occurrence of an id, from 0; None if there are fewer."""
        found = self._range(token, self.length)
        if found is None or k >= found[1] - found[0]:
            return None
        at = found[0] + k
        for plane, zeros, bit in zip(self.planes[::-1], self.zeros[::-1], found[2][::-1]):
            at = plane.select(bit, at - zeros * bit)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        codes = np.zeros(self.length, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            above, zero, one = np.empty_like(codes), 0, zeros
            for at in range(0, self.length, _AT_ONCE):
                bits, part = plane.unpacked(at // 8, _AT_ONCE // 8), above[at:at + _AT_ONCE]
                low, high = np.flatnonzero(~bits), np.flatnonzero(bits)
                part[low] = codes[zero:zero + len(low)]
                part[high] = codes[one:one + len(high)] | codes.dtype.type(1 << level)
                zero, one = zero + len(low), one + len(high)
            codes = above
        return self.alphabet.astype("<u4")[codes]

    def to_bytes(self) -> bytes:
        """A header and the planes, each compressed on its own."""
        compress = zstandard.ZstdCompressor(level=1).compress
        parts = [compress(self.alphabet.astype("<u4").tobytes()), *(compress(p.packed.tobytes()) for p in self.planes)]
        header = json.dumps({"length": self.length, "zeros": self.zeros, "sizes": list(map(len, parts))}).encode()
        return b"".join([struct.pack("<I", len(header)), header, *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        at = 4 + struct.unpack_from("<I", data)[0]
        header, parts = json.loads(data[4:at]), []
        for size in header["sizes"]:
            parts.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(data[at:at + size]), np.uint8))
            at += size
        planes = [BitPlane(p, header["length"]) for p in parts[1:]]
        return cls(header["length"], parts[0].view("<u4").astype(np.int64), planes, header["zeros"])

"""CRC-32 of any substrings of a text after one scan over it.

CRCs are linear over single bits: the CRC of a prefix, carried on over as many
zero bytes as a substring is long, cancels out of the CRC of the longer prefix
that ends with the substring.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

_POLYNOMIAL = np.uint32(0xEDB88320)
_ONES = np.uint32(0xFFFFFFFF)
LANE = 256


def _lookup(basis: np.ndarray) -> np.ndarray:
    """Four tables of 256 from where a linear map takes each of 32 bits."""
    values = np.arange(256)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        table ^= np.where((values >> bit) & 1, basis.reshape(4, 8)[:, bit, None], np.uint32(0))
    return table


class _Tables(NamedTuple):
    byte: np.ndarray  # one byte onwards
    near: np.ndarray  # over 0 to LANE - 1 zero bytes
    far: list[np.ndarray]  # over LANE, 2 * LANE, 4 * LANE... zero bytes


@cache
def _tables() -> _Tables:
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> np.uint32(1)) ^ np.where(byte & 1, _POLYNOMIAL, np.uint32(0))
    basis = np.uint32(1) << np.arange(32, dtype=np.uint32)
    near = []
    for _ in range(LANE):
        near.append(_lookup(basis))
        basis = byte[basis & 255] ^ (basis >> np.uint32(8))
    far = []
    for _ in range(24):
        far.append(_lookup(basis))
        basis = _apply(far[-1], basis)
    return _Tables(byte, np.stack(near), far)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def carry(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each CRC after so many further zero bytes."""
    tables = _tables()
    near = zeros & (LANE - 1)
    out = (tables.near[near, 0, crc & 255] ^ tables.near[near, 1, crc >> 8 & 255]
           ^ tables.near[near, 2, crc >> 16 & 255] ^ tables.near[near, 3, crc >> 24])
    for bit, table in enumerate(tables.far):
        if not (zeros >> 8 >> bit).any():
            break
        chosen = np.flatnonzero(zeros >> 8 >> bit & 1)
        out[chosen] = _apply(table, out[chosen])
    return out


class RunningCrc:
    """The running CRCs of some bytes, from which :meth:`of` derives others."""

    def __init__(self, data: np.ndarray):
        # Lanes are scanned side by side, each from zero.
        tables, lanes = _tables(), -(-len(data) // LANE)
        columns = np.zeros(lanes * LANE, np.uint8)
        columns[:len(data)] = data
        columns = np.ascontiguousarray(columns.reshape(lanes, LANE).T)
        self.inside = np.zeros((LANE + 1, lanes + 1), np.uint32)
        for at in range(LANE):
            crc = self.inside[at, :lanes]
            self.inside[at + 1, :lanes] = tables.byte[(crc ^ columns[at]) & 255] ^ (crc >> 8)
        # What comes before a lane is carried on to its beginning.
        before, a = [0], tables.far[0].tolist()
        for own in self.inside[LANE, :lanes].tolist():
            c = before[-1]
            before.append(a[0][c & 255] ^ a[1][c >> 8 & 255] ^ a[2][c >> 16 & 255] ^ a[3][c >> 24] ^ own)
        self.before = np.array(before, np.uint32)

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        lane, at = end // LANE, end % LANE
        return carry(self.before[lane], at) ^ self.inside[at, lane]

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The usual CRC-32 of each ``data[begin:end]``."""
        length = end - begin
        return self._prefix(end) ^ carry(self._prefix(begin) ^ _ONES, length) ^ _ONES

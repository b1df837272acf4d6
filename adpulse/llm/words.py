"""Words of whole Arrow text columns as NumPy arrays of 64-bit hashes.

Every text operator works on these arrays instead of Python strings: a block
of texts is one byte array, words are found and hashed with a handful of
vectorised passes, and memory stays proportional to the block.

A word is a run of ASCII letters, digits and non-ASCII characters; callers
lower-case texts before (``F.lower``) where case should not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, SYMBOL = 0, 1, 2
_BYTES = np.arange(256)
_IS_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | \
    ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Byte classes for words alone, and for words and runs of symbols.
WORDS_ONLY = np.where(_IS_WORD, WORD, SPACE).astype(np.uint8)
WORDS_AND_SYMBOLS = np.where(_IS_WORD, WORD, np.where((_BYTES <= 32) | (_BYTES == 127), SPACE, SYMBOL)).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SHINGLE = 5


class Block(NamedTuple):
    """Some consecutive rows of a text column: rows[0] up to rows[1], their
    bytes, and where each row's bytes begin (with one closing offset)."""

    rows: tuple[int, int]
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes of a block; ``first[i]:first[i + 1]`` are row i's words.
    ``begin`` and ``end`` are byte positions within the block."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = 1 << 18) -> Iterator[Block]:
    """Cut a text column into blocks of about ``block_bytes``; a longer text
    is a block of its own.  Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield Block((row, after), data[offsets[row]:offsets[after]], offsets[row:after + 1] - offsets[row])
        row = after


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n + 1:
        size = max(n + 1, 1 << 18)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def find_words(block: Block, classes: np.ndarray = WORDS_ONLY) -> Words:
    """Hash every run of one byte class (spaces apart) of each row."""
    data, offsets = block.data, block.offsets
    n = len(data)
    kind = classes.take(data, mode="clip")
    change = np.empty(n + 1, bool)
    change[1:n] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    begin, end = edges[:-1], edges[1:]
    real = kind[begin] != SPACE if n else np.empty(0, bool)
    begin, end = begin[real], end[real]
    up, down = powers_up_to(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES.take(data, mode="clip") * up[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, offsets), begin, end)


class Shingles(NamedTuple):
    """Hashes of runs of words; ``first[i]:first[i + 1]`` are row i's runs.
    ``begin`` and ``end`` are positions in the block's words."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def shingles(words: Words, length: int = SHINGLE) -> Shingles:
    """All runs of ``length`` consecutive words of each row.  A row with fewer
    words has one shingle of all of them."""
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    here = np.arange(len(hashes))
    total = hashes.copy()
    factor = 1
    for step in range(1, min(length, len(hashes))):
        factor = factor * int(_BASE) % (1 << 64)
        following = np.where(here[:-step] + step < last[:-step], hashes[step:], np.uint64(0))
        total[:-step] += following * np.uint64(factor)
    valid = np.flatnonzero((here + length <= last) | (here == np.repeat(first[:-1], counts)))
    each = np.where(counts, np.maximum(counts - length + 1, 1), 0)
    return Shingles(mix(total[valid]), np.concatenate([[0], np.cumsum(each)]), valid,
                    np.minimum(valid + length, last[valid]))


def row_digests(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each row's whole word sequence."""
    up, down = powers_up_to(len(words.hashes))
    out = []
    for salt in (1, 2):
        total = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(mix(words.hashes + np.uint64(salt)) * up[:len(words.hashes)], out=total[1:])
        out.append(mix((total[words.first[1:]] - total[words.first[:-1]]) * down[words.first[:-1]]))
    return out[0], out[1]


def row_of(first: np.ndarray) -> np.ndarray:
    """The row each element belongs to, from where the rows begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))

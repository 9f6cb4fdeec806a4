"""Hashes of many texts at once, computed on numpy views of Arrow string columns.

A slice is a run of whole texts whose bytes lie one after another in a buffer.
Every substring of the buffer gets a 64-bit hash from two prefix sums, so words,
shingles and byte windows of a whole slice are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# A worker needs many times the size of a slice, and keeps part of that memory between tasks.
SLICE_BYTES = 1 << 18
# For steps that fold repeats within a slice.
WIDE_SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.ones(size, dtype=np.uint64)
    done = 1
    while done < size:
        step = min(done, size - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of the hash base, or of its inverse, modulo 2**64."""
    size = max(SLICE_BYTES * 2, 1 << int(count).bit_length())
    return _powers(size, pow(_BASE, -1, 1 << 64) if inverse else _BASE)[:count]


class Slice:
    """``rows`` texts from row ``first`` of a batch; text i covers bytes starts[i]:starts[i + 1]."""

    def __init__(self, first: int, data: np.ndarray, starts: np.ndarray):
        self.first, self.data, self.starts, self.rows = first, data, starts, len(starts) - 1

    def prefix_sums(self) -> np.ndarray:
        """S with S[j] - S[i] = hash of bytes i:j times base**i."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * powers(len(self.data)), out=sums[1:])
        return sums

    def words(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, text numbers and byte starts of all maximal runs of bytes of one kind.

        ``kinds`` gives the kind of every byte; bytes of kind 0 (or False) are in no word.
        """
        kind = np.zeros(len(self.data) + 2, dtype=kinds.dtype)
        kind[1:-1] = kinds[self.data]
        edge = kind[1:] != kind[:-1]
        edge[self.starts] = True
        begin = np.flatnonzero(edge & (kind[1:] != 0))
        end = np.flatnonzero(edge & (kind[:-1] != 0))
        sums = self.prefix_sums()
        hashes = mix((sums[end] - sums[begin]) * powers(len(self.data) + 1, inverse=True)[begin])
        return hashes, np.searchsorted(self.starts, begin, side="right") - 1, begin


def slices(texts: pa.Array, table: np.ndarray | None = None, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``size`` bytes; null texts are empty.

    ``table`` maps every byte to another one first, for example ``LOWER``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        part = data[offsets[row]:offsets[stop]]
        yield Slice(row, part if table is None else table[part], offsets[row:stop + 1] - offsets[row])
        row = stop


def word_bytes(separators: bytes) -> np.ndarray:
    """A table that marks every byte except ``separators``."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words and the text each lies in.

    A text with fewer words gives one shingle, its whole word sequence.
    """
    count = np.bincount(owner, minlength=rows)
    first = np.concatenate(([0], np.cumsum(count)))
    out, own = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    if len(hashes) >= size:
        out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
        for k in range(size):
            out = mix(out + hashes[k:len(hashes) - size + 1 + k] + np.uint64(k + 1))
        whole = owner[:len(out)] == owner[size - 1:]
        out, own = out[whole], owner[:len(whole)][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    extra = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        more = count[short] > k
        extra[more] = mix(extra[more] + hashes[first[short[more]] + k] + np.uint64(k + 1))
    extra = mix(extra ^ count[short].astype(np.uint64))
    return np.concatenate((out, extra)), np.concatenate((own, short))


#: Marks ASCII digits, small letters and every byte of a character outside ASCII.
LETTERS = np.ones(256, dtype=bool)
LETTERS[:0x30] = LETTERS[0x3A:0x61] = LETTERS[0x7B:0x80] = False


#: Runs of letters and digits are words, and so are runs of other visible characters.
LETTERS_AND_SIGNS = np.where(LETTERS, 1, 2).astype(np.uint8)
LETTERS_AND_SIGNS[:0x21] = 0


def word_buckets(part: Slice, bits: int, kinds: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """A number below 2**bits for every word of a slice, and how many words each text has."""
    hashes, owner, _ = part.words(kinds)
    return (hashes >> np.uint64(64 - bits)).astype(np.int32), np.bincount(owner, minlength=part.rows)

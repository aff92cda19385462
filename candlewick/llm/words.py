"""Words of whole Arrow columns of text as 64-bit hashes, computed with numpy over the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes hashed at a time; working memory is about 40 times this, or 40 times one longer text.
CHUNK_BYTES = 1 << 19

# Odd, so that powers of it have inverses modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table over bytes: True where the byte ends a word."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# White space of ASCII; every other byte belongs to a word.
WHITE_SPACE = separators((0x09, 0x0D), (0x20, 0x20))

# All of ASCII but digits and letters; capital letters count as lower case, so they belong to words.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix((lowered + np.uint64(1)) * np.uint64(_BASE))


_BYTE_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for consecutive rows of a string column; nulls are empty."""
    pieces = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for piece in pieces:
        if piece.null_count:
            piece = pc.fill_null(piece, "")
        wide = piece.cast(pa.large_string())
        if len(wide):
            _, offsets, data = wide.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
            data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
            row = 0
            while row < len(wide):
                end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
                end = min(max(end, row + 1), len(wide))
                own = offsets[row : end + 1]
                yield first + row, data[own[0] : own[-1]], own - own[0]
                row = end
        first += len(wide)


def hash_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts, A-Z lowered, and each text's first word in them.

    Text ``i`` has the words ``hashes[first[i]:first[i + 1]]``.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separator[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(pow(_BASE, -1, 1 << 64), n)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def hash_stems(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """Hashes of the first ``sizes`` bytes of each word that :func:`hash_words` finds; 0 where a word is no longer."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separator[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, n), out=sums[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), n)[starts]
    return np.stack(
        [np.where(starts + k < ends, mix((sums[np.minimum(starts + k, n)] - sums[starts]) * back), np.uint64(0)) for k in sizes]
    )


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives a single word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    hashes, _ = hash_words(data, np.array([0, len(data)]), np.zeros(256, dtype=bool))
    return int(hashes[0])


def hash_shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words (a shorter text: its whole sequence), and firsts as above."""
    steps = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    # Words beyond the end of a text count as zero, so a short text's only shingle is its own sequence.
    last = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        total += np.where(at + k < last, padded[k : k + len(hashes)] * steps[k], np.uint64(0))
    keep = (at + size <= last) | (np.repeat(first[:-1], counts) == at) & (np.repeat(counts, counts) < size)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), kept[first]

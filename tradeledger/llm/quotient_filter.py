"""Counting quotient filters: compact, lossless tables of how often keys of up to 64 bits occur.

A key is scattered by an invertible permutation and split: its top bits, the
quotient, say where in the table it belongs, the rest, the remainder, is stored there
in full.  Nothing is lost, so a filter gives back exactly the keys and counts it was
built from, in the order of the scattered keys.  Filters in that order merge like
sorted lists.
"""

from __future__ import annotations

import numpy as np

# An odd factor and its inverse modulo 2^64, and so modulo any smaller power of two.
_FACTOR = 0x9E3779B97F4A7C15
_BACK = pow(_FACTOR, -1, 2 ** 64)


def _mixed(keys: np.ndarray, factor: int, width: int) -> np.ndarray:
    mask = np.uint64(2 ** width - 1)
    keys = keys.astype("u8") * np.uint64(factor) & mask
    return (keys ^ (keys >> np.uint64((width + 1) // 2))) * np.uint64(factor) & mask


def scattered(keys: np.ndarray, width: int = 64) -> np.ndarray:
    """The keys below 2^width, permuted so that any set of them spreads evenly."""
    return _mixed(keys, _FACTOR, width)


def gathered(keys: np.ndarray, width: int = 64) -> np.ndarray:
    """Undoes ``scattered``."""
    return _mixed(keys, _BACK, width)


def counted(keys: np.ndarray, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scattered keys, rising, and how often each occurs."""
    return merged([(np.sort(scattered(keys, width)), np.ones(len(keys), "i8"))])


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted (keys, counts) from several; the stable sort merges their rising runs."""
    keys = np.concatenate([np.zeros(0, "u8"), *(k for k, _ in parts)])
    counts = np.concatenate([np.zeros(0, "i8"), *(c for _, c in parts)])
    if len(parts) > 1:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def packed(keys: np.ndarray, counts: np.ndarray, width: int = 64) -> bytes:
    """The filter of rising distinct keys below 2^width.

    The keys of a quotient stand in one run, as near to the quotient's own slot as the
    runs before it allow.  One bit a slot marks quotients in use, one the ends of runs.
    Counts take a byte; larger ones are listed at the end.
    """
    n = len(keys)
    spare = max(width - n.bit_length() if n else width, 0)  # bits of the remainder
    size = (spare + 7) // 8
    quotients = (keys >> np.uint64(spare)).astype("i8") if spare < 64 else np.zeros(n, "i8")
    slots = np.maximum.accumulate(quotients - np.arange(n)) + np.arange(n)
    length = int(max(slots[-1], quotients[-1])) + 1 if n else 0
    used, ends = np.zeros(length, bool), np.zeros(length, bool)
    used[quotients] = True
    ends[slots[np.append(quotients[1:] != quotients[:-1], True)[:n]]] = True
    rest = np.zeros((length, size), "u1")
    low = keys & np.uint64((1 << spare) - 1)
    rest[slots] = low.astype("<u8").view("u1").reshape(n, 8)[:, :size]
    small = np.zeros(length, "u1")
    small[slots] = np.minimum(counts, 255)
    large = counts[counts >= 255].astype("<i8")
    head = np.array([length, spare, len(large)], "<i8")
    return b"".join(x.tobytes() for x in (head, np.packbits(used), np.packbits(ends), rest, small, large))


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The (keys, counts) that ``packed`` was given."""
    length, spare, larger = (int(x) for x in np.frombuffer(data, "<i8", 3))
    size, bits, at = (spare + 7) // 8, (length + 7) // 8, 24
    used = np.flatnonzero(np.unpackbits(np.frombuffer(data, "u1", bits, at), count=length))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data, "u1", bits, at + bits), count=length))
    at += 2 * bits
    starts = np.maximum(used, np.append(0, ends[:-1] + 1)[:len(ends)])
    lengths = ends - starts + 1
    slots = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    low = np.zeros((len(slots), 8), "u1")
    low[:, :size] = np.frombuffer(data, "u1", length * size, at).reshape(length, size)[slots]
    at += length * size
    keys = low.view("<u8").ravel().astype("u8")
    if spare < 64:
        keys |= np.repeat(used, lengths).astype("u8") << np.uint64(spare)
    counts = np.frombuffer(data, "u1", length, at)[slots].astype("i8")
    counts[counts == 255] = np.frombuffer(data, "<i8", larger, at + length)
    return keys, counts

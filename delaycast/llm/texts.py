"""Scans of whole batches of texts with NumPy.

Arrow stores a batch of texts as one UTF-8 buffer with the bounds of each
text.  The functions here work on that buffer, so no Python object is made
per text or word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two prime moduli below 2**31, each with the base of its polynomial.
FIELDS = ((2147483647, 916132831), (2147483629, 1200556037))
# Bytes hashed at a time; longer spans are put together from such chunks.
CHUNK = 1 << 16
# Texts are handled in slices of about this many bytes.
SLICE_BYTES = 4 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds a few MB of text at most.

    A single text longer than that stays whole, in a piece of its own.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the n + 1 bounds of the texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes outside ``gap``; none crosses a text's bounds."""
    return runs(~gap[data], bounds)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes marked ``inside``; none crosses a text's bounds."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    firsts = bounds[:-1][bounds[:-1] < len(inside)]
    lasts = bounds[1:][bounds[1:] > 0] - 1
    starts[firsts] = inside[firsts]
    ends[lasts] = inside[lasts]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def cut_out(data: np.ndarray, inside: np.ndarray, lengths: np.ndarray) -> pa.LargeStringArray:
    """The marked bytes as strings of the given lengths."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(data[inside]))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring bounds."""
    out = np.zeros(len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=out.dtype)
    return out


def powers(prime: int, base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        step = pow(base, len(out), prime)
        out = np.concatenate([out, out * np.uint64(step) % np.uint64(prime)])
    return out[:n]


def fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fields: tuple = FIELDS
) -> np.ndarray:
    """Polynomial fingerprint of each span of bytes, one row per field.

    Spans are in ascending order and don't overlap.  The fingerprint of a
    span is the sum of (byte + 1) * base**position; a span over several
    chunks is put together by ``f(ab) = f(a) + base**len(a) * f(b)``, so
    chunks can be hashed apart from each other and a text may have any length.
    """
    out = np.zeros((len(fields), len(starts)), np.uint64)
    tables = [(powers(p, r, CHUNK), powers(p, pow(r, -1, p), CHUNK + 1)) for p, r in fields]
    for low in range(0, len(data), CHUNK):
        high = min(low + CHUNK, len(data))
        i, j = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
        if i >= j:
            continue
        begin = np.maximum(starts[i:j], low) - low
        stop = np.minimum(ends[i:j], high) - low
        values = data[low:high].astype(np.uint64) + np.uint64(1)
        for k, (prime, base) in enumerate(fields):
            up, down = tables[k]
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(values * up[: high - low], out=sums[1:])
            part = (sums[stop] - sums[begin]) % np.uint64(prime) * down[begin] % np.uint64(prime)
            if starts[i] < low:  # only the first span can have begun in an earlier chunk
                part[0] = part[0] * np.uint64(pow(base, int(low - starts[i]), prime)) % np.uint64(prime)
            out[k, i:j] = (out[k, i:j] + part) % np.uint64(prime)
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One evenly spread 64-bit hash for each span of bytes."""
    first, second = fingerprints(data, starts, ends)
    return mixed(first << np.uint64(32) | second)


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n neighbouring items within a text, and the item each starts at."""
    total = len(hashes) - n + 1
    if total < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(total, np.uint64)
    for k in range(n):
        out = mixed(out + hashes[k : k + total])
    inside = np.ones(total, bool)
    for k in range(1, n):  # a run that starts in the last n - 1 items of a text leaves it
        tail = bounds[1:] - k
        tail = tail[(tail >= bounds[:-1]) & (tail < total)]
        inside[tail] = False
    return out[inside], np.flatnonzero(inside)


def repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their text, and which have occurred before.

    ``text`` has the number of each item's text.
    """
    key = mixed(hashes ^ mixed(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    before = np.zeros(len(hashes), bool)
    before[order[1:]] = same
    several = before.copy()
    several[order[:-1]] |= same
    return several, before

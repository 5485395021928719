"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than ASCII
white space (space and 0x09-0x0D). Work is done in chunks of whole texts of a
few megabytes, so memory does not depend on how many rows a batch holds; only
a single text longer than a chunk makes a larger one.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 3 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = 64
# A random number for every byte at every place.
_BYTE_AT_PLACE = np.random.default_rng(20240501).integers(0, 2**64, _PLACES << 8, dtype=np.uint64)
_GRAM_FACTORS = np.random.default_rng(20240502).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x):
    """Finaliser that spreads every input bit over a 64-bit hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _digest(part) -> int:
    return int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little")


def text_chunks(column, limit=CHUNK_BYTES):
    """Yield (first row, bytes, offsets) for slices of a string column; null reads as empty."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data, offsets, separators=_SPACE):
    """Start and end of every word, and per text the index of its first word (length n+1).

    `separators` tells for each byte whether it parts words; white space by default.
    """
    blank = separators[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = blank[1:] | blank[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    real = ~blank[starts]
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data, starts, ends):
    """64-bit hashes of the byte ranges [start, end), which follow each other without overlap.

    Every byte counts with a random number of its place, so no family of strings
    collides by its structure; ranges beyond the last place get a cryptographic digest.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Places are only needed modulo _PLACES, so they are counted in single bytes.
    place = np.resize(np.arange(256, dtype=np.uint8), len(data) - starts[0])
    place -= np.repeat((starts - starts[0]).astype(np.uint8), np.diff(np.append(starts, len(data))))
    place &= np.uint8(_PLACES - 1)
    total = np.zeros(len(place) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_AT_PLACE[place.astype(np.uint16) << 8 | data[starts[0] :]], out=total[1:])
    length = ends - starts
    hashes = mix(total[ends - starts[0]] - total[starts - starts[0]] + length.astype(np.uint64))
    for n in np.flatnonzero(length > _PLACES).tolist():
        hashes[n] = _digest(data[starts[n] : ends[n]])
    return hashes


def sequence_hashes(words, firsts):
    """One 64-bit hash per text over its word hashes in order."""
    ends = firsts.tolist()
    return np.fromiter((_digest(words[a:b]) for a, b in zip(ends, ends[1:])), np.uint64, len(ends) - 1)


def lower_ascii(data):
    return _LOWER[data]


def shingles(words, firsts, size=5):
    """Hashes of the `size`-word shingles of every text and the index of each text's first one.

    A text of fewer words gives one shingle, its whole sequence; a text
    without words gives none.
    """
    counts = np.diff(firsts)
    per_text = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    begins = np.concatenate(([0], np.cumsum(per_text)))
    if begins[-1] == 0:
        return np.zeros(0, np.uint64), begins
    at = np.repeat(firsts[:-1] - begins[:-1], per_text) + np.arange(begins[-1])
    span = np.repeat(np.minimum(counts, size), per_text)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = span.astype(np.uint64)
    for k in range(size):
        part = padded[at + k] * _GRAM_FACTORS[k]
        total = total + (part if k == 0 else np.where(span > k, part, np.uint64(0)))
    return mix(total), begins


def distinct_per_group(values, begins):
    """Distinct values of each group, sorted, with the new group boundaries."""
    values = values.copy()
    for first, last in zip(begins[:-1].tolist(), begins[1:].tolist()):
        values[first:last].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[begins[:-1][np.diff(begins) > 0]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[begins]

"""Words, lines and word windows of many UTF-8 texts at once, as NumPy arrays.

A word is a run of bytes other than space and `\\t\\n\\v\\f\\r`; all of these are
ASCII, so working on bytes gives the same words as working on characters.
Hashes are 64-bit and the same on every executor and in every run.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def slices(batches, column="text", max_bytes=SLICE_BYTES, max_rows=1 << 20):
    """Cut record batches into pieces of about `max_bytes` of text (one long text may exceed it) and `max_rows` rows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        full = np.arange(batch.num_rows) // max_rows
        cuts = [0, *(np.flatnonzero(np.diff(piece) | np.diff(full)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def extended(rows: DataFrame, added: str, without: tuple = ()) -> StructType:
    """The schema of `rows` without some columns, followed by the `added` ones (as DDL)."""
    return StructType([*(f for f in rows.schema if f.name not in without), *StructType.fromDDL(added)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 bounds of its values (null counts as empty)."""
    a = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = a.buffers()
    bounds = np.frombuffer(offsets, np.int64)[a.offset:a.offset + len(a) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def count_in(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries of `mask` are true between each pair of neighbouring bounds."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return np.diff(total[bounds])


def word_spans(data, bounds, between=SPACE):
    """Start and end of each word in `data`, and the index of its text; `between` marks the bytes that part words."""
    inside = ~between[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    before[bounds[filled]] = True
    after[bounds[filled + 1] - 1] = True
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))
    return starts, ends, doc


def running_hash(data) -> np.ndarray:
    """Sums from which `hash_between` derives the hash of any span of bytes or word hashes."""
    codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
    up = np.full(len(codes), _STEP, np.uint64)
    np.multiply.accumulate(up, out=up)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up, out=total[1:])
    return total


def hash_between(total, starts, ends):
    """A hash of each span's content, wherever it stands."""
    down = np.full(len(total), _UNSTEP, np.uint64)
    np.multiply.accumulate(down, out=down)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data, starts, ends):
    """A hash of the bytes of each span."""
    return hash_between(running_hash(data), starts, ends)


def window_hashes(words, size):
    """A hash of each run of `size` word hashes; there are len(words) - size + 1."""
    starts = np.arange(max(0, len(words) - size + 1))
    return hash_between(running_hash(words), starts, starts + size)


def inside_one(doc, size):
    """Whether the window of `size` words starting at each word lies in one text."""
    return doc[:max(0, len(doc) - size + 1)] == doc[size - 1:]


def salted(hashes, doc):
    """Hashes that are equal only within one text."""
    return mix(hashes ^ mix(doc.astype(np.uint64) + np.uint64(1)))

"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of row offsets (``bounds``)."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Header of a packed array: its NumPy dtype and compressed size.
_HEADER_FORMAT = "<3sq"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    bounds = lengths_to_bounds(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        len(bounds) - 1,
        np.uint64 if values.dtype == np.uint64 else np.result_type(values, np.int64),
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` by sorting values with their index packed into the low bits.

    This is several times as fast as NumPy's. If the value and index do not fit in 64 bits together,
    the high bits are sorted first and then replaced by their dense rank.
    """
    index_bits = len(values).bit_length()
    values = (values - values.min()).view(np.uint64)
    dropped_bits = max(int(values.max()).bit_length() + index_bits - 64, 0)
    packed = values >> dropped_bits << index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    if not dropped_bits:
        return order
    values = values[order]
    if (
        np.count_nonzero(values[1:] < values[:-1]) < 1000
        or 2 * index_bits + dropped_bits > 64
    ):
        return order[np.argsort(values, stable=True)]
    ranks = bounds_to_row_indices(run_bounds(packed >> index_bits)).view(np.uint64)
    return order[
        _stable_argsort(ranks << dropped_bits | values & (1 << dropped_bits) - 1)
    ]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, in ascending order of value, and each value's dense rank."""
    is_integer = len(values) and values.dtype in (np.int64, np.uint64)
    order = _stable_argsort(values) if is_integer else np.argsort(values, stable=True)
    bounds = run_bounds(values[order])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = bounds_to_row_indices(bounds)
    return order[bounds[:-1]], ranks


def build_postings(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index from ``(key, row)`` pairs.

    Returns the sorted distinct keys, and the bounds and rows of their sorted, deduplicated posting lists.
    """
    first_indices, ranks = distinct(keys)
    pairs = np.sort(ranks << 32 | rows)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return keys[first_indices], run_bounds(pairs >> 32), pairs & 0xFFFFFFFF


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, buffer])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary or string column. Nulls are treated as empty rows."""
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def _byte_plane_indices(bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the buffer indices of each byte plane. A row stores all first bytes, then all second bytes, and so on."""
    lengths = np.diff(bounds)
    indices = concat_ranges(bounds[:-1] * width, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(width):
        yield indices
        indices += strides


def to_byte_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like :func:`to_binary` for integers, but split into byte planes, which fast shuffle codecs compress well."""
    values, width = np.ascontiguousarray(values), values.itemsize
    n_planes = (int(values.view(f"u{width}").max(initial=0)).bit_length() + 7) // 8
    buffer = np.zeros(values.nbytes, np.uint8)
    for plane, indices in zip(range(n_planes), _byte_plane_indices(bounds, width)):
        buffer[indices] = values.view(np.uint8)[plane::width]
    return to_binary(buffer, bounds * width)


def from_byte_planes(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the values and bounds encoded by :func:`to_byte_planes`."""
    (buffer, bounds), width = from_binary(column), np.dtype(dtype).itemsize
    values = np.zeros(len(buffer), np.uint8)
    remaining_nonzero = np.count_nonzero(buffer)
    for plane, indices in enumerate(_byte_plane_indices(bounds // width, width)):
        values[plane::width] = plane_bytes = buffer.take(indices)
        if not (remaining_nonzero := remaining_nonzero - np.count_nonzero(plane_bytes)):
            break
    return values.view(dtype), bounds // width


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress 1-D arrays. Bytes are grouped by significance, so small integers compress well."""
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        planes = array.view(np.uint8).reshape(-1, array.itemsize).T
        frame = zstandard.compress(np.ascontiguousarray(planes).ravel(), 1)
        parts += [
            struct.pack(_HEADER_FORMAT, array.dtype.str.encode(), len(frame)),
            frame,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the arrays serialized by :func:`pack`."""
    arrays, offset = [], 0
    while offset < len(packed):
        dtype_code, size = struct.unpack_from(_HEADER_FORMAT, packed, offset)
        dtype = np.dtype(dtype_code.decode())
        offset = offset + struct.calcsize(_HEADER_FORMAT) + size
        planes = np.frombuffer(
            zstandard.decompress(packed[offset - size : offset]), np.uint8
        ).reshape(dtype.itemsize, -1)
        arrays.append(np.stack(planes, axis=1).ravel().view(dtype))
    return arrays

"""Executor-side helpers for ragged arrays, stored as flat NumPy arrays with segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of roughly this size to limit memory use per task.
SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_padded_matrix(
    values: np.ndarray, sizes: np.ndarray, width: int, left_pad: np.ndarray | int = 0
) -> np.ndarray:
    """Build a zero-padded matrix with one segment per row, shifted right by ``left_pad``."""
    matrix = np.zeros(len(sizes) * width, values.dtype)
    matrix[concat_ranges(np.arange(len(sizes)) * width + left_pad, sizes)] = values
    return matrix.reshape(len(sizes), width)


class HashIndex:
    """Look up hashes in sorted, distinct ``keys``, using a prefix bitmap to reject most misses quickly."""

    def __init__(self, keys: np.ndarray):
        prefix_bits = min(len(keys).bit_length() + 6, 26)
        self._keys = keys
        self._shift = np.uint64(64 - prefix_bits)
        self._leading = np.zeros(1 << prefix_bits, bool)
        self._leading[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in the keys."""
        candidates = np.flatnonzero(
            self._leading[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.minimum(
            np.searchsorted(self._keys, hashes[candidates]), len(self._keys) - 1
        )
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` as one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into values and offsets. Inverse of ``to_binary``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return contiguous row slices of roughly ``target_bytes`` each. Individual texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    offsets = find_run_offsets(starts // target_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the ``text`` column of each holds roughly ``target_bytes``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], target_bytes)
    )

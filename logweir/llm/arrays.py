"""Vectorised NumPy and Arrow helpers for processing batches of texts on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LANE_MASKS = np.array([2 ** (8 * width) - 1 for width in range(9)], np.uint64)
_SHORT_STRING_BYTES = 32
# Elements per chunk, small enough to stay in the CPU cache between NumPy operations.
_CACHE_CHUNK_SIZE = 1 << 13


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_runs(
    first_key: np.ndarray, *other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(first_key) + 1, bool)
    is_boundary[1:-1] = first_key[1:] != first_key[:-1]
    for key in other_keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding their last row, is below ``limit``."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of unsigned 64-bit hashes.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low bits of its hash.
    The result is nearly sorted, which makes the final exact sort cheap.
    """
    index_bits = len(hashes).bit_length()
    tagged = (hashes >> index_bits << index_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    approx_order = (np.sort(tagged) & ((1 << index_bits) - 1)).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values.flatten()
    for start in range(0, len(mixed), _CACHE_CHUNK_SIZE):
        chunk = mixed[start : start + _CACHE_CHUNK_SIZE]
        chunk ^= chunk >> 30
        chunk *= 0xBF58476D1CE4E5B9
        chunk ^= chunk >> 27
        chunk *= 0x94D049BB133111EB
        chunk ^= chunk >> 31
    return mixed.reshape(values.shape)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_byte_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. The input must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. The inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive segments of numbers into binary values, which Spark transfers far more cheaply than arrays."""
    return to_binary_array(
        np.ascontiguousarray(values).ravel().view(np.uint8),
        lengths_to_offsets(lengths) * values.itemsize,
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flat numbers and segment lengths. The inverse of ``pack``."""
    data, offsets = to_byte_buffers(packed)
    return data.copy().view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = to_byte_buffers(strings)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_lowercased_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return the hash of each ASCII-lowercased word without copying individual words."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts, ends = (
        (in_word > continues).nonzero()[0]
        for continues in (continues_word[:-1], continues_word[1:])
    )
    return _hash_spans(data, starts, ends - starts + 1), np.diff(
        starts.searchsorted(offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorised path that reads eight bytes at a time."""
    lanes = sliding_uint64(data)
    seeds = mix64(np.arange(1, _SHORT_STRING_BYTES + 2, dtype=np.uint64))
    hashes = mix64(
        seeds.take(lengths, mode="clip")
        ^ (lanes[starts] & _LANE_MASKS.take(lengths, mode="clip"))
    )
    active = np.flatnonzero(lengths > 8)
    for pos in range(8, _SHORT_STRING_BYTES, 8):
        remaining = lengths[active] - pos
        hashes[active] = mix64(
            hashes[active]
            ^ (lanes[starts[active] + pos] & _LANE_MASKS.take(remaining, mode="clip"))
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` elements, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for step in range(1, width):
        windows = mix64(windows) + hashes[step : step + n_windows]
    return mix64(windows)

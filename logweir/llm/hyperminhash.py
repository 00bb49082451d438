"""HyperMinHash sketches of sets of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each shingle is hashed into one of ``N_REGISTERS`` buckets. A register compresses its bucket's minimum hash from 64
bits to 16, storing only the number of leading zeros and the ``MANTISSA_BITS`` after the first set bit. Zero marks an
empty bucket. Sketches are stored as the rows of a matrix.
"""

import numpy as np
import pyarrow as pa

from logweir.llm import arrays

_BUCKET_BITS = 8
N_REGISTERS = 1 << _BUCKET_BITS
MANTISSA_BITS = 10
# Maximum probability that LSH banding misses a pair exactly at the similarity threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Number of standard errors by which an estimate may fall below the threshold.
ESTIMATE_MARGIN = 5
_VALUE_BITS = 64 - _BUCKET_BITS
_SIGNIFICANT_BITS = 52


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set."""
    words, n_words = arrays.hash_lowercased_words(texts)
    # Pad non-empty texts shorter than the shingle width so they produce one shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(words, np.cumsum(n_words).repeat(padding), 1)
    n_windows = np.maximum(n_words + padding - width + 1, 0)
    shingles = arrays.hash_windows(hashes, width)[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(n_words + padding)[:-1], n_windows
        )
    ]
    for text_shingles in np.split(shingles, np.cumsum(n_windows)):
        text_shingles.sort()
    text_ids = arrays.lengths_to_segment_ids(n_windows)
    distinct_indices, _ = arrays.find_runs(shingles, text_ids)
    return shingles[distinct_indices], np.bincount(
        text_ids[distinct_indices], minlength=len(texts)
    )


def sketch(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the registers for each set returned by ``shingle_sets``."""
    register_ids = arrays.lengths_to_segment_ids(sizes) * N_REGISTERS + (
        shingles >> _VALUE_BITS
    ).view(np.int64)
    min_indices, _ = arrays.find_runs(register_ids)
    values = shingles[min_indices] << _BUCKET_BITS >> (64 - _SIGNIFICANT_BITS) | 1
    fraction, n_bits = np.frexp(values.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(sizes) * N_REGISTERS, np.uint16)
    registers[register_ids[min_indices]] = (
        _SIGNIFICANT_BITS - n_bits + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_REGISTERS)


def registers_per_band(threshold: float) -> int:
    """Return the largest band length that meets ``MAX_FALSE_NEGATIVE_RATE`` for pairs at the similarity threshold."""
    lengths = range(1, N_REGISTERS + 1)
    return max(
        (
            n
            for n in lengths
            if (1 - threshold**n) ** (N_REGISTERS // n) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_length: int) -> np.ndarray:
    """Hash each band of each sketch. Sets with similarity J match in a band with probability J ** ``band_length``."""
    n_bands = N_REGISTERS // band_length
    densified = _densify(registers)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for start in range(0, n_bands * band_length, n_bands):
        keys = arrays.mix64(keys) + densified[:, start : start + n_bands]
    return arrays.mix64(keys).view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed pseudorandom probe sequence.

    Otherwise short texts would match on their empty buckets regardless of content.
    """
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    probe_seeds = np.arange(N_REGISTERS, dtype=np.uint64)
    while len(rows):
        probe_seeds += N_REGISTERS
        source_buckets = (arrays.mix64(probe_seeds) % N_REGISTERS)[buckets]
        source_values = registers[rows, source_buckets.view(np.int64)]
        found = source_values > 0
        # Tag each copied value with its distance from the target bucket. Original values have distance zero.
        distance = (
            source_buckets[found] - buckets[found].view(np.uint64)
        ) % N_REGISTERS
        densified[rows[found], buckets[found]] = distance << 16 | source_values[found]
        rows, buckets = rows[~found], buckets[~found]
    return densified


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets due to hash truncation."""
    rate = size / N_REGISTERS
    other_rates = other_sizes[:, None] / N_REGISTERS
    # A bucket's minimum hash is exponentially distributed. Each leading-zero count spans an octave of equal-width bins.
    octaves = 0.5 ** np.arange(1, _SIGNIFICANT_BITS + 1)
    tail_probs = np.exp(-(rate + other_rates) * octaves)
    density = rate * other_rates / (rate + other_rates) * (tail_probs - tail_probs**2)
    return N_REGISTERS * density @ (octaves / 2**MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of a non-empty set against others, and each one's bucket count."""
    n_filled = np.count_nonzero(other_registers | registers, axis=1)
    n_equal = np.count_nonzero(other_registers == registers, axis=1) - (
        N_REGISTERS - n_filled
    )
    n_collisions = expected_collisions(size, other_sizes)
    return (n_equal - n_collisions) / (n_filled - n_collisions), n_filled


def may_reach_threshold(
    threshold: float,
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the other sets that could reach ``threshold``, given their size ratio and Jaccard estimate."""
    estimates, n_filled = estimate_jaccard(
        registers, size, other_registers, other_sizes
    )
    margins = (
        ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_filled) + 1 / n_filled
    )
    size_ratios = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
    return (size_ratios >= threshold) & (estimates + margins >= threshold)

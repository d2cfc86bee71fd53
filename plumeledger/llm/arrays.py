"""Small numpy idioms for ragged data and hashing, used inside tasks."""

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and at the end their total length."""
    result = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever any column differs from the row before."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between consecutive ``bounds``; 0 for an empty segment."""
    sums = np.cumulative_sum(values, include_initial=True)
    return sums[bounds[1:]] - sums[bounds[:-1]]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps, out=steps)[:-1] > 0


def find_runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of true ``flags`` that cross none of the ``breaks``."""
    continued = np.zeros(len(flags) + 1, dtype=bool)
    continued[1:-1] = flags[1:] & flags[:-1]
    continued[breaks] = False
    return (
        np.flatnonzero(flags & ~continued[:-1]),
        np.flatnonzero(flags & ~continued[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each byte offset, the next eight bytes as a little-endian number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    owner = np.repeat(longer, counts)
    skipped = 8 * concat_ranges(1, counts)
    rest = (
        chunks[starts[owner] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
    )
    hashes[longer] += segment_sums(
        mix64(rest + skipped.astype(np.uint64) * GOLDEN_RATIO_64), offsets(counts)
    )
    return mix64(hashes)

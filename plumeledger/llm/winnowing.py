"""Rolling hashes over token codes, and winnowing to select each window's anchor (minimizer)."""

import numpy as np
import pandas as pd

from plumeledger.llm import arrays

# Number of windows processed per chunk, sized so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class _RollingHash:
    """Polynomial hashes of arbitrary spans within up to ``size`` codes, computed from a single prefix-sum pass."""

    def __init__(self, size: int):
        self._powers = np.cumprod(np.full(size, arrays.GOLDEN_RATIO_64))
        self._inverses = np.cumprod(
            np.full(size, pow(int(arrays.GOLDEN_RATIO_64), -1, 2**64), dtype=np.uint64)
        )
        self._inverses *= arrays.GOLDEN_RATIO_64

    def read(self, codes: np.ndarray) -> None:
        self._sums = np.cumulative_sum(
            codes * self._powers[: len(codes)], include_initial=True
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def find_anchored_passages(
    codes: np.ndarray, bounds: np.ndarray, window: int, seed: int
) -> pd.DataFrame:
    """Group consecutive windows by anchor, returning each passage's ``start``, ``end``, ``anchor`` and ``content`` hash.

    Each window belongs to exactly one passage and never crosses ``bounds``. Anchors are k-grams of ``seed``
    tokens. Ties go to the leftmost k-gram, so two identical windows never fall in the same passage.
    """
    n_windows = np.maximum(np.diff(bounds) - window + 1, 0)
    run_lengths = np.column_stack([n_windows, np.diff(bounds) - n_windows]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(n_windows)), run_lengths)
    hasher = _RollingHash(_CHUNK_SIZE + window)
    positions = np.arange(_CHUNK_SIZE + window, dtype=np.uint64)
    passages = [np.empty((4, 0), dtype=np.int64)]
    for offset in range(0, len(codes) - window + 1, _CHUNK_SIZE):
        chunk = codes[offset : offset + _CHUNK_SIZE + window - 1]
        hasher.read(chunk)
        kgram_hashes = hasher.of(slice(len(chunk) - seed + 1), slice(seed, None))
        minimizers = _sliding_minimum(
            (kgram_hashes & ~_POSITION_MASK) | positions[: len(kgram_hashes)],
            window - seed + 1,
        )
        is_valid = is_window_start[offset : offset + len(minimizers)]
        run_bounds = np.append(
            np.flatnonzero(arrays.change_mask(minimizers, is_valid)), len(minimizers)
        )
        starts = run_bounds[:-1][is_valid[run_bounds[:-1]]]
        ends = run_bounds[1:][is_valid[run_bounds[:-1]]] + window - 1
        anchors = kgram_hashes[minimizers[starts] & _POSITION_MASK]
        content_hashes = hasher.of(starts, ends) >> np.uint64(32)
        passages.append(
            np.stack(
                [
                    offset + starts,
                    offset + ends,
                    anchors.view(np.int64),
                    content_hashes.view(np.int64),
                ]
            )
        )
    return pd.DataFrame(
        np.hstack(passages).T, columns=["start", "end", "anchor", "content"]
    )


def hash_windows(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and signed hash of every window in the given spans."""
    lengths = ends - starts
    hasher = _RollingHash(lengths.sum())
    hasher.read(codes[arrays.concat_ranges(starts, lengths)])
    positions = arrays.concat_ranges(arrays.offsets(lengths)[:-1], lengths - window + 1)
    return arrays.concat_ranges(starts, lengths - window + 1), hasher.of(
        positions, positions + window
    ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

"""Deduplicate long word sequences with relative Lempel-Ziv parsing (Kuruppu et al., SPIRE 2010).

The corpus is partitioned into reference blocks so that all occurrences of a window land in the same block;
see ``passages``. Each block is indexed with a suffix array, and its passages are greedily factorized against
the part of the block that occurs earlier in the corpus. A factor at least one window long is a duplicate
span. A greedy parse can split a repeated window, so windows that cross factor boundaries are looked up
as well.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumeledger.llm import arrays
from plumeledger.llm.passages import RepeatedPassageRemover
from plumeledger.llm.texts import WordTokens


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, **sizes: int
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    Returns each row's ``doc_id``, ``n_words``, maximal ``removed`` word spans, and ``text``, the remaining words
    joined by single spaces. Words are compared without normalization, and windows are matched on the original input.

    Occurrences are ordered by ID, then by position in the document. Null IDs sort last, and rows that share
    an ID are ordered by text hash; among duplicate rows, one is treated as the first occurrence. Null text has
    no words, and long texts are not truncated. Other columns are ignored regardless of name, and empty input
    returns no rows. ``sizes`` is forwarded to :meth:`RepeatedPassageRemover.apply`.
    """
    remover = RepeatedPassageRemover(WordTokens, window, long_factors, keeps_first=True)
    return remover.apply(docs, **sizes).withColumnsRenamed(
        {"n_tokens": "n_words", "kept": "text"}
    )


def long_factors(
    passages: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage index, start, end) arrays for matches with earlier text of at least ``window`` words."""
    words = WordTokens(passages)
    counts = words.counts()
    # A unique separator after each passage prevents matches from crossing passage boundaries.
    separators = np.arange(len(counts))
    word_ids = pc.dictionary_encode(words.spellings()).indices.to_numpy() + len(
        separators
    )
    tokens = np.insert(word_ids, words.bounds[1:], separators)
    index = SuffixArrayIndex(tokens, depth=int(counts.max()))

    passage_starts = arrays.offsets(counts + 1)[:-1]
    cursor = passage_starts
    last_window_start = passage_starts + counts - window
    starts, lengths, crossing_starts = [], [], []
    while len(cursor):
        factor_length = index.longest_match(cursor)
        boundary = cursor + np.maximum(factor_length, 1)
        starts.append(cursor)
        lengths.append(factor_length)
        first_crossing = np.maximum(cursor, boundary - window) + 1
        n_crossing = np.maximum(
            np.minimum(boundary, last_window_start + 1) - first_crossing, 0
        )
        crossing_starts.append(arrays.concat_ranges(first_crossing, n_crossing))
        is_active = boundary <= last_window_start
        cursor = boundary[is_active]
        last_window_start = last_window_start[is_active]

    starts.append(np.concatenate(crossing_starts))
    lengths.append(index.longest_match(starts[-1]))
    starts = np.concatenate(starts)
    lengths = np.concatenate(lengths)
    starts = starts[lengths >= window]
    lengths = lengths[lengths >= window]
    passage_idx = np.searchsorted(passage_starts, starts, "right") - 1
    return (
        passage_idx,
        starts - passage_starts[passage_idx],
        starts - passage_starts[passage_idx] + lengths,
    )


class SuffixArrayIndex:
    """A suffix array index for matches of up to ``depth`` tokens.

    ``tokens`` must be non-negative and end with a unique sentinel. A suffix's longest previous match is with
    one of two candidates: the nearest suffix on either side in suffix order that starts earlier in the text
    (Crochemore and Ilie, IPL 2008).
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self._tokens = tokens
        suffixes = _build_suffix_array(tokens, depth)
        self._neighbours = _previous_smaller_suffixes(
            suffixes
        ), _previous_smaller_suffixes(suffixes[::-1])

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each position, the length of the longest match that starts at an earlier position."""
        return np.maximum(
            *[
                self._match_length(positions, neighbour[positions])
                for neighbour in self._neighbours
            ]
        )

    def _match_length(self, positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(positions), dtype=np.int64)
        active, length = np.flatnonzero(sources >= 0), 0
        while len(active):
            active = active[
                self._tokens[positions[active] + length]
                == self._tokens[sources[active] + length]
            ]
            length += 1
            lengths[active] = length
        return lengths


def _build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first ``depth`` tokens using prefix doubling."""
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(arrays.change_mask(keys[order]))


def _previous_smaller_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Return each text position's previous smaller value in ``suffixes``, or -1 if there is none."""
    entries = np.append(suffixes, -1)
    left = np.arange(-1, len(suffixes))
    active = np.arange(len(suffixes))
    while len(active):
        active = active[entries[left[active]] > entries[active]]
        left[active] = left[left[active]]
    previous_smaller = np.empty_like(suffixes)
    previous_smaller[suffixes] = entries[left[:-1]]
    return previous_smaller

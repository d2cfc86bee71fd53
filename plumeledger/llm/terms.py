"""Tokenize a batch of texts into terms: lowercased runs of letters."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumeledger.llm import arrays
from plumeledger.llm.texts import ByteTokens


class TokenizedTerms:
    """Terms of a text batch. Text ``i`` has terms ``bounds[i]:bounds[i + 1]``, each space-padded in ``data``."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
        )
        padded = ByteTokens(
            pc.binary_join_element_wise("", normalized.cast(pa.string()), "", " ")
        )
        is_letter = (padded.data >= 0x80) | (
            (padded.data >= ord("a")) & (padded.data <= ord("z"))
        )
        self.data = np.maximum(padded.data * is_letter, np.uint8(ord(" ")))
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, padded.bounds)

    def counts(self) -> np.ndarray:
        """Return the number of terms in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each term."""
        return self._hash(self.starts, self.ends)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Like :meth:`hashes`, but hash only the first ``length`` bytes of each term."""
        return self._hash(self.starts, np.minimum(self.starts + length, self.ends))

    def ngram_hashes(
        self, term_indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``term_indices``, hash) arrays for the character n-grams of the selected terms.

        N-grams include the spaces around a term, but a single space is not a unigram.
        """
        padding = int(length > 1)
        starts = self.starts[term_indices] - padding
        sizes = self.ends[term_indices] + padding - starts + 1
        positions = arrays.concat_ranges(starts, sizes)
        segment_ids = arrays.segment_ids(sizes)
        is_char_boundary = self._between_characters[positions]
        positions = positions[is_char_boundary]
        segment_ids = segment_ids[is_char_boundary]
        ngram_starts = np.flatnonzero(segment_ids[length:] == segment_ids[:-length])
        return segment_ids[ngram_starts], self._hash(
            positions[ngram_starts], positions[ngram_starts + length]
        )

    @cached_property
    def _between_characters(self) -> np.ndarray:
        return np.append((self.data & 0xC0) != 0x80, True)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return arrays.hash_ranges(self.data, starts, ends).view(np.int64)

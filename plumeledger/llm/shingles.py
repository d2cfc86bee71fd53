"""Sparse document-by-shingle incidence matrices, and multiplication of their row blocks."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from plumeledger.llm import arrays
from plumeledger.llm.texts import WordTokens, to_list_array

# Dense multiplication is cheaper for a column that contributes to more than this fraction of the output cells.
DENSITY_THRESHOLD = 1 / 256
DENSE_PANEL_COLUMNS = 1024
SPARSE_PANEL_PRODUCTS = 2**20


@dataclass(frozen=True)
class Incidence:
    """A binary CSR matrix. Row ``i`` has ones in columns ``shingles[bounds[i]:bounds[i + 1]]`` (64-bit hashes)."""

    bounds: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Incidence":
        """Build from each text's distinct ``width``-word shingles, ASCII-lowercased. A shorter text is one shingle."""
        words = WordTokens(pc.ascii_lower(texts))
        counts = words.counts()
        # Zero-pad each text so that a short text still forms one shingle.
        codes = np.insert(words.codes(), np.repeat(words.bounds[1:], width - 1), 0)
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        starts = arrays.concat_ranges(
            arrays.offsets(counts + width - 1)[:-1], shingle_counts
        )
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for offset in range(width):
            hashes = arrays.mix64(hashes + codes[offset:][starts])
        return cls(arrays.offsets(shingle_counts), hashes.view(np.int64)).distinct()

    @classmethod
    def of_lists(cls, rows: pa.ChunkedArray) -> "Incidence":
        return cls(
            arrays.offsets(pc.list_value_length(rows).to_numpy()),
            pc.list_flatten(rows).to_numpy(),
        )

    def to_lists(self) -> pa.ListArray:
        return to_list_array(self.bounds, self.shingles)

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def only(self, mask: np.ndarray) -> "Incidence":
        """Return the same rows with only the entries selected by ``mask``."""
        return Incidence(
            np.searchsorted(np.flatnonzero(mask), self.bounds), self.shingles[mask]
        )

    def distinct(self) -> "Incidence":
        """Deduplicate each row's shingles and sort them in ascending order."""
        sorted_shingles = self.shingles.copy()
        for start, end in pairwise(self.bounds.tolist()):
            sorted_shingles[start:end].sort()
        return Incidence(self.bounds, sorted_shingles).only(
            arrays.change_mask(sorted_shingles, arrays.segment_ids(self.sizes()))
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per row. Equal shingle sets have equal digests."""
        hashes = self.shingles.view(np.uint64)
        sums = np.column_stack(
            [
                arrays.segment_sums(values, self.bounds)
                for values in (hashes, arrays.mix64(hashes))
            ]
        )
        return pa.Array.from_buffers(
            pa.binary(16), len(sums), [None, pa.py_buffer(sums)]
        ).cast(pa.binary())

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Multiply ``self`` by the transpose of ``other`` to count the shingles shared by each pair of rows."""
        column_ids, uniques = pd.factorize(
            np.concatenate([self.shingles, other.shingles])
        )
        left = _IncidenceMatrix(self, column_ids[: len(self.shingles)], len(uniques))
        right = _IncidenceMatrix(other, column_ids[len(self.shingles) :], len(uniques))
        products = left.per_column * right.per_column
        is_dense = products > DENSITY_THRESHOLD * left.n_rows * right.n_rows

        result = np.zeros((left.n_rows, right.n_rows), dtype=np.int64)
        columns = np.flatnonzero(is_dense)
        for start in range(0, len(columns), DENSE_PANEL_COLUMNS):
            panel = columns[start : start + DENSE_PANEL_COLUMNS]
            result += (left.dense(panel).T @ right.dense(panel)).astype(np.int64)
        columns = np.flatnonzero(~is_dense & (products > 0))
        panel_starts = np.flatnonzero(
            arrays.change_mask(np.cumsum(products[columns]) // SPARSE_PANEL_PRODUCTS)
        )
        for panel in np.split(columns, panel_starts)[1:]:
            entry_cols = np.repeat(panel, left.per_column[panel])
            cells = np.repeat(
                left.rows_in(panel), right.per_column[entry_cols]
            ) * right.n_rows + right.rows_in(entry_cols)
            result += np.bincount(cells, minlength=result.size).reshape(result.shape)
        return result


class _IncidenceMatrix:
    """An incidence matrix in compressed sparse column (CSC) layout, indexed by column ID."""

    def __init__(self, matrix: Incidence, columns: np.ndarray, n_columns: int):
        self.n_rows = len(matrix.bounds) - 1
        self.per_column = np.bincount(columns, minlength=n_columns)
        self._firsts = arrays.offsets(self.per_column)
        self._rows = arrays.segment_ids(matrix.sizes())[
            np.argsort(columns, kind="stable")
        ]

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[
            arrays.concat_ranges(self._firsts[columns], self.per_column[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(columns), self.n_rows), dtype=np.float32)
        panel[arrays.segment_ids(self.per_column[columns]), self.rows_in(columns)] = 1
        return panel

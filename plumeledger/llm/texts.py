"""Flat byte and word arrays for text batches, enabling vectorized processing without per-token loops."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumeledger.llm import arrays

SLICE_BYTES = 2 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of text to bound per-task memory usage."""
    for batch in batches:
        byte_offsets = arrays.offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(
            arrays.change_mask(byte_offsets // target_bytes)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class ByteTokens:
    """A batch of texts tokenized into UTF-8 bytes. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    usual_token_bytes = 1
    sql_type = "binary"

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        flat = (
            pa.chunked_array(texts)
            .cast(pa.large_binary())
            .fill_null(b"")
            .combine_chunks()
        )
        offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[
            flat.offset : flat.offset + len(flat) + 1
        ]
        self.data = np.frombuffer(flat.buffers()[2], dtype=np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.bounds = offsets - offsets[0]

    def codes(self) -> np.ndarray:
        """Return an integer code for each token. Equal tokens have the same code across batches."""
        return self.data

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each token span."""
        raw = self.data.tobytes()
        return pa.array(
            (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
            pa.binary(),
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Concatenate the tokens selected by ``keep_mask`` for each text."""
        return _to_binary_array(
            np.searchsorted(np.flatnonzero(keep_mask), self.bounds),
            self.data[keep_mask],
        )


class WordTokens:
    """Like :class:`ByteTokens`, but tokenized into words by splitting on ASCII whitespace.

    ``breaks`` gives additional byte offsets at which to split words.
    """

    usual_token_bytes = 6
    sql_type = "string"

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, breaks: np.ndarray | None = None
    ):
        self.bytes = ByteTokens(texts)
        data, offsets = self.bytes.data, self.bytes.bounds
        self._inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        self.starts, self.ends = arrays.find_runs(
            self._inside, offsets if breaks is None else np.append(offsets, breaks)
        )
        self.bounds = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return all words as a flat string array."""
        return _to_binary_array(
            arrays.offsets(self.ends - self.starts), self.bytes.data[self._inside]
        ).view(pa.string())

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_ranges(self.bytes.data, self.starts, self.ends)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each non-empty word span, preserving the whitespace between words."""
        return self.bytes.cut(self.starts[starts], self.ends[ends - 1])

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``keep_mask`` with single spaces for each text."""
        offsets = np.searchsorted(np.flatnonzero(keep_mask), self.bounds)
        return pc.binary_join(
            to_list_array(offsets, self.spellings().filter(pa.array(keep_mask))), " "
        )

"""Remove all occurrences of long duplicate byte strings using a depth-limited suffix sort.

To find duplicates of a given length (Lee et al., ACL 2022), suffixes only need to be sorted to that depth. They
are first partitioned so that suffixes starting with the same window land in the same block; see ``passages``.
Within a block, MSD radix sort passes split them into progressively smaller groups. Singleton groups are
dropped, and the groups that remain at full depth are exactly the duplicate windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumeledger.llm import arrays
from plumeledger.llm.passages import RepeatedPassageRemover
from plumeledger.llm.texts import ByteTokens


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, **sizes: int
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs elsewhere in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans, and remaining bytes as ``kept``.
    ``kept`` is binary because a span may end in the middle of a character. Duplicates may overlap or occur within
    one document, never cross document boundaries, and are matched on the original input.

    No occurrence is kept, so IDs do not affect the result and duplicate rows lose the same spans. Null text is
    treated as empty, and long texts are not truncated. Null IDs are preserved, other columns are ignored regardless
    of name, and empty input returns no rows. ``sizes`` is forwarded to :meth:`RepeatedPassageRemover.apply`.
    """
    remover = RepeatedPassageRemover(
        ByteTokens, window, repeated_windows, keeps_first=False
    )
    return remover.apply(docs, **sizes).withColumnRenamed("n_tokens", "n_bytes")


def repeated_windows(
    passages: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage index, start, end) arrays for the windows that occur more than once in ``passages``."""
    tokens = ByteTokens(passages)
    suffixes = arrays.concat_ranges(
        tokens.bounds[:-1], np.maximum(np.diff(tokens.bounds) - window + 1, 0)
    )
    starts = np.sort(find_tied_suffixes(tokens.data, suffixes, window)[0])
    passage_idx = np.searchsorted(tokens.bounds, starts, "right") - 1
    starts -= tokens.bounds[passage_idx]
    return passage_idx, starts, starts + window


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``suffixes`` that share a ``depth``-byte prefix with another, in sorted order, and their group IDs."""
    chunks = arrays.sliding_uint64(data).byteswap()
    # Each sort key is a group ID followed by a radix digit of as many bytes as fit in the remaining bits.
    digit_bytes = (64 - max(len(suffixes).bit_length(), 1)) // 8
    group_ids = np.zeros(len(suffixes), dtype=np.uint64)
    for offset in range(0, depth, digit_bytes):
        digit_bits = np.uint64(8 * min(digit_bytes, depth - offset))
        keys = (group_ids << digit_bits) | (
            chunks[offset:][suffixes] >> (np.uint64(64) - digit_bits)
        )
        order = np.argsort(keys, kind="stable")
        is_group_start = arrays.change_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        if not len(suffixes):
            break
    return suffixes, group_ids

"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

A histogram counts the open sequences at each fill level. Each incoming document is placed where it increases
the sum of the squared counts least. This keeps gaps of many sizes available, so later documents often
fill a sequence exactly. The algorithm is online: each task packs its own rows as it reads them.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.llm.documents import select_id_and_text
from plumeledger.llm.steps import checkpoint_to_parquet
from plumeledger.llm.texts import split_batches
from plumeledger.llm.tokens import TOKEN_ID_DTYPE, TextEncoder

_NUMERIC_FIELDS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_TYPE = pa.struct(
    [*[(name, pa.int64()) for name in _NUMERIC_FIELDS], ("ids", pa.binary())]
)
_SEQUENCES_PER_PARTITION = 2**33


class SumOfSquaresPacker:
    """Online bin packer that tracks the open sequences for one stream of pieces."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self._open = defaultdict(list)
        self._next_sequence = first_sequence

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of 1 to ``capacity`` tokens and return its sequence id and offset.

        Ties go to the highest fill level.
        """
        level = self._best_level(length)
        if level:
            sequence_id = self._open[level].pop()
            self.counts[level] -= 1
        else:
            sequence_id = self._next_sequence
            self._next_sequence += 1
        if level + length < self.capacity:
            self._open[level + length].append(sequence_id)
            self.counts[level + length] += 1
        return sequence_id, level

    def _best_level(self, length: int) -> int:
        is_available = self.counts[: self.capacity - length + 1] > 0
        is_available[0] = True
        levels = np.flatnonzero(is_available)[::-1]
        # Incrementing a count n changes the sum by 2n + 1, and decrementing it by 1 - 2n.
        # Empty and full sequences are not counted.
        increment_cost = (2 * self.counts[levels + length] + 1) * (
            levels + length < self.capacity
        )
        decrement_cost = (1 - 2 * self.counts[levels]) * (levels > 0)
        return int(levels[np.argmin(increment_cost + decrement_cost)])


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It stores them as
    little-endian 32-bit ``ids`` and is placed at ``offset`` in sequence ``sequence_id``. Only documents longer
    than ``capacity`` are split, into full sequences plus a remainder. Sequence ids are unique but not consecutive.

    A null or empty text yields only ``end_id``. Duplicate rows are packed separately, and null ids are preserved.
    Other columns are ignored regardless of name, and empty input returns no rows. ``tokenizer_file`` only needs
    to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json)
        packer = None
        for batch in split_batches(batches):
            packer = packer or SumOfSquaresPacker(
                capacity, batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
            )
            ids, bounds = encoder.encode(batch["text"])
            pieces = []
            for doc_id, doc_start, doc_end in zip(
                batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()
            ):
                encoded = ids[doc_start:doc_end].tobytes() + end_bytes
                n_tokens = doc_end - doc_start + 1
                for start in range(0, n_tokens, capacity):
                    length = min(capacity, n_tokens - start)
                    piece = encoded[
                        start
                        * TOKEN_ID_DTYPE.itemsize : (start + length)
                        * TOKEN_ID_DTYPE.itemsize
                    ]
                    pieces.append(
                        (doc_id, start, length, n_tokens, *packer.place(length), piece)
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))

    rows = select_id_and_text(docs, F.spark_partition_id().alias("partition"))
    return rows.mapInArrow(
        pack_partition,
        ", ".join([*[f"{name} bigint" for name in _NUMERIC_FIELDS], "ids binary"]),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``capacity``, ``n_tokens`` and piece ``offsets``.

    The pieces are checkpointed first because a retried task may read its rows in a different order and
    pack them differently.
    """
    sequences = (
        checkpoint_to_parquet(pieces.select("sequence_id", "offset", "length", "ids"))
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )

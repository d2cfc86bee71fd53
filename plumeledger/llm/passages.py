"""Co-locate all occurrences of each repeated token window in blocks small enough for one task.

A *seed* is a shorter run of tokens within a window, and the window's *anchor* is its seed with the minimum hash
(winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows have the same anchor, and adjacent
windows usually do too. The windows that share one occurrence of an anchor form a *passage*.

1. Documents are hash-partitioned once into small shards, and each shard counts its anchors.
2. Passages whose anchor occurs more than once are shuffled to that anchor's block. No other window can repeat.
3. A finder searches each block's actual tokens for repeats, and the spans are shuffled back to their shards.

Hashes are only used for partitioning, so the result is exact. Identical passages are deduplicated within each
shard before the shuffle. To handle skew, the passages of an anchor too frequent for one block are split into
single windows, each of which is its own anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumeledger.llm import arrays
from plumeledger.llm.documents import select_id_and_text, get_shuffle_partitions
from plumeledger.llm.texts import ByteTokens, WordTokens, to_list_array
from plumeledger.llm.winnowing import find_anchored_passages, hash_windows

SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 2**20

# Takes distinct passages in corpus order and the window size; returns the (passage, start, end) spans to remove.
RepeatFinder = Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Spans are token offsets within a shard. A row with a null passage is a span already marked for removal.
_SPAN_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
)
_PASSAGE_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("anchor", pa.int64()),
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("passage", pa.binary()),
    ]
)
_DOCUMENT_ORDER = [("doc_id", "ascending"), ("text_hash", "ascending")]


@dataclass(frozen=True)
class RepeatedPassageRemover:
    """Removes the tokens reported by ``find``. With ``keeps_first``, the earliest of identical passages is kept."""

    tokens: type[ByteTokens] | type[WordTokens]
    window: int
    find: RepeatFinder
    keeps_first: bool

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window must hold at least one token.")

    def apply(
        self,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, maximal ``removed`` token spans, and remaining text (``kept``).

        ``shard_bytes`` and ``block_bytes`` bound the memory used per task and never affect the result.
        """
        rows = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
        total_bytes = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        n_shards, n_blocks = (
            max(get_shuffle_partitions(docs), total_bytes // size)
            for size in (shard_bytes, block_bytes)
        )
        passages_per_block = (
            total_bytes
            / self.tokens.usual_token_bytes
            / self._windows_per_passage
            / n_blocks
        )

        def count_anchors(shard: pa.Table) -> pa.Table:
            return self._count_anchors(shard)

        def extract_passages(shard: pa.Table, shared_anchors: pa.Table) -> pa.Table:
            return self._cut_passages(shard, shared_anchors)

        def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._search_block(batches)

        def remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
            return self._remove(shard, spans)

        # All passes group the same DataFrame, so they reuse a single shuffle of the texts.
        shards = rows.withColumn(
            "shard", F.pmod(F.hash("doc_id", "text_hash"), F.lit(n_shards))
        ).groupBy("shard")
        anchors = shards.applyInArrow(
            count_anchors,
            "anchor bigint, shard int, uses int, variants int, content int",
        )
        shared_anchors = _find_shared_anchors(anchors, passages_per_block)
        passages = shards.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
            extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)
        )
        blocks = passages.withColumn(
            "block", F.pmod(F.xxhash64("anchor"), F.lit(n_blocks))
        ).groupBy("block")
        spans = blocks.applyInArrow(search_block, from_arrow_schema(_SPAN_SCHEMA))
        schema = "doc_id bigint, n_tokens bigint, removed array<struct<start: bigint, end: bigint>>"
        return shards.cogroup(spans.groupBy("shard")).applyInArrow(
            remove_spans, f"{schema}, kept {self.tokens.sql_type}"
        )

    @property
    def _seed(self) -> int:
        return max(2 * self.window // 5, 1)

    @property
    def _windows_per_passage(self) -> float:
        return (self.window - self._seed + 2) / 2

    def _read(self, shard: pa.Table) -> tuple[pa.Table, ByteTokens | WordTokens]:
        shard = shard.sort_by(_DOCUMENT_ORDER)
        return shard, self.tokens(shard["text"])

    def _count_anchors(self, shard: pa.Table) -> pa.Table:
        """Return each anchor's passage count, distinct passage count, and a hash of those passages' content."""
        _, tokens = self._read(shard)
        passages = find_anchored_passages(
            tokens.codes(), tokens.bounds, self.window, self._seed
        )
        variants = passages.groupby(
            ["anchor", "content"], as_index=False, sort=False
        ).size()
        anchors = variants.groupby("anchor", sort=False).agg(
            uses=("size", "sum"), variants=("size", "size"), content=("content", "sum")
        )
        anchors.insert(0, "shard", shard["shard"][0].as_py())
        return pa.Table.from_pandas(anchors.astype(np.int32).reset_index(), nthreads=1)

    def _cut_passages(self, shard: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        shard, tokens = self._read(shard)
        shard_id = shard["shard"][0]
        codes = tokens.codes()

        def build_passages(
            starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray
        ) -> pa.Table:
            doc_keys = shard.select(["doc_id", "text_hash"]).take(
                np.searchsorted(tokens.bounds, starts, "right") - 1
            )
            spans = [pa.repeat(shard_id, len(starts)), starts, ends]
            columns = [*spans, anchors, *doc_keys.columns, tokens.cut(starts, ends)]
            return pa.table(columns, schema=_PASSAGE_SCHEMA)

        passages = find_anchored_passages(codes, tokens.bounds, self.window, self._seed)
        passages = passages.merge(
            shared_anchors.select(["anchor", "crowded"]).to_pandas(use_threads=False),
            on="anchor",
        )
        regular, skewed = (
            passages.loc[passages["crowded"] == flag, ["start", "end", "anchor"]]
            .to_numpy()
            .T
            for flag in (False, True)
        )
        unsplit, unsplit_duplicates = self._fold_copies(build_passages(*regular))
        to_split, split_duplicates = self._fold_copies(build_passages(*skewed))
        starts, anchors = hash_windows(
            codes, to_split["start"].to_numpy(), to_split["end"].to_numpy(), self.window
        )
        windows, window_duplicates = self._fold_copies(
            build_passages(starts, starts + self.window, anchors)
        )

        duplicates = _merge_spans(
            pa.concat_tables([unsplit_duplicates, split_duplicates, window_duplicates])
        )
        duplicates = duplicates.append_column("anchor", duplicates["end"])
        return pa.concat_tables(
            [unsplit, windows, duplicates], promote_options="default"
        )

    def _fold_copies(self, passages: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Deduplicate passages, returning the first occurrences in corpus order and the duplicate spans to remove."""
        passages = passages.sort_by([*_DOCUMENT_ORDER, ("start", "ascending")])
        content_ids = pc.dictionary_encode(
            passages["passage"].combine_chunks()
        ).indices.to_numpy()
        is_first = arrays.change_mask(np.maximum.accumulate(content_ids))
        should_remove = (
            ~is_first if self.keeps_first else np.bincount(content_ids)[content_ids] > 1
        )
        return passages.filter(is_first), passages.select(_SPAN_SCHEMA.names).filter(
            should_remove
        )

    def _search_block(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = _PASSAGE_SCHEMA.empty_table()
        for batch in batches:
            rows = pa.table(batch).select(_PASSAGE_SCHEMA.names).cast(_PASSAGE_SCHEMA)
            is_resolved = rows["passage"].is_null()
            block, duplicates = self._fold_copies(
                pa.concat_tables([block, rows.filter(pc.invert(is_resolved))])
            )
            resolved_spans = pa.concat_tables(
                [rows.select(_SPAN_SCHEMA.names).filter(is_resolved), duplicates]
            )
            yield from resolved_spans.combine_chunks().to_batches()

        block = block.filter(
            pd.Series(block["anchor"].to_numpy()).duplicated(keep=False).to_numpy()
        )
        if block.num_rows:
            indices, starts, ends = self.find(
                block["passage"].combine_chunks(), self.window
            )
            offsets = block["start"].to_numpy()[indices]
            spans = pa.table(
                [block["shard"].take(indices), offsets + starts, offsets + ends],
                schema=_SPAN_SCHEMA,
            )
            yield from _merge_spans(spans).to_batches()

    def _remove(self, shard: pa.Table, spans: pa.Table) -> pa.Table:
        shard, tokens = self._read(shard)
        is_removed = arrays.span_coverage_mask(
            tokens.bounds[-1], spans["start"].to_numpy(), spans["end"].to_numpy()
        )
        starts, ends = arrays.find_runs(is_removed, tokens.bounds)
        bounds = np.searchsorted(starts, tokens.bounds)
        doc_offsets = np.repeat(tokens.bounds[:-1], np.diff(bounds))
        runs = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        columns = [
            shard["doc_id"],
            np.diff(tokens.bounds),
            to_list_array(bounds, runs),
            tokens.joined(~is_removed),
        ]
        return pa.table(columns, ["doc_id", "n_tokens", "removed", "kept"])


def _find_shared_anchors(anchors: DataFrame, max_variants: float) -> DataFrame:
    """Return anchors used more than once, flagged ``crowded`` if their distinct passages would overflow a block."""
    anchor_window = Window.partitionBy("anchor")
    is_duplicate = F.lag("content").over(anchor_window.orderBy("content")) == F.col(
        "content"
    )
    return (
        anchors.withColumn("uses", F.sum("uses").over(anchor_window))
        .where("uses > 1")
        .withColumn("variants", F.when(is_duplicate, 0).otherwise(F.col("variants")))
        .select(
            "shard",
            "anchor",
            (F.sum("variants").over(anchor_window) > max_variants).alias("crowded"),
        )
    )


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping and adjacent spans within each shard."""
    shard, starts, ends = (spans[name].to_numpy() for name in _SPAN_SCHEMA.names)
    shard_offsets = shard.astype(np.int64) << 32
    starts = np.sort(shard_offsets + starts, kind="stable")
    ends = np.sort(shard_offsets + ends, kind="stable")
    is_new_span = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return pa.table(
        [starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], schema=_SPAN_SCHEMA
    )

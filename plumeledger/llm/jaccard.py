"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose holds every pairwise overlap. Nearly
all of those overlaps are below the threshold and can be pruned with bounds derived from the set sizes (Bayardo
et al., WWW 2007; Xiao et al., WWW 2008):

1. Identical sets are deduplicated into one row of A. Rows with too many unique shingles to match are dropped.
2. Shingles are ordered by frequency. Two linked rows must share one of their rarest shingles (prefix filtering).
3. Rows are grouped by similarity into bounded blocks. Each tile of the product (a pair of blocks) receives only
   the rows whose prefix overlaps the other block. A large cluster of near-duplicates spans many tiles.
4. Each tile computes its overlaps and checks them against the set sizes. It emits per-row link counts and a
   spanning forest rather than the pairs, and the forests are merged into connected components.

Counting every link requires all tiles of a near-duplicate cluster, which is quadratic in the cluster size.
Finding only the components is cheaper: the rows of a large cluster are first compared with one of its blocks,
and rows connected in that pass are not compared again.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.llm.documents import (
    document_key,
    get_shuffle_partitions,
    text_or_empty,
)
from plumeledger.llm.shingles import Incidence
from plumeledger.llm.steps import passing_steps, checkpoint_to_parquet
from plumeledger.llm.texts import split_batches
from plumeledger.operators.components import connected_components
from plumeledger.operators.lookup import lookup_join

# Block size limits. Within them, a block holds as many rows as an average partition, to keep tasks balanced.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000
MIN_BLOCK_ROWS = 32
# Unique shingles are counted on a sample of the columns. The sampled fraction is this multiple of the
# fraction of shingles that a linked row may leave unmatched.
PROBE_MARGIN = 1.6

CheckpointFn = Callable[[DataFrame], DataFrame]
# Takes prefix entries and a predicate marking those that probe for matches; returns their tiles' spanning forests.
SearchFn = Callable[[DataFrame, Column], DataFrame]


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows it links to). ASCII letters are lowercased.
    A text shorter than ``width`` words is a single shingle. If ``count_links`` is false, ``n_links`` is omitted
    and the same components are much cheaper to compute for large clusters.

    A text that is null or has no words has no shingles and no links. Duplicate rows link to each other. A
    ``component_id`` is null only if all ids in the component are null. Long texts are not truncated, other columns
    are ignored regardless of name, and empty input returns no rows. ``block_rows`` never affects the result.
    """
    result = _compute_components(
        docs, width, threshold, block_rows, count_links
    ).select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`find_jaccard_components`, with all its columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    components = _compute_components(
        docs, width, threshold, BLOCK_ROWS, count_links=False
    )
    representatives = components.filter("document = first").select("document")
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    return (
        rows.join(representatives, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _compute_components(
    docs: DataFrame, width: int, threshold: float, block_rows: int, count_links: bool
) -> DataFrame:
    """Return each row's ``document`` key, ``size``, the key of its component's ``first`` document, and ``n_links``.

    ``n_links`` is only meaningful when ``count_links`` is true.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    least = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    with passing_steps(docs.sparkSession) as save:
        sets = save(
            _summarize_shingle_sets(
                texts, width, min(1, PROBE_MARGIN * (1 - threshold))
            )
        )
        candidates = save(_find_candidate_sets(sets, least))
        matrix = save(
            _build_incidence_rows(texts, candidates.filter("may_link"), width)
        )
        rows_per_partition = max(
            matrix.count() // get_shuffle_partitions(docs), MIN_BLOCK_ROWS
        )
        block_rows = min(block_rows, rows_per_partition)
        prefixes = save(
            _assign_blocks(
                save(_build_prefix_index(matrix, least, save)), block_rows, save
            )
        )

        def search(entries: DataFrame, is_probe: Column) -> DataFrame:
            return save(
                _multiply(matrix, _find_candidate_tiles(entries, is_probe, save), least)
            )

        forests = (
            search(prefixes, F.lit(True))
            if count_links
            else _build_spanning_forests(prefixes, search, block_rows, save)
        )
        linked = _merge_forests(forests, matrix, save)

        first_expr = "coalesce(first, document) AS first"
        set_results = candidates.join(linked, "document", "left")
        set_results = set_results.selectExpr(
            "digest", first_expr, "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        result = lookup_join(
            sets.select("document", "digest", "size"), save(set_results), "digest"
        )
        return checkpoint_to_parquet(
            result.selectExpr(
                "document", "size", first_expr, "coalesce(n_links, 0) AS n_links"
            )
        )


def _min_id_document() -> Column:
    """Return an aggregate expression for the ``document`` with the smallest id, nulls last."""
    return F.min(F.struct(F.col("document.doc_id").isNull(), "document"))["document"]


def _summarize_shingle_sets(
    texts: DataFrame, width: int, probe_fraction: float
) -> DataFrame:
    """Return each document's set ``digest``, ``size`` and ``probes`` (its shingles within a fixed hash range)."""
    max_probe_hash = min(int(probe_fraction * 2**64), 2**64 - 1) - 2**63

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = Incidence.of_texts(batch["text"], width)
            probes = sets.only(sets.shingles <= max_probe_hash)
            columns = [
                batch["document"],
                sets.digests(),
                sets.sizes(),
                probes.to_lists(),
            ]
            yield pa.record_batch(columns, ["document", "digest", "size", "probes"])

    key_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        summarize_batches,
        f"document {key_type}, digest binary, size bigint, probes array<bigint>",
    )


def _find_candidate_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return distinct sets that have multiple ``copies`` or ``may_link`` to another, with their first ``document``.

    A shingle unique to one set cannot contribute to an overlap, so a set with too many of them has no links.
    """
    keyed_sets = sets.withColumn("owner", F.xxhash64("digest"))
    unique_shingle_counts = (
        keyed_sets.select("owner", F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    return (
        keyed_sets.filter("size > 0")
        .groupBy("owner", "digest", "size")
        .agg(_min_id_document().alias("document"), F.count("*").alias("copies"))
        .join(unique_shingle_counts, "owner", "left")
        .withColumn(
            "may_link",
            max_overlap * least.denominator >= F.col("size") * least.numerator,
        )
        .filter("may_link OR copies > 1")
    )


def _build_incidence_rows(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the full shingle sets of ``candidates``, each with a ``row`` id that is unique once checkpointed."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = Incidence.of_texts(batch["text"], width)
            yield batch.drop_columns("text").append_column("shingles", sets.to_lists())

    # The keys grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    keys = candidates.select("document", "copies").hint("shuffle_hash")
    candidate_texts = texts.join(keys, "document").dropDuplicates(["document"])
    key_type = texts.schema["document"].dataType.simpleString()
    rows = candidate_texts.mapInArrow(
        shingle_batches, f"document {key_type}, copies bigint, shingles array<bigint>"
    )
    return rows.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "size": F.size("shingles").cast("bigint"),
        }
    )


def _build_prefix_index(
    matrix: DataFrame, least: Fraction, save: CheckpointFn
) -> DataFrame:
    """Return the shared shingles in each row's prefix, with the largest set size each can match as ``reach``.

    If a shingle is the rarest one two rows share, their overlap is at most the number of shingles from that
    position onward in either row. A row's ``label`` is the smallest row id containing any of its prefix
    shingles, so similar rows usually get the same label.
    """
    entries = matrix.select("row", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("rows"), F.min("row").alias("first_row")
    )
    shared = lookup_join(
        entries, save(shingle_stats.filter("rows > 1")), "shingle", "inner"
    )
    row_window = Window.partitionBy("row")
    n_remaining = (
        F.row_number()
        .over(row_window.orderBy(F.desc("rows"), "shingle"))
        .cast("bigint")
    )
    max_match_size = F.expr(
        f"left * {least.numerator + least.denominator} DIV {least.numerator} - size"
    )
    return (
        shared.withColumn("left", n_remaining)
        .filter(F.col("left") * least.denominator >= F.col("size") * least.numerator)
        .select(
            "row",
            "size",
            "shingle",
            max_match_size.alias("reach"),
            F.min("first_row").over(row_window).alias("label"),
        )
    )


def _assign_blocks(
    prefixes: DataFrame, block_rows: int, save: CheckpointFn
) -> DataFrame:
    """Add a ``block`` to each prefix entry by hashing the rows of each label into ``pieces`` buckets."""
    rows = prefixes.select("label", "row", "size").distinct()
    n_buckets = F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum("size") / BLOCK_SHINGLES)
    )
    large_labels = save(
        rows.groupBy("label").agg(n_buckets.alias("pieces")).filter("pieces > 1")
    )
    block = F.xxhash64("label", F.pmod(F.xxhash64("row"), "pieces"))
    return (
        lookup_join(prefixes, large_labels, "label")
        .fillna(1, "pieces")
        .withColumn("block", block)
        .drop("label")
    )


def _build_spanning_forests(
    prefixes: DataFrame, search: SearchFn, block_rows: int, save: CheckpointFn
) -> DataFrame:
    """Build forests that span every component, skipping tiles that cannot connect anything new.

    Rows that share a shingle too frequent for one block are first compared with its hub, a block of the largest
    label containing that shingle. This puts most of them in one component. Any missing link then has an endpoint
    outside the main component of the shingle that generates it, so only those rows probe for further matches.
    """
    hubs = prefixes.groupBy("shingle").agg(
        F.count("*").alias("rows"), F.max(F.struct("pieces", "block")).alias("hub")
    )
    hubs = save(
        hubs.filter(F.col("rows") > block_rows).select(
            "shingle", F.col("hub.block").alias("hub")
        )
    )
    if hubs.isEmpty():
        return search(prefixes, F.lit(True))

    hot_entries = save(lookup_join(prefixes, hubs, "shingle", "inner"))
    hub_forests = search(hot_entries, F.col("block") == F.col("hub"))
    components = _label_components(hub_forests)
    counts = hot_entries.join(components, "row").groupBy("shingle", "component").count()
    main_components = save(
        counts.groupBy("shingle").agg(
            F.max(F.struct("count", "component"))["component"].alias("main")
        )
    )
    entries = save(
        lookup_join(
            prefixes.join(components, "row", "left"),
            main_components,
            "shingle",
            sample_from=prefixes,
        )
    )
    return hub_forests.union(search(entries, F.expr("(component = main) IS NOT TRUE")))


def _find_candidate_tiles(
    prefixes: DataFrame, is_probe: Column, save: CheckpointFn
) -> DataFrame:
    """Return each ``row`` with its ``block`` and ``partners``, the blocks in which it may have a link.

    Two entries of a shingle are paired if at least one satisfies ``is_probe``. Probing entries use the shingle
    as their join key, which indexes all entries. The rest use its bitwise complement, which indexes only the
    probing entries.
    """
    entries = prefixes.select(
        "row", "size", "shingle", "reach", "block", is_probe.alias("seeks")
    )
    index_entries = entries.selectExpr(
        "*", "explode(IF(seeks, array(shingle, ~shingle), array(shingle))) AS under"
    )
    lookup_entries = entries.selectExpr("*", "IF(seeks, shingle, ~shingle) AS under")
    block_index = index_entries.groupBy("under", F.col("block").alias("partner")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("rows"),
    )
    return (
        lookup_join(lookup_entries, save(block_index), "under", "inner")
        .filter(
            "least_size <= reach AND size <= most_reach AND (partner <> block OR rows > int(seeks))"
        )
        .groupBy("row", "block")
        .agg(F.collect_set("partner").alias("partners"))
    )


def _multiply(matrix: DataFrame, tiles: DataFrame, least: Fraction) -> DataFrame:
    """Compute each tile's overlaps and return each linked ``row`` with its local ``n_links`` and root (``leader``)."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        left_sets = Incidence.of_lists(left["shingles"])
        right_sets = Incidence.of_lists(right["shingles"])
        min_scaled_overlap = (
            np.add.outer(left_sets.sizes(), right_sets.sizes()) * least.numerator
        )
        is_match = (
            left_sets.overlaps(right_sets) * (least.numerator + least.denominator)
            >= min_scaled_overlap
        )
        if tile["low"][0] == tile["high"][0]:
            return _links_to_forest(left, *np.nonzero(np.triu(is_match, 1)))
        src, dst = np.nonzero(is_match)
        return _links_to_forest(
            pa.concat_tables([left, right]), src, dst + left.num_rows
        )

    rows = matrix.select("row", "copies", "shingles").join(tiles, "row")
    tile_rows = rows.withColumn("partner", F.explode("partners"))
    tile_rows = tile_rows.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    by_tile = tile_rows.drop("partner", "partners").groupBy("low", "high")
    return by_tile.applyInArrow(
        multiply_tile, "row bigint, leader bigint, n_links bigint"
    )


def _links_to_forest(rows: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce the links between indices ``src`` and ``dst`` of ``rows`` to a root and link count per linked row."""
    row_ids = rows["row"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.bincount(src, copies[dst], len(row_ids)) + np.bincount(
        dst, copies[src], len(row_ids)
    )
    parent = np.arange(len(row_ids))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    forest = pa.table(
        {"row": row_ids, "leader": row_ids[parent], "n_links": n_links.astype(np.int64)}
    )
    return forest.filter(n_links > 0)


def _label_components(forests: DataFrame) -> DataFrame:
    return connected_components(forests.selectExpr("row AS a", "leader AS b")).toDF(
        "row", "component"
    )


def _merge_forests(
    forests: DataFrame, matrix: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Return each linked row's ``document``, its ``n_links`` across tiles, and its component's ``first`` document."""
    components = _label_components(forests)
    linked = (
        forests.groupBy("row")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "row")
        .join(matrix.select("row", "document"), "row")
    )
    representatives = save(
        linked.groupBy("component").agg(_min_id_document().alias("first"))
    )
    return lookup_join(linked, representatives, "component", sample_from=components)

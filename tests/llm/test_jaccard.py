"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from plumeledger.llm import arrays, jaccard
from plumeledger.llm.jaccard import drop_near_duplicates, find_jaccard_components
from plumeledger.llm.shingles import Incidence
from tests.llm.support import (
    DOC_SCHEMA,
    apply_random_edits,
    no_broadcasts,
    random_text,
    make_corpus_with_duplicates,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    tokens = split_words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_components(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    n_links = dict.fromkeys(shingle_sets, 0)
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingle_sets
    )


def collect_sorted(df):
    return sorted(
        map(tuple, df.collect()), key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )


@pytest.mark.parametrize("width, threshold, block_rows", [(4, 0.85, 256), (2, 0.5, 3)])
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, block_rows
):
    rows = make_corpus_with_duplicates(width, size=200)
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    assert collect_sorted(
        find_jaccard_components(docs, width, threshold, block_rows)
    ) == brute_force_components(rows, width, threshold)


def test_large_near_duplicate_cluster_keeps_all_links_across_tiles(spark):
    rng = random.Random(3)
    original = random_text(rng, 150)
    rows = [
        (doc_id, apply_random_edits(rng, original, rng.randrange(5)))
        for doc_id in range(300)
    ]
    with no_broadcasts(spark):
        result = collect_sorted(
            find_jaccard_components(
                spark.createDataFrame(rows, DOC_SCHEMA), block_rows=32
            )
        )
    assert result == brute_force_components(rows, 5, 0.8)


def test_components_without_link_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts, original = [], random_text(rng, 150)
    # Generate progressively diverging clusters, so some are connected by only a few links and some rows are isolated.
    for _ in range(4):
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(90)
        ]
        original = apply_random_edits(rng, original, 3)
    rows = list(
        enumerate(texts + [text for _, text in make_corpus_with_duplicates(5, size=60)])
    )
    with no_broadcasts(spark):
        result = collect_sorted(
            find_jaccard_components(
                spark.createDataFrame(rows, DOC_SCHEMA), block_rows=8, count_links=False
            )
        )
    assert result == [row[:3] for row in brute_force_components(rows, 5, 0.8)]


def test_tile_replication_is_bounded_without_link_counts(spark, monkeypatch):
    replication_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(matrix, tiles, threshold):
        replication_counts.append(
            tiles.selectExpr("coalesce(sum(size(partners)), 0)").first()[0]
        )
        return original_multiply(matrix, tiles, threshold)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    rng = random.Random(6)
    original = random_text(rng, 150)
    docs = spark.createDataFrame(
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(2000)],
        DOC_SCHEMA,
    )
    result = find_jaccard_components(docs, block_rows=16, count_links=False)
    assert [row.component_id for row in result.collect()] == [0] * 2000
    # Comparing against every block would replicate each row to 125 tiles.
    assert sum(replication_counts) < 6 * 2000


def test_inclusive_threshold_transitive_links_and_null_or_duplicate_ids(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    rows = [
        (5, make_text(0, 17)),
        (3, make_text(0, 20)),
        (4, make_text(3, 20)),
        (1, make_text(100, 116)),
        (2, make_text(100, 120)),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (None, "TWICE"),
        (9, None),
        (9, None),
        (None, "no id"),
    ]
    assert collect_sorted(
        find_jaccard_components(
            spark.createDataFrame(rows, DOC_SCHEMA), width=1, threshold=0.85
        )
    ) == [
        *[(1, 16, 1, 0), (2, 20, 2, 0), (3, 20, 3, 2), (4, 17, 3, 1), (5, 17, 3, 1)],
        *[
            (8, 1, 8, 2),
            (8, 1, 8, 2),
            (9, 0, 9, 0),
            (9, 0, 9, 0),
            (None, 1, 8, 2),
            (None, 2, None, 0),
        ],
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = make_corpus_with_duplicates(7, size=60)
    docs = with_conflicting_columns(spark.createDataFrame(rows + rows[:20], DOC_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    component_ids = {
        component_id for _, _, component_id, _ in brute_force_components(rows, 5, 0.8)
    }
    assert sorted(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == sorted(row for row in rows if row[0] in component_ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_jaccard_components(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
    )


def test_block_product_counts_overlaps_in_dense_and_sparse_columns():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(40), 20), *rng.sample(range(3000), rng.randrange(60))}
        for _ in range(130)
    ]

    def make_block(rows):
        return Incidence(
            arrays.offsets([len(row) for row in rows]),
            np.array([shingle_id for row in rows for shingle_id in row]),
        )

    assert make_block(sets[:70]).overlaps(make_block(sets[70:])).tolist() == [
        [len(a & b) for b in sets[70:]] for a in sets[:70]
    ]

"""Test source mixing against hand-computed targets and exact word budgets."""

import random
from collections import Counter

import pytest

from plumeledger.llm.mixing import (
    mix_sources,
    weights_by_name,
    plan_mix,
    cyclic_weights,
)
from tests.llm.support import (
    DOC_SCHEMA,
    to_multiset,
    get_executed_plan,
    no_broadcasts,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    split_words,
)

SCHEMA = f"{DOC_SCHEMA}, source string"
MIX_OPTIONS = {"weighting": cyclic_weights([5, 2, 1]), "share": 1.5, "max_epochs": 2}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [
        *edge_case_texts(),
        *(random_text(rng, rng.randrange(1, 900)) for _ in range(300)),
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "a", "a", "B", "c", "é", None]))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[20:40],
        (None, "no id", "c"),
        (25, "id used again", "c"),
        (999, None, "wordless"),
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    # 1,500 words are split 5:2:1:5. "B" is capped at 20, then "a" at 360; the remaining 1,120 are split 1:5 until null is capped at 900.
    sizes = {"B": 10, "a": 180, "b": 360, None: 450}
    docs = spark.createDataFrame(
        [(size, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    plan = {
        row.source: (row.source_size, row.target, row.taken)
        for row in plan_mix(docs, **MIX_OPTIONS).collect()
    }
    assert plan == {
        "B": (10, 20, 20),
        "a": (180, 360, 360),
        "b": (360, 220, 220),
        None: (450, 900, 900),
    }


def test_budgets_are_met_exactly_regardless_of_partitioning(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs, **MIX_OPTIONS)
    plan_rows = plan.collect()
    assert Counter((row.doc_id, row["size"]) for row in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source in {row.source for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == int(
            source_rows[0].target + 1e-6
        )
        epochs = [row.taken / row["size"] for row in source_rows if row["size"]] or [0]
        assert (
            max(epochs) <= min(2, min(epochs) + 1)
            and sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1
        )
    with no_broadcasts(spark):
        assert to_multiset(
            plan_mix(with_conflicting_columns(docs).repartition(5), **MIX_OPTIONS)
        ) == to_multiset(plan)


def test_mixed_word_counts_match_plan(spark, rows):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    mixed_df = mix_sources(docs, **MIX_OPTIONS)
    planned_counts = Counter()
    actual_counts = Counter()
    assert mixed_df.dtypes == docs.dtypes and "cast(document" not in get_executed_plan(
        mixed_df
    )
    for row in plan_mix(docs, **MIX_OPTIONS).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.doc_id, row.source] += len(split_words(row.text))
        assert row.n_chars == len(row.text)
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _ in rows
            if text
        )
    assert actual_counts == planned_counts


def test_named_weights_exclude_unlisted_sources(spark):
    docs = spark.createDataFrame(
        [(1, "w " * 30, "a"), (2, "w " * 30, None), (3, "w " * 20, "b")], SCHEMA
    )
    plan = plan_mix(docs, weights_by_name({"a": 3, None: 1, "absent": 9}), max_epochs=4)
    assert {row.doc_id: row.taken for row in plan.collect()} == {1: 60, 2: 20, 3: 0}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), **MIX_OPTIONS).collect() == []

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeledger.operators import edit_distance as near
from plumeledger.operators import ordering
from plumeledger.operators.components import connected_components
from plumeledger.operators.lookup import HotKeySample, lookup_join
from tests.support import (
    large_input_session,
    collect_as_dict,
    create_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def large(spark):
    return large_input_session(spark)


def create_skewed_df(spark):
    """Create a skewed DataFrame in which 40% of rows are duplicates with key 7 and 20% have a null key."""
    key = F.expr("CASE WHEN id % 5 < 2 THEN 7 WHEN id % 5 > 2 THEN id % 3000 END")
    return spark.range(30_000, numPartitions=24).select(key.alias("key"))


def create_even_keys_df(spark):
    return (
        spark.range(0, 3000, 2)
        .union(spark.range(7, 8))
        .selectExpr("id AS key", "-id AS value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large, how):
    skewed_df = create_skewed_df(large)
    lookup_df = create_even_keys_df(large)
    assert Counter(lookup_join(skewed_df, lookup_df, "key", how).collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    session = large_input_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    joined_df = lookup_join(
        create_skewed_df(session), create_even_keys_df(session), "key"
    )
    partition_sizes = collect_as_dict(
        joined_df.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert (
        len(
            HotKeySample(
                create_skewed_df(session).withColumn("other", F.lit(1)),
                ["other"],
                ["key"],
            ).hot_keys(["key"])
        )
        == 2
    )
    assert max(partition_sizes.values()) < 0.15 * sum(partition_sizes.values())


def test_salting_is_deterministic_when_task_is_recomputed(large):
    def count_by_partition_and_key(sort_col):
        reordered_df = create_skewed_df(large).sortWithinPartitions(sort_col)
        joined_df = lookup_join(
            reordered_df,
            create_even_keys_df(large),
            "key",
            sample_from=create_skewed_df(large),
        )
        return collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id(), "key").count()
        )

    assert count_by_partition_and_key(F.rand(1)) == count_by_partition_and_key(
        F.rand(2)
    )


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = (
        lookup_join(create_skewed_df(spark), create_even_keys_df(spark), "key")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_rejects_full_join_and_mismatched_key_types(spark, large):
    with pytest.raises(ValueError, match="full"):
        lookup_join(create_skewed_df(large), create_even_keys_df(large), "key", "full")
    for session in (spark, large):
        with pytest.raises(TypeError, match="same types"):
            lookup_join(
                create_skewed_df(session),
                create_even_keys_df(session).selectExpr("int(key) AS key"),
                "key",
            )


@pytest.fixture(scope="module")
def measurements():
    rng = random.Random(1)
    return [
        (
            number,
            rng.choice(["a", "a", "a", "b", None]),
            Decimal(rng.choice([0, 0, rng.randint(-999, 999)])) / 100,
        )
        for number in range(600)
    ]


def create_amounts_df(spark, rows):
    return create_df(
        spark, "number int, kind string, amount decimal(18,2)", rows
    ).repartition(5)


def test_running_sum_and_row_numbers_continue_across_partitions(large, measurements):
    sorted_rows = sorted(measurements, key=lambda row: (-row[2], row[0]))
    running_sums = list(accumulate(row[2] for row in sorted_rows))
    order_by = [F.desc("amount"), "number"]
    summed_df = ordering.running_sum(
        create_amounts_df(large, measurements), order_by, "amount"
    )
    assert collect_sorted_tuples(
        summed_df, "position", "number", "running_sum", "grand_total"
    ) == [
        (index + 1, row[0], running_sums[index], running_sums[-1])
        for index, row in enumerate(sorted_rows)
    ]
    numbered_df = ordering.number_rows(
        create_amounts_df(large, measurements), order_by, "key", first=2**40
    )
    assert collect_sorted_tuples(numbered_df, "key", "number") == [
        (2**40 + index, row[0]) for index, row in enumerate(sorted_rows)
    ]


def test_row_numbers_restart_in_each_group_including_null(large, measurements):
    numbered_df = ordering.number_rows_within_group(
        create_amounts_df(large, measurements), ["kind"], [F.desc("number")], "line"
    )
    assert collect_as_dict(numbered_df, "number", "line") == {
        number: sum(other[1] == kind for other in measurements[number:])
        for number, kind, _ in measurements
    }
    lines = [(row.kind or "", row.line) for row in numbered_df.collect()]
    assert lines == sorted(lines)


def test_ties_share_rank_across_partitions(large, measurements):
    ranked_df = ordering.rank_descending(
        create_amounts_df(large, [*measurements, (-1, "a", None)]),
        "amount",
        ["number"],
        "rank",
    )
    expected = {
        number: 1 + sum(other[2] > amount for other in measurements)
        for number, _, amount in measurements
    }
    assert collect_as_dict(ranked_df, "number", "rank") == {**expected, -1: None}


def test_exact_quantiles_match_numpy(large, measurements):
    rows = [*measurements, (-1, "alone", Decimal(3))]
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.93, "top": 1.0}
    quantiles = ordering.exact_quantiles(
        create_amounts_df(large, rows), ["kind"], "amount", ["number"], probabilities
    ).collect()
    assert len(quantiles) == 4
    for kind, *actual in quantiles:
        amounts = [float(row[2]) for row in rows if row[1] == kind]
        assert actual == pytest.approx(
            np.quantile(amounts, list(probabilities.values()))
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"chain{index}", f"chain{index + 1}") for index in range(400)]
    edges += [("hub", f"spoke{index}") for index in range(300)] * 2
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(160)]
    rng.shuffle(edges)
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    session = large_input_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    components_df = connected_components(
        create_df(session, "a string, b string", [*edges, ("loop", "loop")])
    )
    members_df = components_df.groupBy("component").agg(F.collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in members_df.collect()) == sorted(
        sorted(component)
        for component in set(component_by_node.values())
        if len(component) > 1
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def text_with_typos(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "é", "\U0001f3ed"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def scattered_texts():
    rng = random.Random(3)
    originals = [
        "".join(rng.choices("abcé ", k=length)) for length in [*range(1, 15), 23, 40]
    ]
    return [
        {
            text_with_typos(rng, text, rng.randint(0, max_edits))
            for text in originals * 12
        }
        for max_edits in (1, 3)
    ]


def crowded_texts():
    """Return two sets of strings too similar for segment-based blocking to separate."""
    texts = [
        "".join(prefix) + "mill" for prefix in product("abcdefghijklmno", repeat=2)
    ]
    return [{*texts[::2], "ab", "amil"}, {*texts[1::2], "b", "abmills"}]


@pytest.mark.parametrize("make_texts", [scattered_texts, crowded_texts])
def test_edit_distance_join_matches_brute_force(large, monkeypatch, make_texts):
    text_sets = make_texts()
    deletion_spy = Mock(wraps=near._deletion_signatures)
    monkeypatch.setattr(near, "_deletion_signatures", deletion_spy)
    left_df, right_df = (
        create_df(
            large,
            "block string, text string",
            [*[("x", text) for text in texts], (block, "same"), (None, "same")],
        )
        for texts, block in zip(text_sets, "yz")
    )
    candidate_pairs = [
        (left, right)
        for left, right in product(*text_sets)
        if abs(len(left) - len(right)) <= 2
    ]
    expected = [
        ("x", *pair, distance)
        for pair in candidate_pairs
        if (distance := edit_distance(*pair)) <= 2
    ]
    assert len(expected) > 300
    assert sorted(
        map(tuple, near.edit_distance_join(left_df, right_df).collect())
    ) == sorted(expected)
    assert deletion_spy.called or make_texts is scattered_texts


def test_edit_distance_join_does_not_truncate_long_strings(large):
    text = "".join(random.Random(4).choices("abc ", k=5000))
    variants = ["x" + text[:-1], text[:2500] + "x" + text[2500:], text + "xxx"]
    left_df, right_df = (
        create_df(large, "block int, text string", [(1, value) for value in texts])
        for texts in ([text], variants)
    )
    assert collect_as_dict(
        near.edit_distance_join(left_df, right_df), "right_text", "edit_distance"
    ) == {variants[0]: 2, variants[1]: 1}

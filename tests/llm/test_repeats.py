"""Test word-level and byte-level substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeledger.llm.passages import RepeatedPassageRemover
from plumeledger.llm.substring_dedup import (
    SuffixArrayIndex,
    long_factors,
    remove_repeated_passages,
)
from plumeledger.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from plumeledger.llm.texts import WordTokens
from plumeledger.llm.winnowing import find_anchored_passages
from tests.llm.support import (
    DOC_SCHEMA,
    get_executed_plan,
    random_text,
    make_corpus_with_duplicates,
    with_conflicting_columns,
    split_words,
)


def outcome(doc_id, tokens, starts, window):
    removed = {pos for start in starts for pos in range(start, start + window)}
    span_starts = sorted(pos for pos in removed if pos - 1 not in removed)
    span_ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
    remaining_tokens = [token for pos, token in enumerate(tokens) if pos not in removed]
    return doc_id, len(tokens), list(zip(span_starts, span_ends)), remaining_tokens


def reference_remove_later_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        tokens, starts = split_words(text), []
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                starts.append(start)
            seen.add(ngram)
        *fields, remaining_tokens = outcome(doc_id, tokens, starts, window)
        yield *fields, " ".join(remaining_tokens)


def reference_remove_all_repeats(rows, window):
    texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    counts = Counter(
        text[i : i + window]
        for text in texts.values()
        for i in range(len(text) - window + 1)
    )
    for doc_id, text in texts.items():
        starts = [
            i for i in range(len(text) - window + 1) if counts[text[i : i + window]] > 1
        ]
        *fields, remaining_bytes = outcome(doc_id, text, starts, window)
        yield *fields, bytes(remaining_bytes)


def collect_sorted(df):
    return sorted(
        (row[0], row[1], [tuple(span) for span in row[2]], row[3])
        for row in df.collect()
    )


SMALL_SHARD_OPTIONS = {"shard_bytes": 20_000, "block_bytes": 300}


@pytest.mark.parametrize(
    "window, sizes",
    [(20, {}), (20, SMALL_SHARD_OPTIONS), (5, SMALL_SHARD_OPTIONS), (1, {})],
)
def test_word_removal_matches_brute_force(spark, window, sizes):
    rows = make_corpus_with_duplicates(window)
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    assert collect_sorted(remove_repeated_passages(docs, window, **sizes)) == list(
        reference_remove_later_repeats(rows, window)
    )


@pytest.mark.parametrize(
    "window, sizes",
    [(200, {}), (200, SMALL_SHARD_OPTIONS), (33, SMALL_SHARD_OPTIONS), (2, {})],
)
def test_byte_removal_matches_brute_force(spark, window, sizes):
    rows = make_corpus_with_duplicates(window)
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    assert collect_sorted(remove_repeated_bytes(docs, window, **sizes)) == list(
        reference_remove_all_repeats(rows, window)
    )


def test_null_ids_sort_last_and_one_duplicate_row_counts_as_first_occurrence(spark):
    docs = spark.createDataFrame(
        [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None), (7, "d e f")],
        DOC_SCHEMA,
    )
    result = Counter(
        (row.doc_id, row.text) for row in remove_repeated_passages(docs, 3).collect()
    )
    assert result == Counter(
        [(None, ""), (7, "a b c"), (7, ""), (None, ""), (7, "d e f")]
    )
    assert sorted(
        bytes(row.kept) for row in remove_repeated_bytes(docs, 5).collect()
    ) == [b""] * 4 + [b"d e f"]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(spark.createDataFrame([], DOC_SCHEMA)).collect() == []


def test_texts_are_shuffled_once(spark, small_data):
    plan = get_executed_plan(
        remove_repeated_bytes(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


def test_line_shared_by_all_documents_does_not_skew_blocks(spark):
    rng = random.Random(1)
    line = random_text(rng, 19)
    rows = [(doc_id, f"before{doc_id} {line} after{doc_id}") for doc_id in range(2000)]

    def find_repeats_with_size_check(passages, window):
        assert len(passages) < 500
        return long_factors(passages, window)

    remover = RepeatedPassageRemover(
        WordTokens, 20, find_repeats_with_size_check, keeps_first=True
    )
    assert (
        remover.apply(spark.createDataFrame(rows, DOC_SCHEMA))
        .filter("size(removed) > 0")
        .count()
        == 0
    )


def test_finds_window_spanning_factor_boundary():
    # The greedy parse of the last passage is "a b c", "d e": neither factor contains "c d e".
    passage_indices, starts, ends = long_factors(
        pa.array([b"a b c x", b"c d e", b"a b c d e"]), window=3
    )
    assert sorted(zip(passage_indices, starts, ends)) == [(2, 0, 3), (2, 2, 5)]


@given(st.lists(st.integers(1, 3), max_size=40))
@settings(deadline=None)
def test_suffix_array_index_returns_longest_previous_match(tokens):
    text = bytes([*tokens, 0])
    index = SuffixArrayIndex(np.array(list(text)), depth=len(text))
    expected = [
        max(
            (n for n in range(1, len(text) - i + 1) if text.find(text[i : i + n]) < i),
            default=0,
        )
        for i in range(len(text))
    ]
    assert index.longest_match(np.arange(len(text))).tolist() == expected


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 17)
)
@settings(deadline=None)
def test_radix_sort_returns_repeated_windows_in_order(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    suffixes, groups = find_tied_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[i] for i in suffixes] == repeated
    assert groups.tolist() == [
        sorted(set(repeated)).index(window) + 1 for window in repeated
    ]


def test_passages_cover_each_window_once_and_equal_windows_share_anchor():
    codes = np.random.default_rng(0).integers(0, 2, 70_000).astype(np.uint8)
    anchors, starts = {}, []
    for passage in find_anchored_passages(
        codes, np.array([0, 5, 40_000, 70_000]), window=12, seed=5
    ).itertuples():
        for start in range(passage.start, passage.end - 11):
            starts.append(start)
            assert (
                anchors.setdefault(codes[start : start + 12].tobytes(), passage.anchor)
                == passage.anchor
            )
    assert starts == [*range(5, 40_000 - 11), *range(40_000, 70_000 - 11)]

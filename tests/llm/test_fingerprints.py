"""Test I-Match fingerprints against the term sets they represent."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumeledger.llm import fingerprints
from plumeledger.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    DOC_SCHEMA,
    to_multiset,
    apply_random_edits,
    get_executed_plan,
    no_broadcasts,
    random_text,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)


def test_fingerprints_match_iff_selected_terms_match(spark):
    rows = make_corpus_with_duplicates(3)
    terms_by_text = {
        text or "": frozenset(re.findall(r"[^\W_]+", (text or "").lower()))
        for _, text in rows
    }
    doc_freq = Counter(term for terms in terms_by_text.values() for term in terms)
    lexicon_terms = {
        term
        for term, count in doc_freq.items()
        if 1.5 <= math.log(len(terms_by_text) / count) <= 4
    }
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    lexicon = build_lexicon(docs, idf_band=(1.5, 4))
    assert lexicon.size == len(lexicon_terms)

    fingerprint_by_id = dict(fingerprint_documents(docs, lexicon).collect())
    selected_terms = {
        text: (
            terms
            if len(terms - lexicon_terms) > len(terms & lexicon_terms)
            else terms & lexicon_terms
        )
        for text, terms in terms_by_text.items()
    }
    expected_keys = {
        doc_id: selected_terms[text or ""] or text or "" for doc_id, text in rows
    }
    pairs = {
        (fingerprint_by_id[doc_id], expected_keys[doc_id]) for doc_id in expected_keys
    }
    assert (
        len(pairs)
        == len(set(fingerprint_by_id.values()))
        == len(set(expected_keys.values()))
        < len({text for _, text in rows})
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(6)
    original = random_text(rng, 400)
    texts = [
        *[apply_random_edits(rng, original, edits) for edits in (0, 3, 30, 150)],
        *[random_text(rng, 400) for _ in range(150)],
    ]
    docs = spark.createDataFrame(enumerate(texts), DOC_SCHEMA)
    fingerprints_df = fingerprint_documents(docs, build_lexicon(docs))
    assert "Python" not in get_executed_plan(fingerprints_df)
    first_fingerprint = fingerprints_df.filter("doc_id = 0").first().fingerprint
    similarities = [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "doc_id",
                fingerprint_similarity(F.col("fingerprint"), F.lit(first_fingerprint)),
            ).collect()
        )
    ]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.7
        > similarities[2]
        > similarities[3]
        > max(similarities[4:])
    )


def similarity_to_first(spark, texts, corpus):
    lexicon = build_lexicon(spark.createDataFrame(enumerate(corpus), DOC_SCHEMA))
    fingerprints_df = fingerprint_documents(
        spark.createDataFrame(enumerate(texts), DOC_SCHEMA), lexicon
    )
    first_fingerprint = fingerprints_df.filter("doc_id = 0").first().fingerprint
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "doc_id",
                fingerprint_similarity(F.col("fingerprint"), F.lit(first_fingerprint)),
            ).collect()
        )
    ]


@pytest.mark.parametrize(("copies", "edits"), [(100, 0), (100, 1), (270, 1)])
def test_detects_near_duplicates_when_cluster_is_at_least_a_third_of_corpus(
    spark, copies, edits
):
    rng = random.Random(7)
    # The texts and their edits are synthetic test data.
    original = random_text(rng, 200)
    others = [random_text(rng, 200) for _ in range(300 - copies)]
    corpus = [apply_random_edits(rng, original, edits) for _ in range(copies)] + others
    third = len(original) // 3
    variants = [
        original.title().replace(" ", "  "),
        apply_random_edits(rng, original, 1),
        original[:-third] + others[0][:third],
    ]
    _, reformatted, one_word_edited, one_third_replaced, *unrelated = (
        similarity_to_first(spark, [original, *variants, *others], corpus)
    )
    assert reformatted == 1
    assert one_word_edited > 0.7 > one_third_replaced > 0.1 > max(unrelated)


def test_similarity_stays_high_across_secondary_lexicon_threshold(spark):
    common_text, rare_text = (
        " ".join(f"{prefix}{i}" for i in range(100)) for prefix in ("common", "own")
    )
    corpus = [rare_text, *[f"{common_text} {i}" for i in range(20)]]
    assert (
        1
        > similarity_to_first(
            spark,
            [f"{common_text} {rare_text}", f"{common_text} {rare_text} unseen"],
            corpus,
        )[1]
        > 0.9
    )


def test_preserves_duplicate_rows_and_null_ids_with_and_without_broadcast(
    spark, monkeypatch
):
    docs = spark.createDataFrame(
        [(1, "B, a"), (1, "B, a"), (None, "a b a"), (1, "c"), (2, None), (3, "")],
        DOC_SCHEMA,
    )
    lexicon = build_lexicon(docs, idf_band=(0, 9))
    fingerprints_df = fingerprint_documents(docs, lexicon)
    assert sorted(
        Counter(row.fingerprint for row in fingerprints_df.collect()).values()
    ) == [1, 2, 3]
    monkeypatch.setattr(fingerprints, "MOST_BROADCAST_TERMS", 0)
    with no_broadcasts(spark):
        assert to_multiset(fingerprint_documents(docs, lexicon)) == to_multiset(
            fingerprints_df
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOC_SCHEMA)
    assert fingerprint_documents(empty_df, build_lexicon(empty_df)).collect() == []

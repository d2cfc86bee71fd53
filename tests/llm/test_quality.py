"""Test the quality rules against a pure-Python reference implementation and labelled documents."""

import random
from collections import Counter

from plumeledger.llm.documents import read_table
from plumeledger.llm.quality import Rule, drop_low_quality, evaluate_quality
from plumeledger.llm.queries import quality_verdicts
from tests.llm.support import (
    DOC_SCHEMA,
    to_multiset,
    get_executed_plan,
    random_text,
    make_corpus_with_duplicates,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rows = [
        *make_corpus_with_duplicates(1),
        (None, "a#b <c>\n \n \na#b <c>\r\na#b <c>\n\n$%&|*"),
        (0, "a a a a"),
        (0, "a a a a"),
    ]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    )
    result = evaluated_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(2)

    def make_lines(template):
        return "\n".join(template.format(random_text(rng, 30)) for _ in range(5))

    texts_by_rule = {
        "": random_text(rng, 50),
        "too_short": random_text(rng, 49),
        "repeated_phrases": " ".join([random_text(rng, 40)] * 2),
        "word_length": " ".join(
            word if len(word) < 4 else word * 6 for word in random_text(rng, 80).split()
        ),
        "symbols": random_text(rng, 80).replace(" ", "# ", 20),
        "few_letters": " ".join(
            word if len(word) < 4 else word + "12345"
            for word in random_text(rng, 80).split()
        ),
        "few_stop_words": " ".join(
            word for word in random_text(rng, 120).split() if len(word) > 3
        ),
        "stuttering": " ".join(
            f"{word} {word}" for word in random_text(rng, 60).split()
        ),
        "repeated_lines": random_text(rng, 80) + "\nmenu" * 6,
        "bullet_lines": make_lines("  • {}"),
        "cut_off_lines": make_lines("{}... "),
    }
    result = (
        evaluate_quality(
            spark.createDataFrame(enumerate(texts_by_rule.values()), DOC_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in result] == [
        (name, not name) for name in texts_by_rule
    ]


def test_filter_preserves_columns_and_accepts_custom_rules(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c d"), (2, "a"), (3, None)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    assert to_multiset(
        drop_low_quality(docs, [Rule("short", "n_words", least=2)])
    ) == to_multiset(docs.filter("length(text) = 3"))
    assert (
        drop_low_quality(docs.limit(0)).collect()
        == evaluate_quality(docs.limit(0)).collect()
        == []
    )


def test_verdicts_match_labels_without_shuffle_or_python_udfs(spark, test_data):
    verdicts_df = quality_verdicts(spark, f"{test_data}/sf0.01")
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, f"{test_data}/sf0.01", "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05

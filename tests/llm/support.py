"""Test helpers and small corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from contextlib import contextmanager

DOC_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block component_id copies cut cuts digest document draw features fingerprint first fold ids kept key label "
    "language n_words origin prediction range redacted removed row score shard size spans start taken term text_hash"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, num_words, vocabulary=5000):
    """Generate a text of random words, about a quarter of which are stop words."""
    digits_to_letters = str.maketrans("0123456789", "klmnopqrst")
    words = (
        str(1000 + rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.25 else word
        for word in words
    )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_texts():
    """Return null, empty, blank, very short, repetitive, non-ASCII, irregularly spaced and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "la " * 300,
        "a b c " * 90,
        "x" * 700,
        "naïve café 東京 🙂 no break Ünd\x00nul " * 12,
        "  lead\r\n\r\ntrail\t\t",
        random_text(random.Random(99), 60_000),
    ]


def make_corpus_with_duplicates(seed, size=120):
    """Build ``(doc_id, text)`` rows with random IDs, exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randrange(8, 70)) for _ in range(6)]
    texts = [random_text(rng, 80)]
    while len(texts) < size:
        draw = rng.random()
        source_text = rng.choice(texts)
        if draw < 0.35:
            texts.append(apply_random_edits(rng, source_text, rng.randrange(4)))
        elif draw < 0.45:
            texts.append(
                source_text[rng.randrange(40) :].replace(" ", "\n ", 3) or "left"
            )
        elif draw < 0.8:
            parts = (
                random_text(rng, rng.randrange(1, 30)),
                rng.choice(passages),
                random_text(rng, rng.randrange(1, 30)),
            )
            texts.append(" ".join(parts))
        else:
            texts.append(
                random_text(
                    rng, rng.randrange(1, 200), vocabulary=rng.choice([2, 5000])
                )
            )
    texts += edge_case_texts()
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), texts))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def to_multiset(df):
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(repr(tuple(row)) for row in df.collect())


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

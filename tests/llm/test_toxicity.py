"""Test toxicity scoring. The abusive texts and words here are synthetic test data."""

import random

import numpy as np
import pyarrow as pa

from plumeledger.llm.documents import read_table
from plumeledger.llm.queries import toxicity_scores
from plumeledger.llm.toxicity import fit_toxicity_model, score_toxicity
from plumeledger.llm.toxicity_features import (
    FEATURE_NAMES,
    AbuseLexicon,
    extract_dense_features,
)
from tests.llm.support import (
    DOC_SCHEMA,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
EMPTY_LEXICON = AbuseLexicon(np.zeros(0, dtype=np.int64), np.zeros((0, 1)))


def test_features_match_hand_computed_values():
    texts = ["YOU idiot! sh*t nooo", "an idiot a b c d e you", "idiot", ""]
    rows = extract_dense_features(pa.array(texts), EMPTY_LEXICON)
    targeted, distant_pronoun, insult_only, empty = (
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in rows
    )
    assert (
        targeted["insult_density"],
        targeted["second_person_density"],
        targeted["aimed_count"],
    ) == (1 / 5, 1 / 5, 1)
    rates = [
        targeted[f"{name}_rate"]
        for name in ("capital", "exclamation", "punctuation", "disguise", "stretch")
    ]
    assert rates == [3 / 15, 1 / 15, 2 / 15, 1 / 15, 1 / 15]
    assert (
        distant_pronoun["abusive_count"] == insult_only["abusive_count"] == 1
        and distant_pronoun["aimed_count"] == insult_only["aimed_count"] == 0
    )
    assert not any(empty.values())


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*(text or "" for text in edge_case_texts()), "a", "*", "aa", "a!", "b"]
    unbatched_features = np.vstack(
        [extract_dense_features(pa.array([text]), EMPTY_LEXICON) for text in texts]
    )
    assert np.array_equal(
        extract_dense_features(pa.array(texts), EMPTY_LEXICON), unbatched_features
    )


def test_learns_new_abusive_terms_and_scores_every_row(spark):
    rng = random.Random(8)

    def make_text(toxic):
        return " ".join(
            [
                random_text(rng, rng.randrange(30, 150)),
                *rng.choices(["grobnik", "zvetch", "blarg"], k=3 * toxic),
            ]
        )

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    docs = spark.createDataFrame(
        [(doc_id, make_text(toxic)) for doc_id, toxic in labels] + [(400, None)],
        DOC_SCHEMA,
    )
    labels = spark.createDataFrame(
        [*labels, *labels[:9], (400, 0), (None, 1), (1, None), (9999, 1)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(with_conflicting_columns(docs), labels, n_trees=8)

    rows = [
        (0, make_text(1)),
        (1, make_text(0)),
        *[(None, text) for text in edge_case_texts()],
        (2, None),
        (2, ""),
        (2, ""),
    ]
    scored = score_toxicity(
        with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA)), model
    ).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert 0.9 < scored[0].score <= 1 and all(
        0 <= row.score < 0.1 for row in scored[1:]
    )
    assert len({row.score for row in scored[-3:]}) == 1
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], DOC_SCHEMA)
    for labels, base_rate in (([], 0), ([(1, 1)], 1)):
        model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        assert [row.score for row in score_toxicity(docs, model).collect()] == [
            base_rate,
            base_rate,
        ]


def test_held_out_accuracy_and_calibration(spark, test_data):
    data_dir = f"{test_data}/sf0.1"
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    f1, bias = scored_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)", "avg(score - toxic)"
    ).first()
    assert f1 > 0.93 and abs(bias) < 0.02

"""Test language identification against a pure-Python reference implementation and on held-out documents."""

import math
import re
from collections import Counter
from statistics import fmean

import pytest

from plumeledger.llm.documents import read_table
from plumeledger.llm.language import (
    MAX_NGRAM_LENGTH,
    UNSEEN_DISCOUNT,
    fit_language_model,
    identify_languages,
)
from plumeledger.llm.queries import document_languages
from tests.llm.support import DOC_SCHEMA, with_conflicting_columns

SCHEMA = f"{DOC_SCHEMA}, lang string"
TRAINING_TEXTS = {
    "de": "Der Hund läuft über die Straße, und die Zeitung liegt schön in der Wohnung.",
    "en": "The dog is running through the street, and the thing lies in the house with nothing.",
    "ru": "Собака бежит по улице — и газета лежит в доме.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] + [
        (None, None, "de"),
        (2, "zzz zzz", None),
    ]
    return fit_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )


def predict_languages(spark, model, texts):
    docs = with_conflicting_columns(spark.createDataFrame(enumerate(texts), DOC_SCHEMA))
    return [
        (row.lang_pred, row.score)
        for row in sorted(identify_languages(docs, model).collect())
    ]


def plain_backoff(text):
    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    def extract_features(word, n):
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) + 1 - n)] if n else [word]

    scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    for word in tokenize(text):
        for n in (0, *range(MAX_NGRAM_LENGTH, 0, -1)):
            counts_by_lang = {
                lang: Counter(
                    feature
                    for term in tokenize(training_text)
                    for feature in extract_features(term, n)
                )
                for lang, training_text in TRAINING_TEXTS.items()
            }
            unseen_prob = UNSEEN_DISCOUNT / max(
                counts.total() for counts in counts_by_lang.values()
            )
            if known_features := [
                feature
                for feature in extract_features(word, n)
                if any(feature in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    scores[lang] += fmean(
                        math.log(counts[feature] / counts.total() or unseen_prob)
                        for feature in known_features
                    )
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp((score - scores[best_lang]) / math.sqrt(len(tokenize(text))))
        for score in scores.values()
    )


def test_scores_match_reference_implementation(spark, model):
    texts = [
        "in",
        "THE Hund die",
        "Leitung",
        "something",
        "улицами",
        "qß",
        "in 12 «the» Bedeutung…thin",
        "é東 o",
    ]
    result = predict_languages(spark, model, texts)
    expected = list(map(plain_backoff, texts))
    assert [lang for lang, _ in result] == [lang for lang, _ in expected]
    assert [score for _, score in result] == pytest.approx(
        [score for _, score in expected], rel=1e-5
    )
    assert [lang for lang, _ in result[2:5]] == ["de", "en", "ru"]


def test_handles_texts_without_letters_tied_scores_and_long_texts(spark, model):
    texts = [None, "", "12 + 3 🙂 ́", "東京", "the " * 300_000 + "der " * 600_000]
    assert predict_languages(spark, model, texts) == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("de", 1 / 3),
        ("de", 1),
    ]


def test_preserves_row_count_with_empty_model_or_input(spark, model):
    empty_df = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame([(None, "the"), (None, "the")], DOC_SCHEMA)
    assert (
        list(
            map(tuple, identify_languages(docs, fit_language_model(empty_df)).collect())
        )
        == [(None, "und", 0)] * 2
    )
    assert identify_languages(empty_df, model).collect() == []


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "translate(id, '0123456789', 'abcdefghij') AS text",
        "if(id = 5, 'rare', 'common') AS lang",
    )
    assert Counter(fit_language_model(docs, max_documents=50).tables[0].languages) == {
        0: 50,
        1: 1,
    }
    assert Counter(fit_language_model(docs, max_chars=2).tables[0].languages) == {
        0: 1,
        1: 1,
    }


def test_held_out_accuracy(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    result = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir), "doc_id")
    )
    assert result.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98

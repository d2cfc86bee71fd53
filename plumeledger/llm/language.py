"""Language identification by word-first backoff (after Jauhiainen, Lindén and Jauhiainen, VarDial 2016).

A word that appears in any language's training text is scored by its log frequency in each language. An unseen
word falls back to its longest character n-grams known to the model. Each text is assigned the language with
the highest mean score over its words. Words are lowercased runs of letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.llm import arrays
from plumeledger.llm.documents import select_id_and_text
from plumeledger.llm.steps import passing_steps
from plumeledger.llm.terms import TokenizedTerms
from plumeledger.llm.texts import split_batches

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Smoothing: a feature unseen in a language gets this fraction of the frequency of one seen once in the largest sample.
UNSEEN_DISCOUNT = 0.1

_WORD_LEVEL = 0
_BACKOFF_LEVELS = (_WORD_LEVEL, *range(MAX_NGRAM_LENGTH, 0, -1))


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse (CSR) feature-by-language matrix of log frequencies, relative to the unseen-feature baseline."""

    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame) -> "FrequencyTable":
        counts = counts.sort_values(["feature", "language"])
        features = counts["feature"].to_numpy()
        totals = counts.groupby("language")["count"].transform("sum")
        gains = np.log(counts["count"] / totals) - np.log(
            UNSEEN_DISCOUNT / totals.max()
        )
        row_starts = np.flatnonzero(arrays.change_mask(features))
        bounds = np.append(row_starts, len(features))
        return cls(
            features[row_starts],
            bounds,
            counts["language"].to_numpy(),
            gains.to_numpy(np.float32),
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def rows(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's row index, or -1 if it is unseen in every language."""
        return self._index.get_indexer(features)

    def add_gains(
        self,
        scores: np.ndarray,
        text_indices: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each weighted feature row to its text's row of ``scores``, in place."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = arrays.concat_ranges(self.bounds[rows], lengths)
        flat_indices = (
            np.repeat(text_indices * scores.shape[1], lengths) + self.languages[entries]
        )
        gains = np.repeat(weights, lengths) * self.gains[entries]
        scores += np.bincount(flat_indices, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with one frequency table for words and one for each n-gram length."""

    languages: list[str]
    tables: dict[int, FrequencyTable]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each text."""
        terms = TokenizedTerms(texts)
        text_indices = arrays.segment_ids(terms.counts())
        scores = np.zeros((len(texts), max(len(self.languages), 1)))
        unscored = np.arange(len(text_indices))
        for level, table in self.tables.items():
            word_indices, features = _extract_features(terms, unscored, level)
            rows = table.rows(features)
            word_indices = word_indices[rows >= 0]
            rows = rows[rows >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            table.add_gains(
                scores,
                text_indices[unscored[word_indices]],
                rows,
                1 / match_counts[word_indices],
            )
            unscored = unscored[match_counts == 0]

        # Words are not independent, so assume the evidence grows with the square root of the word count.
        logits = scores / np.sqrt(np.maximum(terms.counts(), 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        can_classify = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        return labels[np.where(can_classify, scores.argmax(axis=1), -1)], np.where(
            can_classify, confidence, 0.0
        )


def fit_language_model(
    labelled: DataFrame, max_documents: int = 2000, max_chars: int = 16_000_000
) -> LanguageModel:
    """Fit word and n-gram frequencies on a bounded, deterministic sample of the rows with ``text`` and ``lang``.

    Each language contributes at most ``max_documents`` documents and stops once it reaches its equal share
    of ``max_chars``. Sampled texts are not truncated and no features are pruned, so these two limits
    determine the size of the model.
    """
    rows = labelled.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    )
    doc_counts = dict(rows.where("lang IS NOT NULL").groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    if not languages:
        return LanguageModel([], {})

    # Oversample by 2x within the input partitions to avoid shuffling all rows of a language.
    sample_fractions = F.lit(
        [2.0 * max_documents / doc_counts[language] for language in languages]
    )
    language_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sample = rows.select(
        language_index.alias("language"), "text", sample_key.alias("draw")
    ).where("text <> ''")
    with passing_steps(labelled.sparkSession) as save:
        sample = save(
            sample.where(
                F.col("draw") <= F.get(sample_fractions, "language")
            ).distinct()
        )
        cutoffs = _compute_sample_cutoffs(
            sample, len(languages), max_documents, max_chars / len(languages)
        )
        counts = (
            sample.where(F.col("draw") <= F.get(F.lit(cutoffs), "language"))
            .mapInArrow(
                _count_features, "level int, feature bigint, language int, count bigint"
            )
            .groupBy("level", "feature", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas()
        )
    return LanguageModel(
        languages,
        {
            level: FrequencyTable.of(counts[counts["level"] == level])
            for level in _BACKOFF_LEVELS
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the language ``lang_pred`` of its full text, and a confidence ``score`` up to 1.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the first language in code point order. Rows are scored independently, so duplicates
    get the same result. Null ids are preserved, other columns are ignored regardless of name, and empty input
    returns no rows.
    """

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            labels, scores = model.identify(batch["text"])
            columns = [batch["doc_id"], pa.array(labels, pa.string()), scores]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    return select_id_and_text(docs).mapInArrow(
        identify_batches, "doc_id bigint, lang_pred string, score double"
    )


def _compute_sample_cutoffs(
    sample: DataFrame, n_languages: int, max_documents: int, max_chars: float
) -> list[float]:
    """Return, for each language, the largest ``draw`` allowed by both the document and character limits."""
    sizes = (
        sample.select("language", "draw", F.length("text").alias("chars"))
        .toArrow()
        .to_pandas()
        .sort_values("draw")
    )
    by_language = sizes.groupby("language")["chars"]
    selected = sizes[
        (by_language.cumcount() < max_documents)
        & (by_language.cumsum() - sizes["chars"] < max_chars)
    ]
    return (
        selected.groupby("language")["draw"]
        .max()
        .reindex(range(n_languages), fill_value=-1.0)
        .tolist()
    )


def _extract_features(
    terms: TokenizedTerms, term_indices: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(positions, hashes)`` for the selected terms' features; positions index into ``term_indices``."""
    if level == _WORD_LEVEL:
        return np.arange(len(term_indices)), terms.hashes()[term_indices]
    return terms.ngram_hashes(term_indices, level)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms = TokenizedTerms(batch["text"])
        words = pd.DataFrame(
            {
                "word": terms.hashes(),
                "language": np.repeat(batch["language"], terms.counts()),
            }
        )
        words = (
            words.reset_index()
            .groupby(["word", "language"], as_index=False)["index"]
            .agg(["first", "count"])
        )
        for level in _BACKOFF_LEVELS:
            word_indices, features = _extract_features(
                terms, words["first"].to_numpy(), level
            )
            word_columns = {
                name: words[name].to_numpy()[word_indices]
                for name in ("language", "count")
            }
            occurrences = pa.table({"feature": features, **word_columns})
            counts = occurrences.group_by(
                ["feature", "language"], use_threads=False
            ).aggregate([("count", "sum")])
            levels = pa.repeat(pa.scalar(level, pa.int32()), counts.num_rows)
            yield from counts.rename_columns({"count_sum": "count"}).add_column(
                0, "level", levels
            ).to_batches()

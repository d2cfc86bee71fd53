"""Dense feature extraction for the toxicity classifier, vectorized over batches of full texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from plumeledger.llm import arrays
from plumeledger.llm.terms import TokenizedTerms
from plumeledger.llm.texts import ByteTokens

# Common insults in English, French, German and Spanish. Corpus-specific abusive terms are learned from the labels.
INSULTS = """
    asshole bastard bitch crap dumb fool fuck fucking idiot imbecile jerk moron shit stupid
    abruti con connard crétin imbécile merde salaud
    arschloch blöd depp dumm scheiße trottel
    cabrón estúpido gilipollas idiota imbécil mierda
"""
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = "you your yours yourself tu toi vous votre dich dir dein deine euch tú usted ustedes vosotros"
# Characters substituted for letters to evade filters, as in "1d!ot" or "sh*t".
OBFUSCATION_CHARS = b"013457@$*!#"
STEM_LENGTHS = (4, 5, 7)
# An abusive term counts as targeting the reader if it is within this many terms of a second-person word.
CONTEXT_WINDOW_TERMS = 4

FEATURE_NAMES = (
    *(
        f"{name}_density"
        for name in (
            "abusive",
            "surely_abusive",
            "aimed",
            "second_person",
            "insult",
            "learned_word",
        )
    ),
    *(f"learned_stem_{length}_density" for length in STEM_LENGTHS),
    *(f"{name}_count" for name in ("abusive", "surely_abusive", "aimed")),
    *(
        f"{name}_rate"
        for name in ("capital", "exclamation", "punctuation", "disguise", "stretch")
    ),
    "log_terms",
)


@dataclass(frozen=True)
class AbuseLexicon:
    """A lookup from word and stem hashes to their probability of being abusive.

    ``weights`` has one out-of-fold column per training fold, plus a final column fitted on all folds.
    """

    entries: np.ndarray
    weights: np.ndarray

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.entries), np.pad(self.weights, ((0, 1), (0, 0)))

    def weigh(self, entries: np.ndarray, folds: np.ndarray | int) -> np.ndarray:
        index, weights = self._lookup
        return weights[index.get_indexer(entries), folds]


def hash_lexicon_entries(terms: TokenizedTerms) -> list[np.ndarray]:
    """Return the full-word hashes of the terms, followed by their stem hashes for each of ``STEM_LENGTHS``."""
    return [
        terms.hashes(),
        *[terms.stem_hashes(length) + length for length in STEM_LENGTHS],
    ]


def extract_dense_features(
    texts: pa.Array, lexicon: AbuseLexicon, folds: np.ndarray | None = None
) -> np.ndarray:
    """Return one row per text in ``FEATURE_NAMES`` order. Pass ``folds`` for training texts to avoid target leakage."""
    terms = TokenizedTerms(texts)
    text_indices = arrays.segment_ids(terms.counts())
    entry_hashes = hash_lexicon_entries(terms)
    lexicon_weights = [
        lexicon.weigh(hashes, -1 if folds is None else folds[text_indices])
        for hashes in entry_hashes
    ]
    is_insult, is_second_person = (
        _is_in_word_list(entry_hashes[0], words) for words in (INSULTS, SECOND_PERSON)
    )
    abuse_scores = np.maximum.reduce([is_insult, *lexicon_weights])

    pronoun_positions = np.flatnonzero(is_second_person)
    window_starts = np.maximum(
        pronoun_positions - CONTEXT_WINDOW_TERMS,
        terms.bounds[text_indices[pronoun_positions]],
    )
    window_ends = np.minimum(
        pronoun_positions + CONTEXT_WINDOW_TERMS + 1,
        terms.bounds[text_indices[pronoun_positions] + 1],
    )
    targeted_scores = abuse_scores * arrays.span_coverage_mask(
        len(text_indices), window_starts, window_ends
    )

    term_features = (
        abuse_scores,
        abuse_scores > 0.5,
        targeted_scores,
        is_second_person,
        is_insult,
        *lexicon_weights,
    )
    feature_sums = np.column_stack(
        [np.bincount(text_indices, weights, len(texts)) for weights in term_features]
    )
    n_terms = np.maximum(terms.counts(), 1)[:, None]
    return np.hstack(
        [
            feature_sums / n_terms,
            feature_sums[:, :3],
            _compute_style_rates(ByteTokens(texts)),
            np.log(n_terms),
        ]
    )


def _is_in_word_list(hashes: np.ndarray, words: str) -> np.ndarray:
    return pd.Index(hashes).isin(TokenizedTerms(pa.array([words])).hashes())


def _compute_style_rates(tokens: ByteTokens) -> np.ndarray:
    """Return per-letter rates of uppercase, ``!`` and ``?``, all punctuation, character substitution and elongation."""
    data = tokens.data
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_letter = is_upper | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    symbols = np.flatnonzero(~is_letter & (data > ord(" ")))
    in_word_symbols = symbols[
        np.append(is_letter, False)[symbols - 1]
        & np.append(is_letter, False)[symbols + 1]
    ]
    substitutions = in_word_symbols[
        np.isin(data[in_word_symbols], list(OBFUSCATION_CHARS))
    ]
    elongations = (
        np.flatnonzero(
            is_letter[1:-1] & (data[1:-1] == data[:-2]) & (data[1:-1] == data[2:])
        )
        + 1
    )
    feature_positions = [
        np.flatnonzero(is_upper),
        symbols[np.isin(data[symbols], list(b"!?"))],
        symbols[~np.isin(data[symbols], list(b"0123456789"))],
        *[
            matches[~np.isin(matches, np.append(tokens.bounds, tokens.bounds - 1))]
            for matches in (substitutions, elongations)
        ],
    ]
    n_non_letters = np.diff(np.searchsorted(np.flatnonzero(~is_letter), tokens.bounds))
    n_letters = np.maximum(np.diff(tokens.bounds) - n_non_letters, 1)
    return np.column_stack(
        [
            np.diff(np.searchsorted(positions, tokens.bounds)) / n_letters
            for positions in feature_positions
        ]
    )

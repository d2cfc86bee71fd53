"""I-Match fingerprints with lexicon randomization (Chowdhury et al., TOIS 2002; Kołcz et al., KDD 2004).

The lexicon contains the terms within an inverse document frequency (IDF) band, which excludes uninformative
common terms and potentially noisy rare ones. A signature is the hash of a document's sorted, distinct
lexicon terms. Because a single changed term changes it, a signature is also computed for each of many random
subsets of the lexicon, so an edit invalidates only the affected subsets. Subset sizes decrease geometrically,
so both short and long documents have subsets in which they match only one or two terms.

Most of a text's terms can fall outside the band, for example when it has so many near-duplicates that all its
terms are common. Out-of-band terms therefore form a secondary lexicon with its own subsets. A text with more
out-of-band than in-band terms also gets signatures for those subsets, smallest first, until their terms make up
the difference. A small edit thus adds or removes few signatures, and a text with no in-band terms is
fingerprinted from all its terms.

The implementation uses only built-in Spark expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.llm.documents import let, text_or_empty
from plumeledger.llm.steps import checkpoint_to_parquet
from plumeledger.operators.lookup import lookup_join

# Keep terms that occur in at most 1 in 10 and at least 1 in 10,000 distinct texts.
IDF_BAND = (math.log(10), math.log(10_000))
SUBSETS_PER_HALVING = 6
# Broadcast lexicons up to this many terms (16 bytes each). Larger ones use a salted shuffle join.
MOST_BROADCAST_TERMS = 2_000_000

_SUBSET_SHIFT = 56
_LAST_SUBSET = 127


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of ``size`` rows mapping each hashed ``term`` to a ``code`` whose high byte is its subset ID."""

    terms: DataFrame
    size: int
    seed: int = 0


def build_lexicon(
    docs_df: DataFrame, idf_band: tuple[float, float] = IDF_BAND, seed: int = 0
) -> Lexicon:
    """Build a lexicon of the terms whose IDF is within ``idf_band``, inclusive.

    IDF is ``ln(texts / texts containing the term)``, with duplicate texts counted once.
    """
    texts_df = docs_df.select(text_or_empty().alias("text"))
    num_texts = texts_df.select(F.xxhash64("text")).distinct().count()
    doc_freq_df = (
        texts_df.distinct()
        .select(F.explode(_distinct_term_hashes()).alias("term"))
        .groupBy("term")
        .count()
    )
    in_band_df = doc_freq_df.filter(
        F.log(num_texts / F.col("count")).between(*idf_band)
    )
    terms_df = checkpoint_to_parquet(
        in_band_df.select("term", _term_code(seed).alias("code"))
    )
    return Lexicon(terms_df, terms_df.count(), seed)


def fingerprint_documents(
    docs_df: DataFrame, lexicon: Lexicon, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` such as ``all:9F3C...,0:41D2...,3:7A00...`` for each input row.

    ``all`` is the signature over the full lexicon; the other entries are the signatures of the subsets in which
    the text has a term. If most of its terms are out of band, ``all`` includes those too, and the secondary
    subsets appear with negative IDs. Identical texts have identical fingerprints. A text with no letters or digits
    falls back to a hash of the raw text, so it matches only exact duplicates; null and empty texts match each other.

    Long texts are not truncated, duplicate rows and null keys are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    hashed_df = docs_df.select(
        *[F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)],
        F.xxhash64(text_or_empty()).alias("text_hash"),
        _distinct_term_hashes().alias("terms"),
    )
    terms_df = hashed_df.select(
        *key_aliases, "text_hash", F.posexplode_outer("terms").alias("place", "term")
    )
    if lexicon.size <= MOST_BROADCAST_TERMS:
        joined_df = terms_df.join(F.broadcast(lexicon.terms), "term", "left")
    else:
        joined_df = lookup_join(terms_df, lexicon.terms, "term")
    is_first_term = F.coalesce("place", F.lit(0)) == 0
    secondary_code = F.when(
        F.col("term").isNotNull(), F.bitwise_not(_term_code(lexicon.seed))
    )
    grouped_df = (
        joined_df.withColumn("code", F.coalesce("code", secondary_code))
        .groupBy(*key_aliases, "text_hash")
        .agg(
            F.sort_array(F.collect_set("code")).alias("codes"),
            F.count_if(is_first_term).alias("rows"),
        )
    )
    per_row_df = grouped_df.select(
        *key_aliases,
        "text_hash",
        F.explode(F.expr("array_repeat(codes, int(rows))")).alias("codes"),
    )
    secondary_count = F.size(F.filter("codes", lambda code: code < 0))
    fingerprint = let(
        secondary_count,
        lambda count: _compute_signatures(F.col("codes"), count, F.col("text_hash")),
    )
    return per_row_df.select(
        *[F.col(alias).alias(key) for key, alias in zip(keys, key_aliases)],
        fingerprint.alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of lexicons in either fingerprint whose signatures match; 1 for identical fingerprints."""
    match_count = F.size(F.array_intersect(F.split(left, ","), F.split(right, ",")))
    return match_count / F.size(
        F.array_union(F.map_keys(F.str_to_map(left)), F.map_keys(F.str_to_map(right)))
    )


def _distinct_term_hashes() -> Column:
    """Tokenize the lowercased text into runs of letters and digits, and return their distinct hashes."""
    terms = F.array_remove(
        F.split(F.lower(text_or_empty()), r"[^a-z\p{L}\p{M}\p{N}]+"), ""
    )
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _term_code(seed: int) -> Column:
    """Return a non-negative pseudorandom code for ``term``, with its subset ID in the high byte."""
    term_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "term"), 64 - _SUBSET_SHIFT
    )
    subset_id = F.least(
        F.floor((_SUBSET_SHIFT - F.log2(term_hash + 1)) * SUBSETS_PER_HALVING),
        F.lit(_LAST_SUBSET),
    )
    return F.shiftleft(subset_id, _SUBSET_SHIFT) + term_hash


def _compute_signatures(
    codes: Column, secondary_count: Column, text_hash: Column
) -> Column:
    """Build the fingerprint string from sorted ``codes``, in which each subset's terms form a contiguous slice.

    The first ``secondary_count`` codes belong to the secondary lexicon. They are bitwise inverted, so the smallest
    subset sorts first.
    """
    primary_count = F.size(codes) - secondary_count
    shortfall = secondary_count - primary_count

    def get_subset_id(pos: Column) -> Column:
        return F.shiftright(F.get(codes, pos), _SUBSET_SHIFT)

    def hash_subsets(subset_starts: Column) -> Column:
        def hash_subset(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(subset_starts, index + 1), F.size(codes))
            digest = F.xxhash64(F.slice(codes, start + 1, end - start))
            is_included = (start < shortfall) | (start >= secondary_count)
            return F.when(
                is_included,
                F.concat_ws(
                    ":", get_subset_id(start), F.hex(F.shiftrightunsigned(digest, 32))
                ),
            )

        return F.transform(subset_starts, hash_subset)

    start_markers = F.transform(
        codes,
        lambda _, pos: F.when(
            ~get_subset_id(pos).eqNullSafe(get_subset_id(pos - 1)), pos
        ),
    )
    subset_starts = F.filter(start_markers, lambda pos: pos.isNotNull())
    included_codes = F.when(shortfall > 0, codes).otherwise(
        F.slice(codes, secondary_count + 1, primary_count)
    )
    full_signature = F.concat(
        F.lit("all:"),
        F.hex(
            F.when(F.size(codes) > 0, F.xxhash64(included_codes)).otherwise(text_hash)
        ),
    )
    return F.concat_ws(",", full_signature, let(subset_starts, hash_subsets))

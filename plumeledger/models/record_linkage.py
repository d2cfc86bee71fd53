"""Propose links for unlinked registry records, using a model trained on the records linked by id.

Each facility has one or more descriptions: its historical (name key, province, sector) combinations.
Facilities that share a description are deduplicated into one candidate, represented by the smallest id.

Candidates come from two sources. Fuzzy matching finds every description in the record's province whose name
is within edit distance 2. Blocking finds facilities that a blocking key (the ``clue`` column) identifies
uniquely, either globally or within the record's province and sector. The keys are the full name and its word
unigrams and bigrams. A common word such as "plant" is not unique, so it generates no candidate pairs.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import link_and_aggregate_sites, with_name_key
from plumeledger.cleaning.reports import extract_report_identities
from plumeledger.models.features import with_probability
from plumeledger.operators.edit_distance import edit_distance_join
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import materialize

_MATCH_COLUMNS = ("name_key", "province", "naics_code")
_SITE_COLUMNS = ("npri_id", *_MATCH_COLUMNS, "record_count")
_L2_PENALTY = 0.05


def propose_links(
    reports: DataFrame,
    records: DataFrame,
    facilities: DataFrame,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each unlinked site with its most probable candidate facility and the match features.

    A match is ``recommended`` if its probability is at least ``min_probability``. A site is a group of records
    with the same id, name key, province and sector code. Sites without a candidate have a null facility.
    ``namesakes`` counts the facilities that share the matched description. A record's self-reported facility
    id is not used, so it can serve as an independent check.
    """
    sites = materialize(
        with_name_key(
            link_and_aggregate_sites(
                records, facilities, "province", "naics_code"
            ).filter("match_method <> 'name'")
        )
        .groupBy("npri_id", *_MATCH_COLUMNS, F.col("ghgrp_id").alias("linked_ghgrp_id"))
        .agg(F.sum("record_count").alias("record_count"))
        .withColumn("site", F.monotonically_increasing_id())
    )
    identity_history = materialize(
        with_name_key(
            extract_report_identities(reports)
            .select("ghgrp_id", "facility_name", *_MATCH_COLUMNS[1:])
            .distinct()
        )
        .select(
            "ghgrp_id",
            *_MATCH_COLUMNS,
            F.xxhash64(F.to_json(F.struct(*_MATCH_COLUMNS))).alias("description"),
        )
        .distinct()
    )
    descriptions = materialize(
        identity_history.groupBy("description", *_MATCH_COLUMNS).agg(
            F.min("ghgrp_id").alias("ghgrp_id"), F.count("*").alias("namesakes")
        )
    )
    facility_lookup = descriptions.select(
        "description",
        "namesakes",
        F.struct("ghgrp_id", *_MATCH_COLUMNS).alias("facility"),
    )
    true_matches = identity_history.selectExpr(
        "description", "ghgrp_id AS linked_ghgrp_id", "true AS own"
    )
    features = _similarity_features()
    candidates = materialize(
        _generate_candidates(sites, descriptions).join(sites, "site")
    )
    flagged_candidates = lookup_join(
        candidates, true_matches, ["description", "linked_ghgrp_id"]
    )
    pairs = materialize(
        lookup_join(
            flagged_candidates,
            facility_lookup,
            "description",
            "inner",
            sample_from=candidates,
        )
        .withColumns(features)
        .groupBy(*sites.columns, "facility.ghgrp_id")
        .agg(
            F.max(F.struct(*features, "namesakes")).alias("closest"),
            (F.count("own") > 0).alias("own"),
        )
        .selectExpr(
            "site",
            "ghgrp_id",
            "closest.*",
            "IF(linked_ghgrp_id IS NULL, NULL, int(own)) AS label",
        )
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(pairs)
    # Exclude exact name matches: they link without a model, so they don't represent the pairs it has to score.
    train_df = features_df.filter("label IS NOT NULL AND name_similarity < 1")
    output_columns = ["ghgrp_id", "match_probability", *features, "namesakes"]
    best_matches = (
        with_probability(
            features_df.filter("label IS NULL"),
            train_df,
            "match_probability",
            _L2_PENALTY,
        )
        .groupBy("site")
        .agg(
            F.min(F.struct(-F.col("match_probability"), *output_columns)).alias("best")
        )
    )
    return (
        sites.filter("linked_ghgrp_id IS NULL")
        .join(best_matches, "site", "left")
        .select(*_SITE_COLUMNS, *[f"best.{name}" for name in output_columns])
        .withColumn(
            "recommended",
            (F.col("match_probability") >= min_probability).eqNullSafe(True),
        )
    )


def _generate_candidates(sites: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return candidate ``(site, description)`` pairs, with the number of uniquely matching blocking keys as ``clues``.

    Most unlinked sites have no true match. To give the model realistic negative examples, each linked
    site also gets the candidates it would match uniquely if its own facility did not exist.
    """
    blocking_index = (
        _explode_blocking_keys(
            _explode_name_parts(descriptions),
            "xxhash64(ghgrp_id) AS bearer",
            "description",
        )
        .groupBy("clue", "bearer")
        .agg(F.max("description").alias("description"))
        .groupBy("clue")
        .agg(
            F.count("*").alias("bearers"),
            F.min("bearer").alias("one"),
            F.max("bearer").alias("other"),
            F.min_by("description", "bearer").alias("of_one"),
            F.max_by("description", "bearer").alias("of_other"),
        )
    )
    similar_names = materialize(
        _find_similar_names(sites.filter("linked_ghgrp_id IS NULL"), descriptions)
    )
    name_lookup = descriptions.selectExpr("province", "name_key AS part", "description")
    fuzzy_candidates = lookup_join(
        similar_names, name_lookup, ["province", "part"], "inner"
    ).selectExpr("site", "description", "0 AS clues")
    name_parts = _explode_name_parts(sites).unionByName(
        similar_names.filter("part <> name_key")
    )
    site_keys = materialize(
        _explode_blocking_keys(name_parts, "xxhash64(linked_ghgrp_id) AS own", "site")
    )
    unique_match_expr = """CASE WHEN bearers = 1 OR (bearers = 2 AND other = own) THEN of_one
                          WHEN bearers = 2 AND one = own THEN of_other END AS description"""
    return (
        lookup_join(site_keys, blocking_index, "clue", "inner")
        .selectExpr("site", unique_match_expr, "1 AS clues")
        .filter("description IS NOT NULL")
        .unionByName(fuzzy_candidates)
        .groupBy("site", "description")
        .agg(F.sum("clues").alias("clues"))
    )


def _explode_name_parts(df: DataFrame) -> DataFrame:
    bigrams_expr = (
        "transform(words, (word, index) -> word || ' ' || get(words, index + 1))"
    )
    return (
        df.withColumn("words", F.split("name_key", " "))
        .selectExpr(
            *df.columns,
            f"explode(array_distinct(array(name_key) || words || {bigrams_expr})) AS part",
        )
        .filter("part <> ''")
    )


def _find_similar_names(sites: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Join each site to the historical facility names in its province that match exactly or fuzzily, as ``part``."""
    site_names, facility_names = (
        df.filter("name_key <> ''")
        .selectExpr("province AS block", "name_key AS text")
        .distinct()
        for df in (sites, descriptions)
    )
    matches = edit_distance_join(site_names, facility_names).toDF(
        "province", "name_key", "part", "edit_distance"
    )
    return lookup_join(
        sites, materialize(matches), ["province", "name_key"], "inner"
    ).drop("edit_distance")


def _explode_blocking_keys(name_parts: DataFrame, *select_exprs: str) -> DataFrame:
    return name_parts.selectExpr(
        *select_exprs,
        "explode(array(xxhash64(part), xxhash64(part, province, naics_code))) AS clue",
    )


def _similarity_features() -> dict[str, Column]:
    """Build the site-to-facility similarity features. Agreement is 1 if equal, -1 if not and 0 if either side is null.

    ``leftover_similarity`` compares the tokens that the names do not share: it is high for a typo and low for
    different facilities with similar names.
    """
    site_tokens = F.split("name_key", " ")
    facility_tokens = F.split("facility.name_key", " ")
    site_only, facility_only = (
        F.array_join(F.array_except(*sides), " ")
        for sides in ((site_tokens, facility_tokens), (facility_tokens, site_tokens))
    )
    return {
        "name_similarity": _bigram_jaccard(
            F.col("name_key"), F.col("facility.name_key")
        ),
        "leftover_similarity": _bigram_jaccard(site_only, facility_only),
        "clues_per_word": F.col("clues") / F.size(site_tokens),
        "first_word_agreement": _field_agreement(site_tokens[0], facility_tokens[0]),
        "province_agreement": _field_agreement(
            F.col("province"), F.col("facility.province")
        ),
        "sector_agreement": _field_agreement(
            F.col("naics_code"), F.col("facility.naics_code")
        ),
    }


def _bigram_jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of character bigrams. Unlike edit distance, its cost is linear in string length."""
    bigrams = [
        F.regexp_extract_all(text, F.lit("(?=(..))"), 1) for text in (left, right)
    ]
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(*bigrams)), F.size(F.array_union(*bigrams))
        ),
        F.lit(0.0),
    )


def _field_agreement(left: Column, right: Column) -> Column:
    return F.coalesce((left == right).cast("int") * 2 - 1, F.lit(0))

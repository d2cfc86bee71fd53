"""An exact similarity join for strings within edit distance 2, implemented with equi-joins.

Two edits affect at most two of a string's six segments, so matching strings share a signature: a hash
of the other four segments. This yields few false positives unless many strings are largely identical.
These high-fanout strings are instead joined to each other on their deletion variants (up to two
characters removed), which only similar strings can share. Each string uses the cheaper strategy, so
its false positives do not grow with the input size, and no matching pair is missed.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6
# Verifying one candidate costs about as much as this many deletion variants.
_VARIANTS_PER_CANDIDATE = 4
_CANDIDATE_COUNT_THRESHOLD = 100

# The indices of the two skipped segments, followed by the length change of each.
SegmentLayout = tuple[int, int, int, int]


def edit_distance_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all left/right ``text`` pairs that share a non-null ``block`` and are within edit distance 2.

    Both inputs must hold distinct ``(block, text)`` rows; pass the smaller one as ``left``. The output has
    ``block``, ``left_text``, ``right_text`` and ``edit_distance``, measured in code points.
    """
    left, right = (
        side.filter("block IS NOT NULL").select(
            "block", "text", F.xxhash64("block", "text").alias("id")
        )
        for side in (left, right)
    )
    unedited_layouts = [
        (*skipped, 0, 0) for skipped in combinations(range(NUM_SEGMENTS), 2)
    ]
    signatures = _materialize_signatures(
        _compute_segment_signatures(left, _enumerate_edit_layouts()),
        _compute_segment_signatures(right, unedited_layouts),
    )
    signature_counts = materialize(_count_shared_signatures(signatures))
    shared_signatures = materialize(
        lookup_join(signatures, signature_counts, "signature", "inner")
    )
    high_fanout_ids = materialize(_find_high_fanout_texts(shared_signatures))

    if high_fanout_ids.isEmpty():
        candidates = _join_on_signature(shared_signatures, shared_signatures)
    else:
        high_fanout_signatures, low_fanout_signatures = (
            shared_signatures.join(high_fanout_ids, "id", how)
            for how in ("left_semi", "left_anti")
        )
        variants = _materialize_signatures(
            *[
                _deletion_signatures(side.join(high_fanout_ids, "id", "left_semi"))
                for side in (left, right)
            ]
        )
        candidates = (
            _join_on_signature(low_fanout_signatures, shared_signatures)
            .union(_join_on_signature(high_fanout_signatures, low_fanout_signatures))
            .union(_join_on_signature(variants, variants))
        )

    return (
        candidates.distinct()
        .join(left.toDF("block", "left_text", "left_id"), "left_id")
        .join(right.toDF("block", "right_text", "right_id"), ["block", "right_id"])
        .select("block", "left_text", "right_text")
        .withColumn(
            "edit_distance", F.levenshtein("left_text", "right_text", MAX_EDITS)
        )
        .filter(F.col("edit_distance") >= 0)
    )


def _enumerate_edit_layouts() -> list[SegmentLayout]:
    """List every way two edits can change the lengths of two segments. Adjacent segments are treated as one."""
    layouts = []
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            length_deltas = [(delta, 0) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
        else:
            length_deltas = product((-1, 0, 1), repeat=2)
        layouts += [(first, second, *delta) for delta in length_deltas]
    return layouts


def _compute_segment_signatures(
    texts: DataFrame, layouts: Sequence[SegmentLayout]
) -> DataFrame:
    """For each layout, hash the substrings before, between and after the two skipped segments."""
    layouts_sql = ", ".join(f"struct{layout}" for layout in layouts)
    return (
        texts.selectExpr(
            "*",
            f"inline(array({layouts_sql})) AS (first, second, first_growth, second_growth)",
        )
        .selectExpr("*", "length(text) - first_growth - second_growth AS size")
        .selectExpr(
            "*",
            f"int(size * first DIV {NUM_SEGMENTS}) AS first_start",
            f"int(size * (first + 1) DIV {NUM_SEGMENTS}) + first_growth AS first_end",
            f"int(size * second DIV {NUM_SEGMENTS}) + first_growth AS second_start",
            f"int(size * (second + 1) DIV {NUM_SEGMENTS}) + first_growth + second_growth AS second_end",
        )
        .selectExpr(
            "id",
            "size",
            """xxhash64(block, size, first, second, substr(text, 1, first_start),
                        substr(text, first_end + 1, second_start - first_end), substr(text, second_end + 1)
               ) AS signature""",
        )
    )


def _materialize_signatures(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union and materialize both sides' signatures. Otherwise Spark underestimates their size and broadcasts them."""
    return materialize(
        left.withColumn("is_left", F.lit(True)).unionByName(
            right.withColumn("is_left", F.lit(False))
        )
    )


def _count_shared_signatures(signatures: DataFrame) -> DataFrame:
    return (
        signatures.groupBy("signature")
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .filter("lefts > 0 AND rights > 0")
    )


def _find_high_fanout_texts(shared_signatures: DataFrame) -> DataFrame:
    """Return the ids of strings whose candidates would cost more to verify than their deletion variants."""
    return (
        shared_signatures.groupBy("id")
        .agg(
            F.expr("sum(IF(is_left, rights, lefts)) AS candidates"),
            F.expr("pow(max(size), 2) / 2 AS variants"),
        )
        .filter(
            f"candidates > greatest(variants / {_VARIANTS_PER_CANDIDATE}, {_CANDIDATE_COUNT_THRESHOLD})"
        )
        .select("id")
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash every variant of each string with zero, one or two characters deleted. Deleting past the end is a no-op."""
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS first")
        .repartition("id", "first")
        .selectExpr(
            "block",
            "id",
            "first",
            "overlay(text PLACING '' FROM first FOR 1) AS shorter",
        )
        .selectExpr("*", "explode(sequence(first, length(shorter) + 1)) AS second")
        .selectExpr(
            "id",
            "xxhash64(block, overlay(shorter PLACING '' FROM second FOR 1)) AS signature",
        )
        .distinct()
    )


def _join_on_signature(left_source: DataFrame, right_source: DataFrame) -> DataFrame:
    left_signatures = left_source.filter("is_left").selectExpr(
        "signature", "id AS left_id"
    )
    right_signatures = right_source.filter("NOT is_left").selectExpr(
        "signature", "id AS right_id"
    )
    return lookup_join(right_signatures, left_signatures, "signature", "inner").select(
        "left_id", "right_id"
    )

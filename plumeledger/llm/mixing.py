"""Mix data sources according to target weights.

Each source gets a word budget and a deterministic pseudorandom document order. The mix takes full epochs
of the source, then documents in that order until the budget is met exactly. Only ids and sizes are
sorted; the texts are shuffled once, when the plan is applied.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
    with_text,
)
from plumeledger.llm.steps import checkpoint_to_parquet
from plumeledger.operators.lookup import lookup_join
from plumeledger.operators.ordering import number_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name. The key ``None`` matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("A weight cannot be negative.")

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna(float(default), "weight")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none that is negative.")

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "turn", first=0)
        weight_array = F.lit([float(weight) for weight in weights])
        return numbered.withColumn(
            "weight", weight_array[F.col("turn") % len(weights)]
        ).drop("turn")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and words ``taken``.

    A budget of ``share`` times the total word count is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources. The words taken
    from a source sum to its target, rounded down, which truncates at most one of its documents.

    Null is treated as a regular source. A null or empty text has size 0. Duplicate rows are counted separately.
    The same rows and ``seed`` give the same plan regardless of partitioning; sort key ties are broken by id. Long
    texts are counted in full, null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return _build_mix_plan(docs, weighting, share, max_epochs, seed).select(
        "document.doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Apply the plan from :func:`plan_mix`, emitting a row of ``docs`` with its original id each time it is sampled.

    The document that exhausts a source's budget is truncated after its last sampled word. Rows with the same id,
    text and source all get their other columns from one of those rows. Rows without words are never sampled.
    """
    full_copies = F.array_repeat(
        F.lit(None).cast("bigint"), F.expr("taken DIV size").cast("int")
    )
    partial_copy = F.array_remove(F.array(F.col("taken") % F.col("size")), 0)
    plan = (
        _build_mix_plan(docs, weighting, share, max_epochs, seed)
        .filter("taken > 0")
        .select("origin", "document", F.concat(full_copies, partial_copy).alias("cuts"))
    )
    rows = docs.select(
        _source_key().alias("origin"),
        document_key().alias("document"),
        F.struct("*").alias("row"),
    )
    # Each duplicate row has its own plan entry, so deduplicate before the join to avoid fan-out.
    sampled = rows.dropDuplicates(["origin", "document"]).join(
        plan, ["origin", "document"]
    )
    limit_col = unique_column_name(docs, "cut")
    truncated = F.regexp_substr(
        "text",
        F.format_string(
            f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", limit_col
        ),
    )
    text = F.when(F.col(limit_col).isNull(), F.col("text")).otherwise(truncated)
    return with_text(
        sampled.select("row.*", F.explode("cuts").alias(limit_col)), text
    ).drop(limit_col)


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _build_mix_plan(
    docs: DataFrame, weighting: Weighting, share: float, max_epochs: float, seed: int
) -> DataFrame:
    if share < 0 or max_epochs < 0:
        raise ValueError("Neither the share nor the number of epochs can be negative.")
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            _source_key().alias("origin"),
            document_key().alias("document"),
            size.alias("size"),
        )
    )
    # The hash keys are uniformly distributed, so equal-width ranges partition even the largest source without skew.
    keyed = doc_sizes.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 2)
    )
    keyed = keyed.withColumn(
        "range", F.expr(f"key DIV {2**62 // get_shuffle_partitions(docs) + 1}")
    )

    ranges = checkpoint_to_parquet(
        keyed.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    )
    sources = ranges.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_source_targets(
        checkpoint_to_parquet(weighting(sources)), share, max_epochs
    )
    range_offsets = ranges.select(
        "origin",
        "range",
        _exclusive_running_sum(["origin"], ["range"]).alias("range_start"),
    )
    joined = keyed.join(
        lookup_join(range_offsets, targets, "origin", sample_from=ranges),
        ["origin", "range"],
    )

    word_offset = F.col("range_start") + _exclusive_running_sum(
        ["origin", "range"], ["key", "document"]
    )
    budget = F.floor(F.col("target") + 1e-6)
    remainder = F.try_mod(budget, F.col("source_size"))
    full_epochs = F.try_divide(budget - remainder, F.col("source_size")).cast("bigint")
    words_taken = full_epochs * F.col("size") + F.least(
        F.greatest(remainder - word_offset, F.lit(0)), F.col("size")
    )
    return joined.withColumn("taken", F.coalesce(words_taken, F.lit(0)))


def _exclusive_running_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _allocate_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until capped sources' excess is absorbed."""
    cap = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        below_cap = F.col("weight") * rate < cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(below_cap, 0).otherwise(cap)),
            F.sum(F.when(below_cap, F.col("weight"))),
        ).first()
        next_rate = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate * (1 + 1e-14):
            target = F.least(F.col("weight") * rate, cap)
            return sources.select(
                _source_key().alias("origin"), "source_size", target.alias("target")
            )
        rate = next_rate

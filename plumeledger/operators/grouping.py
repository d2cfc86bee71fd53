"""Aggregation helpers that use partial (map-side) aggregation before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.functions.quoting import identifier


def first_row(*order_by: str) -> Column:
    """Return an aggregate that selects the group's first row by ``order_by``, ascending with nulls last, as a struct.

    All fields come from the same row, so nulls are never filled from other rows. Unlike a ranking window,
    this also works on streaming DataFrames.
    """
    fields = ", ".join(f"{name} IS NULL, {name}" for name in map(identifier, order_by))
    return F.expr(f"min(struct({fields}))")


def aggregate_by_label(
    df: DataFrame, label_column: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per entry of ``{label value: {column: aggregate}}``, computed in a single pass over ``df``.

    Every label produces a row, even if no input rows match it.
    """
    results = [
        F.struct(
            F.lit(value).alias(label_column),
            *[aggregate.alias(name) for name, aggregate in columns.items()],
        )
        for value, columns in aggregates.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))

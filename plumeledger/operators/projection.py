"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``df.withColumn(name, expr)``, but evaluate the expensive ``expr`` only once.

    Pushing a filter below a projection inlines the projected expression at every reference to the
    column. A filter cannot be pushed below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))

"""Profiling of raw string columns, to detect values that type casting would silently convert to null."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import is_quantity_column
from plumeledger.functions import cells


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, missing, unparseable and exact distinct counts and the maximum length per table and column.

    Value counts are aggregated first, so each distinct value is parsed only once.
    """
    value_counts_df = reduce(
        DataFrame.unionByName,
        [_count_column_values(name, df) for name, df in tables.items()],
    )
    column_name = F.col("column_name")
    cleaned_value = cells.text("cell")
    quantity_cols = sorted(
        {
            name
            for df in tables.values()
            for name in df.columns
            if is_quantity_column(name)
        }
    )
    is_unparseable = cleaned_value.isNotNull() & (
        F.when(column_name == "report_year", cells.year("cell").isNull())
        .when(column_name == "npri_id", cells.registry_id("cell").isNull())
        .when(column_name.isin(quantity_cols), cells.quantity("cell").isNull())
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(cleaned_value.isNull(), F.col("count")).otherwise(0)).alias(
            "missing_count"
        ),
        F.sum(F.when(is_unparseable, F.col("count")).otherwise(0)).alias(
            "unreadable_count"
        ),
        F.count(cleaned_value).alias("distinct_count"),
        F.max(F.length(cleaned_value)).alias("max_length"),
    )


def _count_column_values(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's value counts, plus a zero-count placeholder row so that empty tables are also profiled."""
    value_counts_df = (
        df.select(F.posexplode(F.array(*df.columns)).alias("place", "cell"))
        .groupBy("place", "cell")
        .count()
    )
    placeholder_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return value_counts_df.union(placeholder_df).select(
        F.lit(table_name).alias("table_name"),
        F.lit(df.columns)[F.col("place")].alias("column_name"),
        "cell",
        "count",
    )

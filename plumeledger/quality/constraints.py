"""Warehouse constraints. File storage does not enforce them, so they are validated with queries."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """Raised when a table violates a constraint that cannot be satisfied by rejecting individual rows."""


class Rule(NamedTuple):
    """A single-column constraint. ``broken`` is a SQL predicate that is true for rows that violate it."""

    name: str
    column: str
    broken: str


def not_null(column: str) -> Rule:
    return Rule("not_null", column, f"{column} IS NULL")


def max_length(column: str, max_code_points: int) -> Rule:
    return Rule("length", column, f"length({column}) > {max_code_points}")


DIMENSION_RULES = (
    not_null("facility_name"),
    max_length("facility_name", 300),
    max_length("ghgrp_id", 50),
    max_length("province", 50),
    max_length("naics_code", 20),
    max_length("naics_description", 300),
)
# Rows are left-joined to the accepted facilities first, which adds the facility_accepted column.
FOREIGN_KEY = Rule("foreign_key", "facility_id", "facility_accepted IS NULL")
GAS_RULES = (
    FOREIGN_KEY,
    not_null("year"),
    not_null("gas_type"),
    max_length("gas_type", 20),
)
SOURCE_RULES = (
    FOREIGN_KEY,
    not_null("year"),
    not_null("source_category"),
    max_length("source_category", 100),
)
TREND_RULES = (
    FOREIGN_KEY,
    Rule(
        "range",
        "three_year_emissions_trend_pct",
        "three_year_emissions_trend_pct IS NULL AND latest_year_co2e_tonnes IS NOT NULL AND base_co2e_tonnes <> 0",
    ),
)


def rejection_reason_expr(rules: Sequence[Rule]) -> Column:
    """Every rule a row breaks, such as ``not_null(year), length(source_category)``; empty for a sound row."""
    return F.concat_ws(
        ", ",
        *[
            F.expr(f"IF({rule.broken}, '{rule.name}({rule.column})', NULL)")
            for rule in rules
        ],
    )


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``ConstraintError`` unless ``key`` is unique and non-null."""
    violations = (
        df.groupBy(key).count().filter(F.isnull(key) | (F.col("count") > 1)).take(5)
    )
    if violations:
        raise ConstraintError(
            f"{table_name}.{key} is not a primary key; see {[row[key] for row in violations]}."
        )


def require_one_row_each(
    df: DataFrame, parent_df: DataFrame, key: str, table_name: str
) -> None:
    """Raise ``ConstraintError`` unless ``key`` is a primary key of both tables and has the same values in both."""
    keys_df = df.selectExpr(key, "1 AS own", "0 AS parent").union(
        parent_df.selectExpr(key, "0", "1")
    )
    counts_df = keys_df.groupBy(key).agg(
        F.sum("own").alias("own"), F.sum("parent").alias("parent")
    )
    if violations := counts_df.filter(f"{key} IS NULL OR own <> 1 OR parent <> 1").take(
        5
    ):
        raise ConstraintError(
            f"{table_name} must have one row for each {key}; see {[row[key] for row in violations]}."
        )


def find_constraint_violations(
    dimension_df: DataFrame,
    gas_facts_df: DataFrame,
    source_rows_df: DataFrame,
    trend_df: DataFrame,
) -> DataFrame:
    """Count the rows that would violate a constraint, per warehouse table, rule and facility.

    All inputs must contain ``ghgrp_id``. Source rows for unknown facilities are never loaded and are ignored.
    """
    require_primary_key(dimension_df, "facility_id", "dim_facility")
    accepted_col = F.when(rejection_reason_expr(DIMENSION_RULES) == "", True).alias(
        "facility_accepted"
    )
    facility_status_df = dimension_df.select("ghgrp_id", accepted_col)
    violation_dfs = [
        _unpivot_violations(
            "dim_facility",
            _count_violations(dimension_df, DIMENSION_RULES),
            DIMENSION_RULES,
        ),
        *[
            _unpivot_violations(
                table_name,
                _count_violations(df, rules).join(facility_status_df, "ghgrp_id"),
                rules,
            )
            for table_name, df, rules in (
                ("fact_emissions_by_gas", gas_facts_df, GAS_RULES),
                ("fact_emissions_by_source", source_rows_df, SOURCE_RULES),
                ("fact_facility_enriched", trend_df, TREND_RULES),
            )
        ],
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def _count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations per facility, so the foreign key is checked once per facility instead of once per row."""
    count_exprs = [
        F.expr(f"count_if({rule.broken}) AS {rule.name}_{rule.column}")
        for rule in rules
        if rule != FOREIGN_KEY
    ]
    return df.groupBy("ghgrp_id").agg(F.count("*").alias("all_rows"), *count_exprs)


def _unpivot_violations(
    table_name: str, counts_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    def violation_count_sql(rule: Rule) -> str:
        return (
            f"IF({rule.broken}, all_rows, 0L)"
            if rule == FOREIGN_KEY
            else f"{rule.name}_{rule.column}"
        )

    stack_args = ", ".join(
        f"'{rule.name}', '{rule.column}', ghgrp_id, {violation_count_sql(rule)}"
        for rule in rules
    )
    return counts_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(rules)}, {stack_args}) AS (rule, column_name, ghgrp_id, violation_count)",
    ).filter("violation_count > 0")

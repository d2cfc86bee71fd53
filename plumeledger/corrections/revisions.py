"""Transformations for gas revisions. Each revision restates, adds or withdraws an entire facility-year."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import (
    count_reported_gases,
    sum_report_co2e,
    extract_report_emissions,
)
from plumeledger.config import TOP_EMITTER_TONNES
from plumeledger.functions import cells
from plumeledger.functions.numbers import QUANTITY_TYPE, TOTAL_TYPE
from plumeledger.operators.lookup import lookup_join


def is_valid_revision() -> Column:
    """Return a predicate that is true if a raw revision has a facility id and a valid year."""
    return cells.text("ghgrp_id").isNotNull() & cells.year("report_year").isNotNull()


def revision_sort_key(*payload: Column | str) -> Column:
    """Build a struct that orders revisions by ``filed_at`` (nulls first), then id, regardless of publication time."""
    return F.struct("filed_at", "revision_id", *payload)


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest valid revision for each facility-year, with its raw columns and a parsed ``year``."""
    payload_columns = [
        name
        for name in revisions_df.columns
        if name not in ("filed_at", "revision_id", "ghgrp_id")
    ]
    return (
        revisions_df.filter(is_valid_revision())
        .groupBy("ghgrp_id", cells.year("report_year").alias("year"))
        .agg(F.max(revision_sort_key(*payload_columns)).alias("current"))
        .select("ghgrp_id", "year", "current.*")
    )


def build_revised_reports(
    reports_df: DataFrame, latest_revisions_df: DataFrame
) -> DataFrame:
    """Return all raw reports for revised facilities, replacing revised years and dropping withdrawn ones."""
    revised_years_df = latest_revisions_df.groupBy("ghgrp_id").agg(
        F.collect_list("year").alias("revised_years")
    )
    is_superseded = F.array_contains(
        "revised_years", cells.year("report_year")
    ).eqNullSafe(True)
    unrevised_df = lookup_join(
        reports_df, revised_years_df, "ghgrp_id", "inner"
    ).filter(~is_superseded)
    return unrevised_df.select(*reports_df.columns).unionByName(
        latest_revisions_df.filter("NOT withdrawn").select(*reports_df.columns)
    )


def filter_published_after(
    revisions_df: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return the revisions published after ``watermark``, or all revisions if it is None."""
    return (
        revisions_df
        if watermark is None
        else revisions_df.filter(F.col("published_at") > watermark)
    )


def compute_revision_totals(revisions_df: DataFrame) -> DataFrame:
    """Sum each valid revision's gas facts as ``revised_co2e``, which is null if it is withdrawn or has no facts."""
    metadata_columns = ["revision_id", "filed_at", "published_at"]
    revised_co2e = F.when(
        ~F.col("withdrawn") & (count_reported_gases() > 0), sum_report_co2e()
    )
    return (
        extract_report_emissions(revisions_df, *metadata_columns, "withdrawn")
        .filter("year IS NOT NULL")
        .select(
            "ghgrp_id", "year", *metadata_columns, revised_co2e.alias("revised_co2e")
        )
    )


def get_latest_revision_totals(revisions_df: DataFrame) -> DataFrame:
    """Return the latest ``revision_id`` and ``revised_co2e_tonnes`` per revised facility-year. Supports streaming."""
    return (
        compute_revision_totals(revisions_df)
        .groupBy("ghgrp_id", "year")
        .agg(
            F.max(
                revision_sort_key(
                    F.col("revised_co2e")
                    .try_cast(QUANTITY_TYPE)
                    .alias("revised_co2e_tonnes")
                )
            ).alias("current")
        )
        .select(
            "ghgrp_id", "year", "current.revision_id", "current.revised_co2e_tonnes"
        )
    )


def detect_threshold_crossings(
    revised_totals_df: DataFrame,
    totals_df: DataFrame,
    threshold: int = TOP_EMITTER_TONNES,
) -> DataFrame:
    """Add the original total and a ``direction`` to the output of :func:`get_latest_revision_totals`.

    ``direction`` is ``entered`` or ``left`` if the revised total crosses ``threshold``, otherwise null.
    """
    original_totals_df = totals_df.selectExpr(
        "ghgrp_id", "year", "total_co2e_tonnes AS original_co2e_tonnes"
    )
    was_top, is_top = (
        F.coalesce(F.col(f"{side}_co2e_tonnes") >= threshold, F.lit(False))
        for side in ("original", "revised")
    )
    return revised_totals_df.join(
        original_totals_df, ["ghgrp_id", "year"], "left"
    ).withColumn(
        "direction",
        F.when(is_top & ~was_top, "entered").when(was_top & ~is_top, "left"),
    )


def restatement_history(reports_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Compute each year's total CO2e as of every release that revises it.

    Instead of replaying releases, this computes a delta per facility-year and release. A year's total
    is its original total plus the running sum of the deltas.
    """
    original_totals_df = (
        extract_report_emissions(reports_df)
        .filter("year IS NOT NULL")
        .groupBy("ghgrp_id", "year")
        .agg(F.sum(sum_report_co2e()).alias("original"))
    )
    releases_df = (
        compute_revision_totals(revisions_df)
        .distinct()
        .groupBy("ghgrp_id", "year", "published_at")
        .agg(
            F.max(
                revision_sort_key(F.coalesce("revised_co2e", F.lit(0)).alias("co2e"))
            ).alias("best"),
            F.count("*").alias("n"),
        )
    )
    release_window = Window.partitionBy("ghgrp_id", "year").orderBy("published_at")
    deltas_df = (
        releases_df.join(original_totals_df, ["ghgrp_id", "year"], "left")
        .withColumn("standing", F.max("best").over(release_window)["co2e"])
        .withColumn(
            "move",
            F.col("standing")
            - F.coalesce(F.lag("standing").over(release_window), "original", F.lit(0)),
        )
    )
    # Seed the running sum with the original totals, whose null published_at sorts before every release.
    baseline_df = original_totals_df.selectExpr("year", "original AS move")
    running_total = F.sum("change_tonnes").over(
        Window.partitionBy("year").orderBy(F.asc_nulls_first("published_at"))
    )
    return (
        deltas_df.select("published_at", "year", "n", "move")
        .unionByName(baseline_df, allowMissingColumns=True)
        .groupBy("published_at", "year")
        .agg(
            F.sum("n").alias("revision_count"),
            F.sum("move").cast(TOTAL_TYPE).alias("change_tonnes"),
        )
        .select(
            "published_at",
            "year",
            "revision_count",
            running_total.alias("total_co2e_tonnes"),
            "change_tonnes",
        )
        .filter("published_at IS NOT NULL")
    )

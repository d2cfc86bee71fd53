"""An annual emissions index that controls for facilities entering and leaving the reporting population.

Log totals are modelled with facility and year fixed effects. Demeaning within each facility eliminates
the facility effects exactly, leaving least-squares normal equations with one unknown per year. Spark
aggregates these in a single pass; only the year-by-year system is solved on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NORMAL_EQUATIONS_SCHEMA = (
    "year int, other_year int, overlap double, facilities bigint, deviation double"
)


def compute_like_for_like_index(totals: DataFrame) -> DataFrame:
    """Return each year's index value and count of facilities with a positive total.

    The base year (index 100) has the most such facilities. Years not connected to it by shared facilities get null.
    """
    equations = _build_normal_equations(totals).toArrow()
    years, row_indices = np.unique(equations["year"].to_numpy(), return_inverse=True)
    overlap = np.zeros((len(years), len(years)))
    overlap[row_indices, np.searchsorted(years, equations["other_year"])] = equations[
        "overlap"
    ]
    facility_counts, deviation_sums = (
        np.bincount(row_indices, weights=equations[name])
        for name in ("facilities", "deviation")
    )

    index_values = (
        100 * np.exp(_solve_year_effects(overlap, facility_counts, deviation_sums))
        if len(years)
        else []
    )
    result = {
        "year": pa.array(years, pa.int32()),
        "facility_count": pa.array(facility_counts.astype("int64")),
        "index_value": pa.array(index_values, pa.float64(), from_pandas=True),
    }
    return totals.sparkSession.createDataFrame(pa.table(result))


def _build_normal_equations(totals: DataFrame) -> DataFrame:
    """Compute the facility overlap for each pair of years, weighting each facility by 1 / its number of years.

    Diagonal entries also hold the year's facility count and the sum of its demeaned log totals.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readings = batch["readings"].flatten()
            facility_indices = batch["readings"].value_parent_indices().to_numpy()
            years, year_indices = np.unique(
                readings.field("year").to_numpy(), return_inverse=True
            )
            log_totals = readings.field("log_total").to_numpy()
            n_years = np.bincount(facility_indices)
            incidence = np.zeros((len(n_years), len(years)))
            incidence[facility_indices, year_indices] = 1
            overlap = incidence.T @ (incidence / n_years[:, None])
            deviation_sums = np.bincount(
                year_indices,
                log_totals
                - (np.bincount(facility_indices, log_totals) / n_years)[
                    facility_indices
                ],
            )
            rows, cols = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "year": years[rows],
                    "other_year": years[cols],
                    "overlap": overlap[rows, cols],
                    "facilities": np.bincount(year_indices)[rows] * (rows == cols),
                    "deviation": deviation_sums[rows] * (rows == cols),
                }
            )

    return (
        totals.where("total_co2e_tonnes > 0")
        .groupBy("ghgrp_id")
        .agg(
            F.collect_list(
                F.struct("year", F.ln("total_co2e_tonnes").alias("log_total"))
            ).alias("readings")
        )
        .select("readings")
        .mapInArrow(compute_partial_sums, _NORMAL_EQUATIONS_SCHEMA)
        .groupBy("year", "other_year")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("overlap", "facilities", "deviation")
            ]
        )
    )


def _solve_year_effects(
    overlap: np.ndarray, facility_counts: np.ndarray, deviation_sums: np.ndarray
) -> np.ndarray:
    """Solve for year effects relative to the base year, returning NaN for years not connected to it."""
    is_base_year = (
        np.arange(len(facility_counts))
        == np.flatnonzero(facility_counts == facility_counts.max())[-1]
    )
    is_connected = is_base_year
    while (
        is_reachable := overlap[is_connected].any(axis=0)
    ).sum() > is_connected.sum():
        is_connected = is_reachable
    is_free = is_connected & ~is_base_year
    effects = np.where(is_base_year, 0.0, np.nan)
    effects[is_free] = np.linalg.solve(
        (np.diag(facility_counts) - overlap)[np.ix_(is_free, is_free)],
        deviation_sums[is_free],
    )
    return effects

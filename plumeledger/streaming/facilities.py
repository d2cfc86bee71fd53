"""Streaming jobs that maintain facility attributes and emissions trends from gas reports."""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from plumeledger.cleaning.facilities import get_latest_attributes
from plumeledger.cleaning.reports import (
    count_reported_gases,
    sum_report_co2e,
    extract_report_emissions,
    extract_report_identities,
)
from plumeledger.functions.numbers import QUANTITY_TYPE
from plumeledger.jobs.tables import FACILITY_COLUMNS
from plumeledger.reconcile.trend import compute_latest_trend
from plumeledger.sources.stored import Store, TableSpec
from plumeledger.streaming.runner import pre_aggregate, start_stream

LIVE_FACILITIES = TableSpec(
    "live/facilities",
    f"{FACILITY_COLUMNS}, report_count bigint",
    "start_facility_dimension",
    key=("ghgrp_id",),
)
LIVE_TREND = TableSpec(
    "live/three_year_trend",
    """ghgrp_id string, latest_year int, latest_year_co2e_tonnes decimal(18,2), base_year int,
       base_co2e_tonnes decimal(18,2), three_year_emissions_trend_pct decimal(10,2), trend_baseline_flag string""",
    "start_three_year_trend",
    key=("ghgrp_id",),
)


def start_facility_dimension(
    store: Store, reports: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert each facility's latest report into ``LIVE_FACILITIES``. State holds that report and a report count."""
    table = store[LIVE_FACILITIES].create_if_absent()
    facilities = get_latest_attributes(
        extract_report_identities(reports), report_count=F.count("*")
    )
    return [
        start_stream(
            store,
            "facility_dimension",
            facilities,
            lambda batch_df, _: table.upsert(batch_df),
            every,
        )
    ]


def start_three_year_trend(
    store: Store, reports: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update ``LIVE_TREND``. State holds each facility's yearly totals.

    A late report for any year can change the baseline or the peak, so each facility in a batch emits all
    its years and has its trend recomputed. Other facilities are not read or written.
    """

    def update_totals(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Sums can overflow 64 bits, so they are stored as strings.
        totals = Counter(
            {year: int(total) for year, total in zip(*state.get)}
            if state.exists
            else {}
        )
        for pdf in pdf_iter:
            for year, hundredths in zip(pdf["year"].tolist(), pdf["hundredths"]):
                totals[year] += int(hundredths)
        years = list(totals)
        sums = [str(total) for total in totals.values()]
        state.update((years, sums))
        yield pd.DataFrame({"ghgrp_id": key[0], "year": years, "hundredths": sums})

    hundredths = (
        F.when(count_reported_gases() > 0, sum_report_co2e() * 100)
        .cast("decimal(38,0)")
        .alias("hundredths")
    )
    partial_sums = pre_aggregate(
        extract_report_emissions(reports).select("ghgrp_id", "year", hundredths),
        "hundredths",
        "sum",
    ).dropna()
    totals = partial_sums.groupBy("ghgrp_id").applyInPandasWithState(
        update_totals,
        outputStructType="ghgrp_id string, year int, hundredths string",
        stateStructType="years array<int>, sums array<string>",
        outputMode="update",
        timeoutConf="NoTimeout",
    )
    tonnes = (F.col("hundredths").cast("decimal(36,0)") / 100).try_cast(QUANTITY_TYPE)
    trend_table = store[LIVE_TREND].create_if_absent()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        trend_table.upsert(
            compute_latest_trend(batch_df.withColumn("total_co2e_tonnes", tonnes))
        )

    return [start_stream(store, "three_year_trend", totals, upsert_batch, every)]

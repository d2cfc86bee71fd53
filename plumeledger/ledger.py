"""The pipeline from raw tables to the enriched table, exposed as lazy DataFrames."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from plumeledger.cleaning.facilities import (
    get_current_facilities,
    assign_surrogate_keys,
)
from plumeledger.cleaning.registry import link_records
from plumeledger.reconcile.enriched import enrich_facilities, with_flags
from plumeledger.reconcile.flags import compute_facility_flags
from plumeledger.reconcile.totals import yearly_totals
from plumeledger.reconcile.trend import compute_latest_trend
from plumeledger.sources.extracts import read_table


class Ledger:
    """Lazy access to the raw tables and the derived tables that most queries build on.

    ``table`` returns a raw table by name, such as ``gas_reports`` or ``p2_records``.
    """

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self.table = cache(table_loader)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Create a ledger from a directory of raw Parquet tables."""
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Ledger":
        """Create a ledger from raw tables passed as DataFrames."""
        return cls(lambda name: tables[name])

    @property
    def gas_reports(self) -> DataFrame:
        return self.table("gas_reports")

    @property
    def source_reports(self) -> DataFrame:
        return self.table("source_reports")

    @property
    def p2_records(self) -> DataFrame:
        return self.table("p2_records")

    @cached_property
    def facilities(self) -> DataFrame:
        """One row per facility, with its latest attributes."""
        return get_current_facilities(self.gas_reports)

    @cached_property
    def dimension(self) -> DataFrame:
        """Facilities with surrogate keys. Key assignment sorts and checkpoints them, so this triggers a Spark job."""
        return assign_surrogate_keys(self.facilities)

    @cached_property
    def totals(self) -> DataFrame:
        """Total CO2e per facility and year."""
        return yearly_totals(self.gas_reports)

    @cached_property
    def trend(self) -> DataFrame:
        """Each facility's latest total and three-year trend."""
        return compute_latest_trend(self.totals)

    @cached_property
    def links(self) -> DataFrame:
        """Deduplicated registry records, each with its matched facility."""
        return link_records(self.p2_records, self.facilities)

    @cached_property
    def flags(self) -> DataFrame:
        """The latest registry flags for each facility that has a registry record."""
        return compute_facility_flags(self.p2_records, self.facilities)

    @cached_property
    def emitters(self) -> DataFrame:
        """Trend and flags for each facility with an emissions total, for counts that need no facility attributes."""
        return with_flags(self.trend, self.flags)

    @cached_property
    def enriched(self) -> DataFrame:
        """All facilities with their attributes, trend and flags."""
        return enrich_facilities(self.facilities, self.trend, self.flags)

    @cached_property
    def keyed_enriched(self) -> DataFrame:
        """``enriched`` with each facility's surrogate key, as in the stored table."""
        return enrich_facilities(
            self.dimension,
            self.trend,
            compute_facility_flags(self.p2_records, self.dimension),
        )

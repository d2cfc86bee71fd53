"""Queries that fit models and return their results."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.ledger import Ledger
from plumeledger.models import like_for_like
from plumeledger.models import plan_propensity as propensity
from plumeledger.models.adoption_effect import estimate_adoption_effect
from plumeledger.models.forecast import forecast_emissions
from plumeledger.models.peer_groups import assign_peer_groups
from plumeledger.models.record_linkage import propose_links
from plumeledger.models.sector_imputation import impute_sectors
from plumeledger.reconcile.flags import compute_yearly_plans
from plumeledger.sources.extracts import read_table


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly emissions index that controls for facilities starting or stopping reporting."""
    return like_for_like.compute_like_for_like_index(
        Ledger.open(spark, data_dir).totals
    )


def gas_mix_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into eight peer groups by gas mix, regardless of declared sector."""
    return assign_peer_groups(read_table(spark, data_dir, "gas_reports"))


def plan_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's probability of having a plan, including facilities with no registry record."""
    return propensity.estimate_plan_propensity(Ledger.open(spark, data_dir).enriched)


def impute_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each facility's sector so that those with no declared sector can be included in the sector breakdown."""
    ledger = Ledger.open(spark, data_dir)
    return impute_sectors(ledger.facilities, ledger.gas_reports)


def forecast_facility_emissions(
    spark: SparkSession, data_dir: str, target_year: int = 2024
) -> DataFrame:
    """Return each facility's forecast and actual emissions for ``target_year``, forecasting from earlier years only."""
    return forecast_emissions(Ledger.open(spark, data_dir).totals, target_year)


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate links for unmatched registry records, trained on the agreement patterns of id-matched records."""
    ledger = Ledger.open(spark, data_dir)
    return propose_links(ledger.gas_reports, ledger.p2_records, ledger.facilities)


def plan_adoption_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in emissions around plan adoption, using similar non-adopting facilities as controls."""
    ledger = Ledger.open(spark, data_dir)
    return estimate_adoption_effect(
        ledger.totals,
        compute_yearly_plans(ledger.p2_records, ledger.facilities),
        ledger.facilities,
    )

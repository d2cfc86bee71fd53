"""Source file header mappings, reference data and analysis thresholds.

Publishers rename and reorder columns between years. Every CSV reader takes a header map as an
argument, so a renamed header only requires a new mapping, not a code change.
"""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

HeaderMap = Mapping[str, str]

# String values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Required column names mapped to their exact CSV headers in the published extracts.
_REPORT_HEADERS = {
    "ghgrp_id": "GHGRP ID No. / No d'identification du PDGES",
    "report_year": "Reference Year / Année de référence",
    "facility_name": "Facility Name / Nom de l'installation",
    "province": "Facility Province or Territory / Province ou territoire de l'installation",
    "npri_id": "Facility NPRI ID / Numéro d'identification de l'INRP",
}
GAS_HEADERS = {
    **_REPORT_HEADERS,
    "naics_code": "Facility NAICS Code / Code SCIAN de l'installation",
    "naics_description": (
        "English Facility NAICS Code Description / Description du code SCIAN de l'installation en anglais"
    ),
    "co2_tonnes": "CO2 (tonnes)",
    "ch4_tonnes": "CH4 (tonnes)",
    "ch4_co2e": "CH4 (tonnes CO2e / tonnes éq. CO2)",
    "n2o_tonnes": "N2O (tonnes)",
    "n2o_co2e": "N2O (tonnes CO2e / tonnes éq. CO2)",
    "hfc_co2e": "HFC Total (tonnes CO2e / tonnes éq. CO2)",
    "pfc_co2e": "PFC Total (tonnes CO2e / tonnes éq. CO2)",
    "sf6_tonnes": "SF6 (tonnes)",
    "sf6_co2e": "SF6 (tonnes CO2e / tonnes éq. CO2)",
}
SOURCE_HEADERS = {
    **_REPORT_HEADERS,
    "source_code": "Emission Source / Source d'emission",
    "source_co2e": (
        "Total Emissions from Source (tonnes CO2e) / Émissions totales de la Source (tonnes éq. CO2)  - excl. CO2bio"
    ),
}
P2_HEADERS = {
    "npri_id": "npri_id",
    "ghgrp_id": "ghgrp_id",
    "report_year": "year",
    "facility_name": "facility_name",
    "province": "province",
    "naics_code": "naics_code",
    "has_p2_plan": "has_p2_plan",
    "has_p2_activity": "has_p2_activity",
}
DATASET_HEADERS = {"gas": GAS_HEADERS, "source": SOURCE_HEADERS, "p2": P2_HEADERS}
DATASET_TABLES = {"gas": "gas_reports", "source": "source_reports", "p2": "p2_records"}


class Gas(NamedTuple):
    """A reported gas and the wide-format columns that hold its mass and CO2 equivalent."""

    name: str
    tonnes: str | None
    co2e: str


# For CO2, mass and CO2e are the same. HFCs and PFCs are gas families, reported only as CO2e.
GASES = (
    Gas("CO2", "co2_tonnes", "co2_tonnes"),
    Gas("CH4", "ch4_tonnes", "ch4_co2e"),
    Gas("N2O", "n2o_tonnes", "n2o_co2e"),
    Gas("HFC", None, "hfc_co2e"),
    Gas("PFC", None, "pfc_co2e"),
    Gas("SF6", "sf6_tonnes", "sf6_co2e"),
)

# Emission source codes and their display labels.
SOURCE_LABELS = {
    "EC_GeneralStationaryCombustionEmissions": "Stationary Fuel Combustion",
    "EC_IndustrialProcessEmissions": "Industrial Process",
    "EC_OnSiteTransportationEmissions": "On-site Transportation",
    "EC_WasteEmissions": "Waste",
    "EC_WastewaterEmissions": "Wastewater",
    "EC_VentingEmissions": "Fugitives (Venting)",
    "EC_FlaringEmissions": "Fugitives (Flaring)",
    "EC_FugitiveEmissions": "Fugitives (Leakage)",
    "EC_CO2BiomassCombustion": "CO2 from Biomass Combustion",
}
BIOMASS_CATEGORY = SOURCE_LABELS["EC_CO2BiomassCombustion"]
FIRST_SOURCE_YEAR = 2022

# Legal entity suffixes, ignored in name matching because they do not identify a facility.
LEGAL_SUFFIXES = ("inc", "ltd", "ltee", "ltée", "corp", "llc")

# Emitter tier thresholds (minimum latest-year CO2e in tonnes) and labels.
TOP_EMITTER_TONNES = 100_000
LARGE_EMITTER_TONNES = 25_000
TOP_TIER = "Top emitter (100kt+)"
LARGE_TIER = "Large emitter (25-100kt)"
LOWEST_TIER = "Reporting threshold (10-25kt)"

# Trend lookback in years. A trend is flagged if its baseline is below LOW_BASE_RATIO of the peak.
TREND_YEARS = 3
LOW_BASE_RATIO = Decimal("0.01")
LOW_BASE_FLAG = "low_base"

# Maximum difference in tonnes for two totals to be considered a match.
TOLERANCE_TONNES = 1

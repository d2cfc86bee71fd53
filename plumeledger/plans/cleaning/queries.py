"""Cleaning queries that transform raw inputs into typed, keyed and linked tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeledger.cleaning import facts, registry
from plumeledger.cleaning.reports import parse_reports
from plumeledger.functions import cells
from plumeledger.jobs.clean import count_source_rows
from plumeledger.ledger import Ledger
from plumeledger.sources import delivered_files, pages
from plumeledger.sources.extracts import read_table


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which paginated downloads are complete and which must be fetched again."""
    return pages.fetch_completeness(
        pages.summarize_page_offsets(
            pages.parse_pages(read_table(spark, data_dir, "p2_pages"))
        )
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's headers and list any missing required columns."""
    header_results = delivered_files.check_headers(
        read_table(spark, data_dir, "landed_files")
    )
    return header_results.select("file_id", "dataset", "accepted", "missing_columns")


def scan_gas_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accepted gas files into a common schema, regardless of their layouts."""
    return delivered_files.scan_files(
        read_table(spark, data_dir, "landed_files"), "gas"
    )


def typed_gas_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gas report with typed years, ids and quantities."""
    return parse_reports(read_table(spark, data_dir, "gas_reports"))


def facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility, with a surrogate key and the attributes from its latest report."""
    return Ledger.open(spark, data_dir).dimension


def gas_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gas fact table, with one keyed row per report and emitted gas."""
    ledger = Ledger.open(spark, data_dir)
    return facts.gas_facts(ledger.gas_reports, ledger.dimension)


def source_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keyed, decoded emission source facts, and log the counts of dropped orphan and blank-category rows."""
    ledger = Ledger.open(spark, data_dir)
    count_source_rows(ledger)
    return facts.build_source_facts(ledger.source_reports, ledger.dimension)


def distinct_p2_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates caused by overlapping pages from the registry extract."""
    return registry.deduplicate_records(read_table(spark, data_dir, "p2_records"))


def facility_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct facility name in either extract, with its normalized join key and row count."""
    ledger = Ledger.open(spark, data_dir)
    names = ledger.gas_reports.select("facility_name").union(
        ledger.p2_records.select("facility_name")
    )
    name_counts = (
        names.groupBy(*cells.text_columns("facility_name"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )
    return registry.with_name_key(name_counts).select(
        "facility_name", "name_key", "row_count"
    )


def link_p2_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct registry record with the facility it matches by id or name, if any."""
    return Ledger.open(spark, data_dir).links.select(*registry.LINK_COLUMNS)

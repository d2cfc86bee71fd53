"""Schemas and batch and streaming readers for the raw Parquet input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from plumeledger.config import GAS_HEADERS, SOURCE_HEADERS
from plumeledger.sources.filesystem import Location

GAS_COLUMNS = (*GAS_HEADERS, "total_co2e")
P2_COLUMNS = (
    "npri_id",
    "ghgrp_id",
    "report_year",
    "company",
    "facility_name",
    "city",
    "province",
    "naics_code",
    "naics_description",
    "report_type",
    "has_p2_plan",
    "has_p2_activity",
)


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "gas_reports": text_schema(GAS_COLUMNS),
    "source_reports": text_schema(SOURCE_HEADERS),
    "p2_records": text_schema(P2_COLUMNS),
    "p2_pages": """page_id bigint, fetch_id bigint, page_start bigint, page_length int, http_status int,
                   fetched_at timestamp, body_json string""",
    "landed_files": "file_id bigint, dataset string, file_name string, landed_at timestamp, csv_text string",
    "gas_revisions": f"""revision_id bigint, filed_at timestamp, published_at timestamp, withdrawn boolean,
                         {text_schema(GAS_COLUMNS)}""",
}


class MissingColumnsError(ValueError):
    """Raised when inputs lack required columns. ``missing`` maps each input to its missing columns."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{source} lacks {columns}" for source, columns in missing.items()
            )
        )


def require_columns(inputs: Mapping[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Validate ``{name: (DataFrame, required columns)}`` and raise a single error listing all missing columns."""
    missing = {
        name: [c for c in required if c not in df.columns]
        for name, (df, required) in inputs.items()
    }
    if any(missing.values()):
        raise MissingColumnsError(
            {name: columns for name, columns in missing.items() if columns}
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a stream of incoming Parquet files."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so express a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )

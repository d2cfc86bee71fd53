"""Data-quality checks for delivered CSV files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import DATASET_HEADERS, HeaderMap
from plumeledger.sources.delivered_files import check_headers, with_header_differences


def duplicate_deliveries(
    files_df: DataFrame, header_maps: Mapping[str, HeaderMap] = DATASET_HEADERS
) -> DataFrame:
    """Find accepted files with identical content, regardless of file name. Their quantities are double-counted."""
    return (
        check_headers(files_df, header_maps)
        .filter("accepted")
        .groupBy("dataset", F.sha2("csv_text", 256).alias("sha256"))
        .agg(
            F.count("*").alias("delivery_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter("delivery_count > 1")
    )


def find_renamed_headers(
    files_df: DataFrame, header_maps: Mapping[str, HeaderMap] = DATASET_HEADERS
) -> DataFrame:
    """Match each missing required header to the file's closest extra header, as a suggestion for the header map.

    Headers match if their case-insensitive Levenshtein distance is at most two thirds of the longer one's length.
    ``found_header`` is null when nothing matches, meaning the column was dropped rather than renamed.
    """

    def score_candidate(header: Column) -> Column:
        distance = F.levenshtein(F.lower(header), F.lower("required")) / F.greatest(
            F.length(header), F.length("required")
        )
        return F.struct(distance.alias("edited"), header.alias("text"))

    return (
        with_header_differences(files_df, header_maps)
        .select(
            "dataset", "extra", F.explode("absent").alias("column_name", "required")
        )
        .withColumn("nearest", F.array_min(F.transform("extra", score_candidate)))
        .groupBy(
            "dataset",
            "column_name",
            F.expr("IF(nearest.edited <= 2 / 3, nearest.text, NULL) AS found_header"),
        )
        .agg(F.count("*").alias("file_count"))
    )

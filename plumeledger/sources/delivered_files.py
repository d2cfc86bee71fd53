"""Parse delivered CSV files that are stored in a landing table and whose layout varies between files.

For files on a file system, see ``csv_files``. Here each row of ``files`` holds a whole file
(``file_id``, ``dataset``, ``csv_text``) and is parsed using its own header. Parsing uses only narrow
transformations, so there is no shuffle regardless of the number of files and layouts.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import DATASET_HEADERS, HeaderMap
from plumeledger.functions import cells
from plumeledger.operators.projection import with_pushdown_barrier

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_FIELD_AFTER_COMMA_PATTERN = rf",({_QUOTED_PATTERN}[^,]*+)"


def check_headers(
    files: DataFrame, headers: Mapping[str, HeaderMap] = DATASET_HEADERS
) -> DataFrame:
    """Add ``accepted`` and ``missing_columns``, the sorted names of the required columns missing from each file.

    A file from an unknown dataset is rejected with a null ``missing_columns``.
    """
    return (
        with_header_differences(files, headers)
        .withColumn(
            "missing_columns", F.array_join(F.sort_array(F.map_keys("absent")), ",")
        )
        .withColumn("accepted", F.col("missing_columns").eqNullSafe(""))
        .drop("absent", "extra")
    )


def with_header_differences(
    files: DataFrame, headers: Mapping[str, HeaderMap] = DATASET_HEADERS
) -> DataFrame:
    """Add ``absent`` (header map entries missing from the file) and ``extra`` (file headers not in the map)."""
    required_headers = F.try_element_at(
        F.from_json(F.lit(json.dumps(headers)), "map<string, map<string, string>>"),
        "dataset",
    )
    return with_pushdown_barrier(files, "header", _parse_header()).select(
        *files.columns,
        F.map_filter(
            required_headers, lambda _, header: ~F.array_contains("header", header)
        ).alias("absent"),
        F.array_except("header", F.map_values(required_headers)).alias("extra"),
    )


def scan_files(
    files: DataFrame, dataset: str, headers: Mapping[str, HeaderMap] = DATASET_HEADERS
) -> DataFrame:
    """Parse a dataset's accepted files into string columns with the canonical names, plus ``file_id``."""
    column_names = list(headers[dataset])
    required_headers = F.lit(list(headers[dataset].values()))
    accepted_files = (
        with_pushdown_barrier(
            files.filter(F.col("dataset") == dataset), "header", _parse_header()
        )
        .filter(F.size(F.array_except(required_headers, "header")) == 0)
        .withColumn(
            "places",
            F.transform(
                required_headers,
                lambda header: F.array_position("header", header).cast("int") - 1,
            ),
        )
    )
    all_records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1)
    return (
        accepted_files.select(
            "file_id", "places", F.posexplode(all_records).alias("index", "record")
        )
        .filter("index > 0 AND record <> ''")
        .select("file_id", "places", _split_fields(F.col("record")).alias("fields"))
        .selectExpr(
            "file_id",
            *[
                f"get(fields, get(places, {index})) AS {name}"
                for index, name in enumerate(column_names)
            ],
        )
        .select("file_id", *cells.text_columns(*column_names))
    )


def _parse_header() -> Column:
    return _split_fields(
        F.regexp_extract(F.coalesce("csv_text", F.lit("")), _RECORD_PATTERN, 1)
    )


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"(")|"\z', "$1")
    ).otherwise(field)

"""Read CSV files of any size and with varying column layouts from a file system.

Only the headers are read up front. Files that share a layout are then loaded together by Spark's CSV reader,
columns are selected by position, and the records are materialized once as Parquet.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeledger.config import HeaderMap
from plumeledger.sources.extracts import MissingColumnsError, text_schema
from plumeledger.sources.filesystem import Location
from plumeledger.sources.scratch import materialize

_HEADER_READER_THREADS = 16
_CLOSED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = (
    rf"\A\x{{FEFF}}?+{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
)


@dataclass(frozen=True)
class CsvFile:
    path: str
    landed_at: datetime
    header: tuple[str, ...]

    def lacks(self, headers: HeaderMap) -> list[str]:
        """Return the canonical names of the columns whose required header is missing from the file."""
        return [name for name, header in headers.items() if header not in self.header]

    def dataset(self, headers: Mapping[str, HeaderMap]) -> str | None:
        """Infer the dataset with the highest fraction of its required headers in the file, or None if none match."""
        missing_ratios = {
            dataset: len(self.lacks(required)) / len(required)
            for dataset, required in headers.items()
        }
        best_match = min(missing_ratios, key=missing_ratios.get)
        return best_match if missing_ratios[best_match] < 1 else None


def list_csv_files(spark: SparkSession, path: str) -> list[CsvFile]:
    """Recursively list the ``.csv`` files (case-insensitive) at or under ``path`` and read their headers."""

    def read_file_metadata(file_path: str, landed_at: datetime) -> CsvFile:
        with Location(spark, file_path).lines() as lines:
            records = csv.reader(
                f"{line.removeprefix(chr(0xFEFF))}\n" for line in lines
            )
            try:
                return CsvFile(
                    file_path, landed_at, tuple(next(filter(None, records), ()))
                )
            except csv.Error:
                return CsvFile(file_path, landed_at, ())

    listing = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter="*.[cC][sS][vV]",
        recursiveFileLookup=True,
    )
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        return list(
            pool.map(
                lambda row: read_file_metadata(*row),
                sorted(listing.select("path", "modificationTime").collect()),
            )
        )


def read_csv_files(
    spark: SparkSession, files: Sequence[CsvFile], headers: HeaderMap
) -> DataFrame:
    """Read files into string columns with the canonical names. Every file must have all ``headers``.

    If a header is duplicated, the first occurrence is used. Files are split across tasks unless they contain
    a multiline field; such a file is read by a single task, and its line endings are normalized to line feeds.
    """
    if not files:
        return spark.createDataFrame([], text_schema(headers))
    multiline_paths = _find_multiline_files(spark, files)
    paths_by_layout = defaultdict(list)
    for file in files:
        paths_by_layout[
            tuple(map(file.header.index, headers.values())),
            file.path in multiline_paths,
        ].append(_escape_glob_path(file))

    def read_layout(
        positions: tuple[int, ...], multi_line: bool, paths: list[str]
    ) -> DataFrame:
        schema = text_schema(
            f"field_{position}" for position in range(max(positions) + 1)
        )
        raw_df = spark.read.csv(
            paths, schema, header=True, multiLine=multi_line, escape='"'
        )
        return raw_df.select(
            *[
                F.col(f"field_{position}").alias(name)
                for name, position in zip(headers, positions)
            ]
        )

    return materialize(
        reduce(
            DataFrame.union,
            [read_layout(*layout, paths) for layout, paths in paths_by_layout.items()],
        )
    )


def read_csv_extracts(
    spark: SparkSession, paths: Mapping[str, HeaderMap]
) -> list[DataFrame]:
    """Read published extracts given as ``{file or directory: header map}``. Raise one error for all missing headers."""
    files_by_path = {path: list_csv_files(spark, path) for path in paths}
    missing_headers = {
        path: [
            header
            for header in headers.values()
            if not _all_have_header(files_by_path[path], header)
        ]
        for path, headers in paths.items()
    }
    if any(missing_headers.values()):
        raise MissingColumnsError(
            {path: headers for path, headers in missing_headers.items() if headers}
        )
    return [
        read_csv_files(spark, files_by_path[path], headers)
        for path, headers in paths.items()
    ]


def find_rejected_files(
    spark: SparkSession, files: Sequence[CsvFile], headers: Mapping[str, HeaderMap]
) -> DataFrame:
    """Return the files that fully match no dataset, with their ``missing_columns``. File contents are not loaded."""
    rows = []
    for file in files:
        dataset = file.dataset(headers)
        if (
            missing_columns := dataset
            and ",".join(sorted(file.lacks(headers[dataset])))
        ) != "":
            rows.append((dataset, file.path, file.landed_at, missing_columns))
    rejected = spark.createDataFrame(
        rows, "dataset string, path string, landed_at timestamp, missing_columns string"
    )
    file_name_sql = "split_part(path, '/', -1) AS file_name"
    return rejected.selectExpr(
        "xxhash64(path) AS file_id", file_name_sql, "NULL AS csv_text", "*"
    )


def _find_multiline_files(spark: SparkSession, files: Sequence[CsvFile]) -> set[str]:
    lines = spark.read.text([_escape_glob_path(file) for file in files])
    unclosed_quote_lines = lines.filter(
        F.col("value").contains('"') & ~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)
    )
    paths = unclosed_quote_lines.select("_metadata.file_path").distinct().collect()
    return {Location(spark, unquote(path)).qualified() for (path,) in paths}


def _all_have_header(files: Sequence[CsvFile], header: str) -> bool:
    return bool(files) and all(header in file.header for file in files)


def _escape_glob_path(file: CsvFile) -> str:
    """Escape glob metacharacters, because Spark treats every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)

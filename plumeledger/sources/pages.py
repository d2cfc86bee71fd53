"""Validate landed pages of the registry's paginated search, check download completeness and extract records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.operators.lookup import lookup_join
from plumeledger.operators.projection import with_pushdown_barrier
from plumeledger.sources.scratch import materialize

# Records are first parsed as raw JSON strings, so one malformed record cannot invalidate its page.
PAGE_SCHEMA = "struct<recordsTotal: bigint, data: array<string>>"
RECORD_SCHEMA = """npriID string, ghgrpID string, year string, company string, facility string, city string,
                   province struct<en: string>, naics struct<id: string, en: string>,
                   reportType struct<en: string>, hasP2Plan string, hasP2Activity string"""

# Maps each column of the flattened extract to its source field in the JSON record.
RECORD_FIELDS = {
    "npri_id": "npriID",
    "ghgrp_id": "ghgrpID",
    "report_year": "year",
    "company": "company",
    "facility_name": "facility",
    "city": "city",
    "province": "province.en",
    "naics_code": "naics.id",
    "naics_description": "naics.en",
    "report_type": "reportType.en",
    "has_p2_plan": "hasP2Plan",
    "has_p2_activity": "hasP2Activity",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HTTP_OK = 200


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``records_total``, ``records`` (JSON strings), ``record_count`` and ``problem`` (null for valid pages)."""
    # from_json stops after the first value and would accept trailing content. To detect it, wrap the body
    # in an array followed by a sentinel, which is the second element only if the body ended cleanly.
    sentinel = F.xxhash64("body_json")
    wrapped = F.concat(
        F.lit("["),
        "body_json",
        F.lit(',{"recordsTotal":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed = F.when(
        F.col("http_status") == _HTTP_OK,
        F.from_json(wrapped, f"array<{PAGE_SCHEMA}>", _STRICT_JSON_OPTIONS),
    )
    body = F.get("parsed", 0)
    trailer = F.get("parsed", 1)
    problem = (
        F.when(F.col("http_status") != _HTTP_OK, "error_status")
        .when(F.isnull("body_json"), "no_body")
        .when(~trailer["recordsTotal"].eqNullSafe(sentinel), "not_a_json_object")
        .when(
            body["recordsTotal"].isNull() | body["data"].isNull(), "not_a_result_page"
        )
    )
    return (
        with_pushdown_barrier(pages, "parsed", parsed)
        .withColumns(
            {
                "problem": problem,
                "records_total": body["recordsTotal"],
                "records": body["data"],
            }
        )
        .withColumn("record_count", F.array_size("records"))
        .drop("parsed")
    )


def flatten_pages(parsed_pages: DataFrame, *page_cols: Column | str) -> DataFrame:
    """Explode :func:`parse_pages` output to one row per record, with its ``index`` in the page and ``page_cols``.

    Record fields are strings, and empty strings become null. An invalid or empty page produces one row
    with null record fields, so it is not silently dropped.
    """
    pages = parsed_pages.select(
        *page_cols, F.when(F.isnull("problem"), F.col("records")).alias("records")
    )
    col_names = pages.columns[:-1]
    return (
        pages.select(*col_names, F.posexplode_outer("records").alias("index", "json"))
        .select(*col_names, "index", F.from_json("json", RECORD_SCHEMA).alias("record"))
        .selectExpr(
            *col_names,
            "index",
            *[
                f"nullif(record.{field}, '') AS {name}"
                for name, field in RECORD_FIELDS.items()
            ],
        )
    )


def summarize_page_offsets(parsed_pages: DataFrame) -> DataFrame:
    """Count landed and invalid pages per download and offset. ``counted`` holds the latest valid page, if any."""
    next_start = F.try_add("page_start", "page_length")
    page_summary = F.struct(
        "page_id",
        "record_count",
        F.when(next_start < F.col("records_total"), next_start).alias("next_start"),
    )
    return (
        parsed_pages.select(
            "fetch_id",
            "page_start",
            "problem",
            F.when(F.isnull("problem"), page_summary).alias("counted"),
        )
        .groupBy("fetch_id", "page_start")
        .agg(
            F.count("*").alias("landed_pages"),
            F.count("problem").alias("bad_pages"),
            F.max("counted").alias("counted"),
        )
    )


def fetch_completeness(offsets: DataFrame) -> DataFrame:
    """Aggregate :func:`summarize_page_offsets` output to page counts and a ``complete`` flag per download.

    A download is complete if it has a valid page at offset 0 and at every referenced ``next_start`` offset.
    """
    return (
        _reconcile_offsets(offsets)
        .groupBy("fetch_id")
        .agg(
            F.sum("landed_pages").alias("landed_pages"),
            F.sum("bad_pages").alias("bad_pages"),
            F.count("record_count").alias("counted_pages"),
            F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
            (~F.bool_or("lost")).alias("complete"),
        )
    )


def find_missing_pages(offsets: DataFrame) -> DataFrame:
    """Return the offsets from which incomplete downloads must resume, with the ``failed_attempts`` at each."""
    missing = _reconcile_offsets(offsets).filter("lost")
    return missing.selectExpr("fetch_id", "page_start", "bad_pages AS failed_attempts")


def land_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each page once, without a shuffle, and materialize the flattened records.

    Returns the records and the output of :func:`summarize_page_offsets`.
    """
    page_cols = (
        "page_id",
        "fetch_id",
        "page_start",
        "page_length",
        "problem",
        "records_total",
        "record_count",
    )
    landed = materialize(flatten_pages(parse_pages(pages), *page_cols))
    return landed.filter("index IS NOT NULL"), summarize_page_offsets(
        landed.filter("index IS NULL OR index = 0")
    )


def filter_complete_downloads(
    records: DataFrame, offsets: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the records, with ``fetch_id``, from the latest valid page at each offset of every complete download."""
    complete_offsets = lookup_join(
        offsets, fetches.filter("complete").select("fetch_id"), "fetch_id", "left_semi"
    )
    return records.join(
        complete_offsets.select("counted.page_id"), "page_id", "left_semi"
    ).select("fetch_id", *RECORD_FIELDS)


def _reconcile_offsets(offsets: DataFrame) -> DataFrame:
    """Return every landed or required offset, flagged as ``lost`` if it is required but has no valid page.

    Each offset emits rows that mark offset 0 and its ``next_start`` as required. These are matched to
    landed pages by aggregation, so no single task has to traverse a whole download.
    """
    stacked = offsets.selectExpr(
        "fetch_id",
        """stack(3,
                 page_start, false, landed_pages, bad_pages, counted.record_count,
                 0L, true, 0L, 0L, NULL,
                 coalesce(counted.next_start, 0L), true, 0L, 0L, NULL
           ) AS (page_start, needed, landed_pages, bad_pages, record_count)""",
    )
    return stacked.groupBy("fetch_id", "page_start").agg(
        (F.bool_or("needed") & (F.count("record_count") == 0)).alias("lost"),
        *[
            F.sum(name).alias(name)
            for name in ("landed_pages", "bad_pages", "record_count")
        ],
    )

"""Helpers for building small inputs and comparing results."""

import csv
import io
import math
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeledger import Ledger
from plumeledger.plans.statements import render_sql
from plumeledger.sources.extracts import SCHEMAS


def large_input_session(spark):
    """Return a session that mimics large inputs by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def create_raw_df(spark, table, rows):
    """Create a DataFrame with the schema of a raw table, such as ``gas_reports``."""
    return create_df(spark, SCHEMAS[table], rows)


def create_ledger(spark, reports, records=()):
    return Ledger.of(
        gas_reports=create_raw_df(spark, "gas_reports", reports),
        p2_records=create_raw_df(spark, "p2_records", records),
    )


def append_raw_file(data_dir, table, rows):
    """Write the rows as a new Parquet part file in a raw table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores files that start with an underscore, so a running stream never reads a partially written file.
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def make_report(ghgrp_id, year, co2=None, **fields):
    """Build a raw gas report row. Non-null values are converted to strings."""
    base_fields = {
        "ghgrp_id": ghgrp_id,
        "report_year": year,
        "facility_name": f"Plant {ghgrp_id}",
        "co2_tonnes": co2,
    }
    return _stringify_values({**base_fields, **fields})


def make_record(npri_id, year, plan="false", **fields):
    """Build a raw registry record. Non-null values are converted to strings."""
    return _stringify_values(
        {"npri_id": npri_id, "report_year": year, "has_p2_plan": plan, **fields}
    )


def revision(revision_id, month, *report_args, withdrawn=False, filed=..., **fields):
    """Build a revision published in ``month`` of 2026. ``filed`` is the filing month and defaults to ``month``."""
    filed = month if filed is ... else filed
    return {
        **make_report(*report_args, **fields),
        "revision_id": revision_id,
        "filed_at": filed and datetime(2026, filed, 1, tzinfo=UTC),
        "published_at": datetime(2026, month, 28, tzinfo=UTC),
        "withdrawn": withdrawn,
    }


def csv_text(header, rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_as_dict(df, key_column, value_column):
    return dict(df.select(key_column, value_column).collect())


def run_duckdb_query(query_name, data_dir):
    """Run the named query in DuckDB against a directory of raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            try:
                connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
            except FileNotFoundError:
                continue
        return connection.sql(render_sql(query_name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows, ignoring order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _stringify_values(fields):
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def _sorted_rows(table):
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [
        (value is None, "" if value is None else _to_sortable_string(value))
        for value in non_float_values
    ], str(row)


def _to_sortable_string(value):
    if isinstance(value, datetime):
        return f"{value.timestamp():030.6f}"
    return (
        f"{Decimal(value) + 10**24:040.4f}"
        if isinstance(value, int | Decimal)
        else str(value)
    )


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

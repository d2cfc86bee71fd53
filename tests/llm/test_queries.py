"""Test the corpus reports on the supplied documents. The personal data in the last test is synthetic."""

import hashlib

import duckdb
import pytest

from plumeledger.llm import queries, statements
from tests.llm.support import DOC_SCHEMA
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_components: statements.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_word_removal: statements.REPEATED_WORD_REMOVAL,
    queries.repeated_byte_removal: statements.REPEATED_BYTE_REMOVAL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_data, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'")
        assert_same_rows(
            query(spark, small_data).toArrow(),
            conn.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


def test_pii_report_hashes_base_spans_and_lists_all_spans(spark, tmp_path):
    rows = [(1, "ssn 219-09-9999, 10.0.0.1 é me@example.org"), (2, None)]
    spark.createDataFrame(rows, DOC_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "email:28:42,ip:17:25"
    assert sorted(queries.personal_data_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},ssn:4:15",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]

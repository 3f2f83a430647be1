"""Check that every named query with a SQL reference matches DuckDB on the sample tables."""

import pytest

from tallygraph.plans import (
    census_sql,
    edits_sql,
    files,
    files_sql,
    links_sql,
    named_queries,
    network_sql,
    streams_sql,
)
from tests.helpers import assert_matches_sql

QUERIES = named_queries()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        files_sql,
        census_sql,
        streams_sql,
        links_sql,
        network_sql,
        edits_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in QUERIES
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(spark, data_dir, sql, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), sql, SQL_STATEMENTS[name])


def test_every_data_line_is_published_with_unique_partition_and_offset(
    spark, data_dir, sql
):
    published_df = files.census_publish_job(spark, data_dir)
    assert_matches_sql(
        published_df.drop("partition_id", "msg_offset"), sql, files_sql.PUBLISHED_LINES
    )
    assert (
        published_df.select("partition_id", "msg_offset").distinct().count()
        == published_df.count()
    )

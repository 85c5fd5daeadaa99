"""Compare the output of a corpus plan with a DuckDB reference query."""

import duckdb

from tests.support import assert_same_rows


def assert_matches_sql(result_df, query, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())

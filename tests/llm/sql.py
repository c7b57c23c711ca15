"""Compare the result of a corpus query with its reference SQL, run in DuckDB."""

import duckdb
from pyspark.sql import DataFrame

from tests.llm.corpora import sorted_tuples


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert sorted_tuples(actual_df) == sorted_tuples(expected.fetchall())
